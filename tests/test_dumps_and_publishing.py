"""Raw dump parsing, landing selection, publishing and backfill on rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulsegraph.operators import publish as pub
from pulsegraph.plans import dumps
from pulsegraph.sources import dumps as src
from pulsegraph.sources import view_lines as vl

RAW = "line_id bigint, file_name string, landed_at timestamp, line binary"


def raw_frame(spark, rows):
    return spark.createDataFrame(
        [(i, f, datetime.fromisoformat(t), bytearray(b)) for i, (f, t, b) in enumerate(rows)], RAW
    )


def test_english_lines_and_stats(spark):
    # Made-up dump lines; \xe9 is one Latin-1 byte.
    name = "pagecounts-20240101-050003.gz"
    lines = [b"en Main_Page 42 9000", b"en Caf\xe9 3 10", b'en "Q 2 5', b"en A%2C_B 1 7",
             b"en.b X 1 1", b"de Y 1 1", b"EN Z 1 1", b"en bad -", b"en two", b""]
    raw = raw_frame(spark, [(name, "2024-01-01 05:10:00", b) for b in lines])
    views = src.english_views(raw)
    got = sorted((r.page_title, str(r.ts), r.views) for r in views.collect())
    assert got == sorted([
        ("Main_Page", "2024-01-01 05:00:00", 42), ("Café", "2024-01-01 05:00:00", 3),
        ('"Q', "2024-01-01 05:00:00", 2), ("A%2C_B", "2024-01-01 05:00:00", 1),
    ])
    stats = views.agg(F.count(F.lit(1)), F.sum("views")).first()
    assert tuple(stats) == (4, 48)
    copied = src.english_lines(raw).collect()
    assert len(copied) == 6 and all(bytes(r.line).startswith(b"en ") for r in copied)


def test_hour_from_epoch_names_and_latest_landing(spark):
    raw = raw_frame(spark, [
        ("1704085205.gz", "2024-01-01 06:00:00", b"en A 1 1"),        # 2024-01-01 05:00:05 -> hour 05
        ("1704085205.gz", "2024-01-03 06:00:00", b"en A 7 1"),        # replay of the same hour, later
        ("pagecounts-20240101-060000.gz", "2024-01-01 07:00:00", b"en B 2 1"),
    ])
    got = sorted((r.page_title, str(r.ts), r.views) for r in src.english_views(raw).collect())
    assert got == [("A", "2024-01-01 05:00:00", 7), ("B", "2024-01-01 06:00:00", 2)]


@pytest.fixture()
def tsv(spark):
    lines = [
        "A\t2024-01-01 00:00:00\t10", "A\t2024-01-01 01:00:00\t+5", "B\t2024-01-01 00:00:00\t-3",
        "C\t2024-01-01 00:00:00\t1.5", "C\t2024-01-01 01:00:00\t 5", "C\t2024-01-01 02:00:00", "",
        "D\tnot-a-date\t7", "E\t2024-01-01 00:00:00\t3000000000", "F\t2024-01-01 00:00:00\t4\textra",
        "G\t2024-01-01 00:00:00\t6\t",
    ]
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_legacy_and_strict_checks(tsv):
    legacy = {r.line_id for r in vl.malformed_count_lines(tsv).collect()}
    assert legacy == {3, 4, 5, 6}
    strict = {r.line_id: r.reason for r in vl.strict_rejects(tsv).collect()}
    assert set(strict) == {3, 4, 5, 6, 7, 9}
    assert strict[7] == "bad_time" and strict[9] == "field_count" and strict[3] == "bad_count"
    parsed = {r.line_id: r.views for r in vl.parse_view_lines(tsv).collect()}
    assert parsed == {0: 10, 1: 5, 2: -3, 8: 3000000000, 10: 6}


def test_missing_hours_range(spark):
    landed = spark.createDataFrame([(datetime(2024, 1, 1, h),) for h in (0, 2, 3)], "ts timestamp")
    s, e = F.lit("2024-01-01 00:30:00").cast("timestamp"), F.lit("2024-01-01 03:45:00").cast("timestamp")
    assert [str(r.ts) for r in pub.missing_hours(landed, s, e).collect()] == ["2024-01-01 01:00:00"]
    assert pub.missing_hours(landed, e, s).count() == 0


def test_publish_is_idempotent_and_window_expires(spark, scratch_dir):
    root = f"{scratch_dir}/views"
    hours = [datetime(2024, 1, 1) + (datetime(2024, 1, 1, 1) - datetime(2024, 1, 1)) * i for i in range(121)]
    for h in hours[:3] + hours[-3:]:
        v = spark.range(2).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("page_title"),
                                  F.lit(h.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp").alias("ts"),
                                  F.lit(1).cast("bigint").alias("views"))
        pub.publish_hour(v, root, h)
    before = sorted(tuple(r) for r in pub.read_archive(spark, root).collect())
    last = hours[-1]
    v = spark.range(2).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("page_title"),
                              F.lit(last.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp").alias("ts"),
                              F.lit(1).cast("bigint").alias("views"))
    pub.publish_hour(v, root, last)
    assert sorted(tuple(r) for r in pub.read_archive(spark, root).collect()) == before
    latest = {str(r.ts) for r in pub.read_latest(spark, root).collect()}
    assert latest == {"2024-01-06 00:00:00"}
    rolling_hours = sorted({str(r.ts) for r in pub.read_rolling(spark, root).collect()})
    # Hours 0-2 and 118-120 were published; hour 0 is at the cutoff (120 - 5 days) and expires.
    assert rolling_hours == [
        "2024-01-01 01:00:00", "2024-01-01 02:00:00",
        "2024-01-05 22:00:00", "2024-01-05 23:00:00", "2024-01-06 00:00:00",
    ]


def test_hourly_ingest_and_backfill_rerun(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/views"
    hour = datetime(2024, 3, 15, 12)
    first = sorted(tuple(r) for r in dumps.hourly_ingest(spark, sf001, hour=hour, root=root).collect())
    dumps.hourly_ingest(spark, sf001, hour=hour, root=root)
    assert sorted(tuple(r) for r in pub.read_latest(spark, root).collect()) == first
    dumps.range_backfill(spark, sf001, "2024-03-10 00:00:00", "2024-03-12 00:00:00", root=root)
    once = sorted(tuple(r) for r in pub.read_archive(spark, root).collect())
    dumps.range_backfill(spark, sf001, "2024-03-10 00:00:00", "2024-03-12 00:00:00", root=root)
    assert sorted(tuple(r) for r in pub.read_archive(spark, root).collect()) == once
    want = sorted(tuple(r) for r in dumps.range_backfill(spark, sf001, "2024-03-10 00:00:00", "2024-03-12 00:00:00").collect())
    got = [r for r in once if datetime(2024, 3, 10) <= r[1] < datetime(2024, 3, 12)]
    assert sorted(got) == want


def test_no_file_no_change(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/views"
    assert dumps.hourly_ingest(spark, sf001, hour=datetime(2030, 1, 1), root=root).count() == 0
    import os
    assert not os.path.exists(f"{root}/archive")


def test_result_tables_quarantine(spark, scratch_dir):
    from pulsegraph.operators import result_tables as rt

    t0 = datetime(2024, 1, 1)
    views = spark.createDataFrame(
        [("a", t0, 1), ("a", t0, 1), ("b", t0, 1), ("b", t0, 2), ("c" * 513, t0, 1), ("d", t0, 2**31), ("e", t0, 7)],
        "page_title string, timestamp timestamp, views bigint",
    )
    assert sorted(tuple(r) for r in rt.loadable(views, "views").collect()) == [("a", t0, 1), ("e", t0, 7)]
    counts = rt.replace_table(views, "views", f"{scratch_dir}/tables")
    assert counts == {"loaded": 2, "quarantined": 4}
    reasons = {r.page_title[:1]: r.reason for r in spark.read.parquet(f"{scratch_dir}/tables/_quarantine/views").collect()}
    assert reasons == {"b": "conflicting_rows", "c": "title_too_long", "d": "int_range"}


def test_file_names_are_parsed_once_for_each_landing(spark):
    raw = spark.range(9).selectExpr("id AS line_id", "'pagecounts-20240301-000000.gz' AS file_name", "timestamp_seconds(id % 2) AS landed_at", "CAST('en A 1 1' AS binary) AS line")
    found = src.landings(raw).filter("ts IS NOT NULL")
    assert found.count() == 2
    lines_side = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1]
    assert "regexp_extract" not in lines_side
