"""Merged titles, redirects, linked spikes, the ingest log and tables read by name. All rows are made up."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pulsegraph.operators import publish
from pulsegraph.operators.components import connected_components
from pulsegraph.plans import dumps, links, traffic

DUMP = "line_id bigint, file_name string, landed_at timestamp, line binary"
H0 = datetime(2024, 1, 10)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_components_keep_groups_apart(spark):
    pairs = [(1, "b", "a"), (1, "c", "b"), (2, "c", "b"), (2, "e", "d"), (2, "d", "d")]
    node = lambda c: F.struct("g", F.col(c).alias("n")).alias(c)
    found = connected_components(spark.createDataFrame(pairs, "g int, u string, v string").select(node("u"), node("v")))
    assert rows(found.select("node.g", "node.n", "root.n")) == [
        (1, "a", "a"), (1, "b", "a"), (1, "c", "a"), (2, "b", "b"), (2, "c", "b"), (2, "d", "d"), (2, "e", "d"),
    ]


def test_log_names_missing_hours_and_tables_have_names(spark, scratch_dir):
    name = lambda h: f"pagecounts-{H0 + timedelta(hours=h):%Y%m%d-%H}0000.gz"
    lines = [(1, name(0), H0, b"en A 3 1"), (2, name(0), H0, b"en A 3 1"), (3, name(2), H0, b"de B 4 1"), (4, "notes.gz", H0, b"en N 1 1")]
    data, root = f"{scratch_dir}/data", f"{scratch_dir}/tables"
    spark.createDataFrame([(i, n, t, bytearray(b)) for i, n, t, b in lines], DUMP).write.parquet(f"{data}/dump_lines.parquet")
    dumps.range_backfill(spark, data, H0, H0 + timedelta(hours=3), root)
    dumps.hourly_ingest(spark, data, H0 + timedelta(hours=1), root)
    dumps.hourly_ingest(spark, data, H0, root)
    hour = lambda h: H0 + timedelta(hours=h)
    assert rows(dumps.ingest_log_report(spark, data, root).fillna(-1)) == [
        ("backfill", hour(0), True, 2, 6, 2, 6, True),
        ("backfill", hour(1), False, -1, -1, 0, 0, True),
        ("backfill", hour(2), True, 0, 0, 0, 0, True),
        ("hourly", hour(0), True, 2, 6, 2, 6, True),
        ("hourly", hour(1), False, -1, -1, 0, 0, True),
    ]
    publish.name_tables(spark, root)
    assert rows(spark.table("rolling")) == rows(spark.table("archive")) == rows(spark.table("latest")) == [("A", H0, 3)] * 2


@pytest.fixture(scope="module")
def spiking(spark, tmp_path_factory):
    """Pages A and B spike together and A links to B; C spikes alone; old titles redirect to A."""
    data = str(tmp_path_factory.mktemp("spikes"))
    series = {"A_x": 900, "B": 800, "C": 700}
    lines = [f"{t}\t{H0 + timedelta(hours=h):%Y-%m-%d %H:%M:%S}\t{peak if h == 4 else 200}" for t, peak in series.items() for h in range(5)]
    lines += [f"{t}\t{H0:%Y-%m-%d %H:%M:%S}\t5" for t in ("Old_A", "Older", "Lost")]
    spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id bigint, file_name string, line string").write.parquet(f"{data}/view_lines.parquet")
    page = "<page><title>{}</title><ns>0</ns><id>{}</id>{}<revision><text>{}</text></revision></page>"
    redirect = '<redirect title="{}" />'.format
    pages = [("A x", "", "[[B]]"), ("B", "", ""), ("C", "", "[[C]]"), ("Old A", redirect("A x"), ""), ("Older", redirect("Old A"), ""), ("Lost", redirect("Lost"), "")]
    rows_ = [(i, page.format(t, i, r, text)) for i, (t, r, text) in enumerate(pages)]
    spark.createDataFrame(rows_, "page_id bigint, page_xml string").write.parquet(f"{data}/wiki_pages.parquet")
    spark.createDataFrame([("A_x", 0, 5)], "pageTitle string, timestamp bigint, count int").write.parquet(f"{data}/view_records.parquet")
    return data


def test_redirected_views_reach_their_article(spark, spiking):
    assert rows(links.redirect_merged_views(spark, spiking)) == [("A x", 1710, 10, 3), ("B", 1600, 0, 1), ("C", 1500, 0, 1), ("Lost", 5, 0, 1)]


def test_linked_spikes_form_events(spark, spiking):
    at = H0 + timedelta(hours=4)
    assert rows(links.linked_spike_events(spark, spiking)) == [(at, "A x", "A x", 900, 2), (at, "A x", "B", 800, 2)]


def test_result_tables_are_read_by_name(spark, spiking):
    found = traffic.result_tables_lookup(spark, spiking).filter("page_title = 'A_x'").first()
    assert (found["total_views"], found["last_seen"], found["episodes"]) == (1700, H0 + timedelta(hours=4), 0)
    assert spark.table("views").count() == 18
