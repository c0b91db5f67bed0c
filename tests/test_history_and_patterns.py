"""Past states of the archive, usual levels, lasting shifts, forecasts and reach, against plain versions. All rows are made up."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegraph.operators import aggregates, history, reach
from pulsegraph.plans import dumps
from pulsegraph.sources import dumps as src

DUMP = "line_id bigint, file_name string, landed_at timestamp, line binary"
VIEWS = "page_title string, ts timestamp, views int"
H0 = datetime(2024, 1, 10)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark):
    """Raw lines of 60 landings of 30 hours, many of them replaced, some without English lines."""
    rng, found = random.Random(4), []
    for k in range(60):
        name = f"pagecounts-{H0 + timedelta(hours=rng.randrange(30)):%Y%m%d-%H}0000.gz"
        lines = [b"en P%d %d 1" % (rng.randrange(6), rng.randrange(50)) for _ in range(rng.choice([0, 3, 5]))] + [b"de B 1 1"]
        found += [(0, name, H0 + timedelta(days=1, hours=k), bytearray(line)) for line in lines]
    return spark.createDataFrame(found, DUMP).cache()


def test_history_gives_every_past_archive(spark, landed, scratch_dir):
    history.write_history(history.view_history(landed), scratch_dir)
    kept = history.read_history(spark, scratch_dir)
    for hours in (0, 24, 37, 59, 83, 500):
        moment = H0 + timedelta(hours=hours)
        assert rows(history.views_at(kept, moment)) == rows(src.english_views(landed.filter(F.col("landed_at") <= F.lit(moment)))), moment


def test_reach_of_any_range_from_summaries(spark, landed, scratch_dir):
    views = src.english_views(landed)
    reach.store_summaries(reach.hourly_summaries(views, src.latest_landings(landed)), scratch_dir)
    again = landed.filter(F.col("file_name") == landed.select(F.max("file_name")).first()[0])
    reach.store_summaries(reach.hourly_summaries(src.english_views(again), src.latest_landings(again)), scratch_dir)
    summaries = reach.read_summaries(spark, scratch_dir)
    held = rows(views)
    for found in reach.title_reach(summaries, reach.day_ranges(summaries)).collect():
        days = [found.last_day - timedelta(days=k) for k in range(found.days)]
        sums = Counter()
        for title, ts, n in held:
            if ts.date() in days:
                sums[title] += n
        assert (found.distinct_titles, found.total_views) == (len(sums), sum(sums.values()))
        assert found.top_titles == sorted(sums, key=lambda t: (-sums[t], t))[:10]


def test_summaries_keep_few_titles_and_miss_little(spark):
    many = spark.range(50_000).select(F.concat(F.lit("T"), "id").alias("page_title"), F.lit(H0).alias("ts"), (1 + 400_000 / (F.col("id") + 1)).cast("bigint").alias("views"))
    summary = reach.hourly_summaries(many, many.select("ts").limit(1))
    assert summary.select(F.size("leaders")).first()[0] <= 1 / reach.SHARE
    found = reach.title_reach(summary, reach.day_ranges(summary)).first()
    assert abs(found.distinct_titles - 50_000) < 1000 and found.top_titles == [f"T{k}" for k in range(10)]


def test_cube_levels_add_up(spark, sf001):
    cube = dumps.traffic_cube(spark, sf001).cache()
    total = cube.filter("project IS NULL AND day IS NULL AND hour IS NULL").first()
    sums = cube.groupBy(*(F.col(c).isNull().alias(f"all_{c}") for c in ("project", "day", "hour"))).agg(*(F.sum(c) for c in ("n_lines", "n_valid", "views")))
    assert [tuple(r)[3:] for r in sums.collect()] == [tuple(total)[3:]] * 8
    empty = spark.createDataFrame([], "ts timestamp, project string, n_lines bigint, n_valid bigint, views bigint")
    assert aggregates.traffic_cube(empty).filter("n_lines > 0").count() == 0
