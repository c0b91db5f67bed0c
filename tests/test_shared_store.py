"""One store under the hourly, backfill and stream jobs together. All dump lines are made up."""

import gzip
import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

import numpy as np
from pulsegraph.operators import publish
from pulsegraph.plans import dumps
from pulsegraph.streaming import episodes

H0 = datetime(2024, 1, 10)


def hour(n):
    return H0 + timedelta(hours=n)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(folder, n, landed, lines, name=None):
    """Write one gzip dump of hour ``n``, stamped with the hour at which it landed."""
    path = f"{folder}/{landed}/{name or f'pagecounts-{hour(n):%Y%m%d-%H}0000.gz'}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as file:
        file.write(b"".join(line + b"\n" for line in lines))
    seconds = (hour(landed) - datetime(1970, 1, 1)).total_seconds()
    os.utime(path, (seconds, seconds))
    return path


def test_folders_are_listed_without_being_read(spark, scratch_dir):
    folder, root = f"{scratch_dir}/raw", f"{scratch_dir}/tables"
    land(folder, 0, 1, [b"en A 1 1"])
    land(folder, 0, 2, [b"en A 2 1"])
    land(folder, 3, 4, [])
    for name in ("notes.gz", "pagecounts-20241301-000000.gz"):
        land(folder, 0, 5, [b"en N 1 1"], name)
    with open(land(folder, 2, 3, []), "wb") as broken:
        broken.write(b"\x1f\x8bno gzip file")
    want = [("current", hour(0)), ("current", hour(2)), ("current", hour(3)), ("misnamed", None), ("misnamed", None), ("missing", hour(1)), ("replaced", hour(0))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    for session in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", session)
        try:
            found = dumps.dump_folder_inventory(spark, f"{folder}/*").select("status", F.unix_seconds("ts").alias("ts")).collect()
            # The broken file of another hour stays unopened.
            dumps.ingest_landed_hour(spark, f"{folder}/*", hour(0), f"{root}-{session[:3]}")
            dumps.ingest_landed_hour(spark, f"{folder}/*", hour(3), f"{root}-{session[:3]}")
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
        assert sorted((r.status, r.ts and datetime(1970, 1, 1) + timedelta(seconds=r.ts)) for r in found) == want
        assert rows(publish.read_archive(spark, f"{root}-{session[:3]}")) == [("A", hour(0), 2)]
        assert rows(publish.read_log(spark, f"{root}-{session[:3]}")) == [("hourly", hour(0), True, 1, 2), ("hourly", hour(3), True, 0, 0)]


def test_log_of_a_folder_in_a_half_hour_zone(spark, scratch_dir):
    folder, root = f"{scratch_dir}/raw", f"{scratch_dir}/tables"
    land(folder, 0, 1, [b"en A 1 1"])
    land(folder, 2, 3, [])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        dumps.archive_landed_dumps(spark, f"{folder}/*", root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    log = {r.ts: r.landed for r in publish.read_log(spark, root).collect()}
    assert log == {hour(n): n in (0, 2) for n in range(24)}


def _plain_episodes(held, k=5, threshold=1):
    found = {}
    for page in "ABC":
        series = sorted((n, v) for n, lines in held.items() for p, v in lines if p == page)
        points = {}
        for i in range(k, len(series)):
            at, x = series[i]
            if x:
                score = sum(abs(x - y) // x for _, y in series[i - k : i]) // k
                if score > threshold:
                    points[at] = max(points.get(at, 0), score)
        start = last = None
        for at, score in sorted(points.items()):
            if last is None or at - last > 6:
                start = at
            top = found.get((page, hour(start)), (None, 0))[1]
            found[page, hour(start)] = (hour(at), max(top, score))
            last = at
    return found


def test_counts_close_to_each_other_are_never_outliers(spark):
    rng = random.Random(2)
    for _ in range(300):
        views = np.array([rng.choice([0, 1, 2, 5, 40]) * rng.choice([1, 1, -1]) for _ in range(12)], np.int64)
        found = episodes.series_episodes(np.arange(12) * 3600, views, 20)
        assert not (found and episodes.never_out(views, 20))
    assert episodes.never_out(np.array([0, 3, 50], np.int64), 20) and not episodes.never_out(np.array([0, 3, 60], np.int64), 20)
