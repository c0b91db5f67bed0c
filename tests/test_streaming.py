"""The ingest stream over landing files written here: one landing per batch, restart, replay, late hour."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from pulsegraph.sources.dumps import without_other_projects

SCHEMA = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()),
                    ("landed_at", pa.timestamp("us", tz="UTC")), ("line", pa.binary())])


def land(folder, seq, hour, landed, lines):
    """Write one made-up landing of an hourly dump as its own file, stamped with its landing time."""
    name = f"pagecounts-{hour:%Y%m%d-%H}0000.gz"
    table = pa.table({
        "line_id": list(range(seq * 100, seq * 100 + len(lines))),
        "file_name": [name] * len(lines),
        "landed_at": [landed.replace(tzinfo=None)] * len(lines),
        "line": lines,
    }, schema=SCHEMA)
    path = os.path.join(folder, f"{seq:04d}.parquet")
    pq.write_table(table, path)
    t = (landed - datetime(1970, 1, 1)).total_seconds()
    os.utime(path, (t, t))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_of_other_projects_only_tell_that_their_file_landed(spark):
    landed = datetime(2024, 1, 10, 1)
    raw = spark.createDataFrame(
        [(i, "pagecounts-20240110-000000.gz", landed, bytearray(line)) for i, line in enumerate([b"en A 1 1", b"en.b A 1 1", b"de A 1 1", b""])],
        "line_id bigint, file_name string, landed_at timestamp, line binary",
    )
    assert [r.line and bytes(r.line) for r in without_other_projects(raw).orderBy("line_id").collect()] == [b"en A 1 1", None, None, None]
