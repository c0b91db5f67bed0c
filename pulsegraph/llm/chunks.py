"""Documents in chunks that exchange small binary blocks with shards.

Some corpus-wide questions ("does this string occur anywhere else?") would move
far more data than the texts hold if every string became a row. Here each chunk
of documents sends every shard one block of packed numbers, and each shard
answers every chunk with one block. The texts themselves are shuffled once, and
later steps reuse that exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most spans of equal document counts that ids are cut into before chunking.
SPANS = 64


def chunked(docs: DataFrame, per_chunk: int = 2048) -> tuple[DataFrame, int]:
    """``(chunk, doc_id, text, rest)`` with null texts as empty ones, and the number of chunks.

    ``rest`` is a struct of all other columns.

    Chunks are ranges of doc_id, so they follow its order, with about ``per_chunk``
    documents each. The ids are first cut at ``SPANS`` approximate quantiles, so a few
    far ids leave the others spread; each span is then cut into equal ranges. Null ids
    come first, in chunk -1.
    """
    n, low, high = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    chunks = max(1, math.ceil(n / per_chunk))
    spans = min(SPANS, chunks)
    inner = [k / spans for k in range(1, spans)]
    cuts = docs.agg(F.percentile_approx("doc_id", inner)).first()[0] if inner else None
    starts = sorted({low or 0, *(cuts or [])})
    parts = math.ceil(chunks / len(starts))
    widths = [max(1, math.ceil((b - a) / parts)) for a, b in zip(starts, [*starts[1:], (high or 0) + 1])]
    exact = lambda values: F.array(*(F.lit(v).cast("decimal(20,0)") for v in values))
    span = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("doc_id"))) - 1
    ahead = F.col("doc_id").cast("decimal(20,0)") - F.get(exact(starts), span)
    place = span * parts + F.floor(ahead / F.get(exact(widths), span)).cast("long")
    text = F.coalesce("text", F.lit("")).alias("text")
    rest = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("rest")
    return docs.select(F.coalesce(place, F.lit(-1)).cast("long").alias("chunk"), "doc_id", text, rest), chunks


class Texts:
    """One chunk's texts as bytes side by side, in the order of their ids, then of the texts."""

    def __init__(self, table: pa.Table):
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
        table = table.take(order).combine_chunks()
        text = table["text"].cast(pa.large_string()).combine_chunks()
        self.doc_id, self.rest = table["doc_id"], table["rest"]
        if not len(text):
            self.bounds, self.data = np.zeros(1, np.int64), np.zeros(0, np.uint8)
            return
        bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        whole = text.buffers()[2]
        self.data = np.frombuffer(whole, np.uint8)[bounds[0] : bounds[-1]] if whole and whole.size else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]


def squeezed(values: np.ndarray) -> bytes:
    """The bytes of ``values``, compressed with all first bytes together, then all second ones, and so on."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unsqueezed(block: bytes, kind: str) -> np.ndarray:
    """The numbers, of type ``kind``, that :func:`squeezed` was given."""
    size = int.from_bytes(block[:8], "little")
    raw = np.frombuffer(pa.decompress(block[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def blocks(chunk: int, shard: np.ndarray, shards: int, **columns: np.ndarray) -> dict[str, list]:
    """Rows of ``chunk, shard`` and each column's values for that shard as bytes, for every shard."""
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(1, shards))
    rows = {"chunk": [chunk] * shards, "shard": list(range(shards))}
    for name, values in columns.items():
        rows[name] = [squeezed(part) for part in np.split(values[order], cuts)]
    return rows


def joined(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all blocks of ``column`` side by side, and how many each block had."""
    parts = [unsqueezed(b.as_py(), kind) for b in column]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.array([len(p) for p in parts], np.int64)


def steps(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What each value adds to the one before it; those at ``starts`` stay as they are."""
    found = np.diff(values, prepend=values[:1])
    found[starts] = values[starts]
    return found
