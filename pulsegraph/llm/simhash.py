"""Near-duplicate documents by SimHash: fingerprints, links within a few bits, groups.

Fingerprints that differ in at most ``radius`` bits agree in some blocks of bits,
so they meet under a key made of those blocks. Under each key they are compared
bit-sliced: 64 fingerprints lie side by side as one machine word per bit, and
carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.operators.components import connected_components
from pulsegraph.session import checkpoint_dir

SEED = 42
#: Comparisons (a fingerprint against a word of 64 others) held at once.
SLICE = 1 << 14


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a bigint with the same 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``root`` keeps each element's smallest set member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def linked(prints: np.ndarray, end: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the smallest index it is linked to, directly or through others.

    ``prints`` holds groups side by side; ``end[i]`` is where the group of ``i``
    stops. Each fingerprint is compared with all later ones of its group.
    """
    n, root = len(prints), np.arange(len(prints))
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    one, full = np.uint64(1), ~np.uint64(0)
    first = np.arange(1, n + 1)
    spans = np.where(end > first, (end - 1) // 64 - first // 64 + 1, 0)
    total = np.cumsum(spans)
    counters, start = radius.bit_length(), (1 << radius.bit_length()) - 1 - radius
    for at in range(0, int(total[-1]) if n else 0, SLICE):
        item = np.arange(at, min(at + SLICE, total[-1]))
        i = np.searchsorted(total, item, "right")
        word = (i + 1) // 64 + item - (total[i] - spans[i])
        low, high = np.maximum(i + 1 - word * 64, 0), np.minimum(end[i] - word * 64, 64)
        lanes = (full << low.astype(np.uint64)) & (full >> (64 - high).astype(np.uint64))
        count = [np.full(len(i), full if start >> c & 1 else 0, np.uint64) for c in range(counters)]
        over = ~lanes
        for plane in range(64):
            carry = planes[plane, word] ^ (np.uint64(0) - (prints[i] >> np.uint64(plane) & one))
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            over |= carry
            if plane % 8 == 7:
                open_ = over != full
                if not open_.all():
                    i, word, over, count = i[open_], word[open_], over[open_], [c[open_] for c in count]
                if not len(i):
                    break
        if len(i):
            k, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            _merge(root, i[k], word[k] * 64 + lane)
    return root


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6, tile: int = 4096) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all those within ``radius`` bits.

    Of ``blocks`` blocks of bits, two fingerprints within the radius share at
    least ``blocks - radius``; each choice of that many blocks is a key. Under a
    key with more than ``tile`` fingerprints these are dealt into tiles, and each
    pair of tiles is compared by itself, so no task holds a large key whole. Only
    links that join something new within a task are kept, never all pairs.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in some) for some in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    keys = F.explode(F.array(*(F.struct(F.lit(t).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits")) for t, m in enumerate(signed))))
    keyed = prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.choice", "key.bits")
    sizes = keyed.groupBy("choice", "bits").count().where("count > 1").withColumn("tiles", F.ceil(F.col("count") / tile))
    own = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other = F.explode(F.expr("sequence(0L, tiles - 1)"))
    dealt = (
        keyed.join(sizes, ["choice", "bits"])
        .withColumn("own", own)
        .withColumn("other", other)
        .select("choice", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compared(rows: pd.DataFrame) -> pd.DataFrame:
            key = rows[["choice", "bits", "i", "j"]].to_numpy()
            new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(1)])
            end = np.repeat(np.r_[new[1:], len(rows)], np.diff(np.r_[new, len(rows)]))
            value = rows["fingerprint"].to_numpy()
            root = linked(value.view(np.uint64), end, radius)
            moved = root != np.arange(len(rows))
            return pd.DataFrame({"a": value[moved], "b": value[root[moved]]})

        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            key = batch[["choice", "bits", "i", "j"]].to_numpy()
            same = (key == key[-1]).all(1)
            cut = int(np.argmax(same))  # rows are sorted, so the last group is a suffix
            if held and cut == 0 and (held[-1][["choice", "bits", "i", "j"]].to_numpy()[-1] == key[0]).all():
                held.append(batch)
                continue
            yield compared(pd.concat([*held, batch[:cut]]))
            held = [batch[cut:]]
        if held:
            yield compared(pd.concat(held))

    group = ["choice", "bits", "i", "j"]
    return dealt.repartition(*group).sortWithinPartitions(*group, "fingerprint").mapInPandas(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id reachable over such links, the
    document's own included. Documents without words have fingerprint 0 and are
    linked like any other. A null text counts as empty; a null doc_id stays a row
    and never becomes a component's id unless it holds no other. Repeated ids stay
    repeated rows; an empty table gives no rows; other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one whose id is the group's.

    Rows that repeat that id all stay, as do rows without an id.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
