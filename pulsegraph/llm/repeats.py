"""Repeated passages across documents, by an enhanced sparse suffix array.

A passage of ``least`` bytes that occurs twice holds the same smallest ``GRAM``-byte
gram both times. Only the suffixes that start at such grams ("anchors") are sorted.
Their common prefixes form a tree of intervals; within an interval, comparing what
stands to the left of the anchors tells which occurrences extend to a repeat of full
length. Most anchors never get that far: those that occur once, and those whose whole
surroundings occurred earlier, are settled by comparing hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsegraph.llm.chunks import Texts, blocks, chunked, joined, squeezed, unsqueezed

GRAM = 32
#: Odd multipliers that mix bits.
MIX, BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BLOCK = 1 << 17


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    x ^= x >> np.uint64(32)
    x *= BASE
    x ^= x >> np.uint64(29)
    return x


def _slid(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position on; ``data`` has 2 * GRAM bytes after the last."""
    words = np.empty(len(data) - 8, np.uint64)
    for k in range(8):
        part = words[k::8]
        part[:] = np.frombuffer(data[k : k + 8 * len(part)].tobytes(), "<u8")
    words = _mixed(words)
    found = words[:-24] + words[8:-16] * np.uint64(3)
    found += words[16:-8] * np.uint64(5)
    found += words[24:] * np.uint64(7)
    return _mixed(found)


class Anchors:
    """The anchors of a chunk's texts: position, hash of the gram, hash of the surroundings."""

    def __init__(self, texts: Texts, least: int):
        data, bounds, width = texts.data, texts.bounds, least - GRAM + 1
        padded = np.concatenate([data, np.zeros(4 * GRAM + least, np.uint8)])
        hashes = np.empty(len(data) + GRAM, np.uint64)
        starts = np.zeros(len(data) + 1, np.int32)  # marks positions where a whole passage fits
        long = np.diff(bounds) >= least
        np.add.at(starts, bounds[:-1][long], 1)
        np.add.at(starts, bounds[1:][long] - least + 1, -1)
        fits = np.cumsum(starts[:-1], dtype=np.int32) > 0
        found = []
        for at in range(0, len(data), BLOCK):
            to = min(at + BLOCK, len(data))
            part = _grams(padded[at : to + width + GRAM + 8])[: to - at + width - 1]
            hashes[at:to] = part[: to - at]
            low = (part >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            chosen = _slid(low, width, np.minimum) * fits[at:to]
            edge = np.zeros(width - 1, np.uint32)
            found.append(at + np.flatnonzero(_slid(np.concatenate([edge, chosen, edge]), width, np.maximum) == low))
        self.at = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        self.at = self.at[self.at < len(data)]
        doc = np.searchsorted(bounds, self.at, "right") - 1
        self.left = np.minimum(self.at - bounds[doc], width - 1)
        self.right = np.minimum(bounds[doc + 1] - self.at, least)
        self.gram = hashes[self.at]
        # Sums of hashes times powers give any range's hash as a difference.
        power = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), BASE)]))
        back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), np.uint64(pow(int(BASE), -1, 1 << 64)))]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[: len(data)] * power[:-1])])
        first, last = self.at - self.left, self.at + self.right - GRAM + 1
        self.around = _mixed((sums[last] - sums[first]) * back[first] + self.left.astype(np.uint64) * MIX + self.right.astype(np.uint64))


def prefix_intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The interval tree of a sorted suffix array, by one scan with a stack.

    ``common[i]`` is the length of the prefix that suffixes ``i`` and ``i + 1`` share.
    Returns first suffix, last suffix, shared length and the parent's shared length
    of every interval of two suffixes or more.
    """
    found, stack = [], [(0, 0)]
    for i, depth in enumerate([*common.tolist(), 0]):
        first = i
        while depth < stack[-1][1]:
            first, own = stack.pop()
            found.append((first, i, own, max(depth, stack[-1][1])))
        if depth > stack[-1][1]:
            stack.append((first, depth))
    rows = np.array(found, np.int64).reshape(-1, 4)
    return rows[:, 0], rows[:, 1], rows[:, 2], rows[:, 3]


def repeat_reach(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of an earlier occurrence reach around each anchor.

    Rows are anchors in the order of the corpus: the bytes before them (nearest
    first), those from them on, and how many of each are real. Returns the largest
    and the smallest distance by which a passage of ``least`` bytes that holds the
    anchor and also occurs around an earlier one starts before it; -1 if none does.
    """
    n = len(left)
    far, near = np.full(n, -1), np.full(n, -1)
    if n < 2:
        return far, near
    order = np.argsort(np.ascontiguousarray(right).view(f"S{right.shape[1]}").ravel(), kind="stable")
    rows = right[order]
    apart = np.concatenate([rows[1:] != rows[:-1], np.ones((n - 1, 1), bool)], 1)
    common = np.minimum(apart.argmax(1), np.minimum(n_right[order][1:], n_right[order][:-1]))
    first, last, depth, parent = prefix_intervals(common)
    seen = np.zeros(n, np.uint64)
    for o in range(left.shape[1] + 1):
        if o:
            seen = _mixed(seen + left[:, o - 1] + np.uint64(1))
        own = np.flatnonzero((depth >= least - o) & (parent < least - o))
        size = last[own] - first[own] + 1
        inside = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
        member = order[inside]
        key = _mixed(np.repeat(own, size).astype(np.uint64) + np.uint64(1)) ^ seen[member]
        ok = n_left[member] >= o
        member, key = member[ok], key[ok]
        by_place = np.argsort(member)
        member, key = member[by_place], key[by_place]
        again = np.ones(len(member), bool)
        again[np.unique(key, return_index=True)[1]] = False
        hit = member[again]
        near[hit] = np.where(near[hit] < 0, o, near[hit])
        far[hit] = o
    return far, near


def repeated_spans(docs: DataFrame, least: int = 100, per_chunk: int = 2048) -> tuple[DataFrame, DataFrame]:
    """The chunked documents, and ``(chunk, start, end)`` blocks of bytes that repeat earlier ones.

    Positions count the bytes of a chunk's texts side by side.
    """
    texts, chunks = chunked(docs, per_chunk)
    shards = max(8, chunks // 4)
    width = least - GRAM

    def announce(table: pa.Table) -> pa.Table:
        found = Anchors(Texts(table), least)
        rows = blocks(
            table["chunk"][0].as_py(),
            (found.gram % np.uint64(shards)).astype(np.int64),
            shards,
            gram=(found.gram >> np.uint64(32)).astype(np.uint32),
            around=found.around,
            at=found.at.astype(np.uint32),
        )
        return pa.table(rows)

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        (gram, counts), (around, _), (at, _) = (joined(table[c], k) for c, k in (("gram", "u4"), ("around", "u8"), ("at", "u4")))
        _, first = np.unique(around, return_index=True)
        again = np.ones(len(gram), bool)
        again[first] = False
        _, group, sizes = np.unique(gram[first], return_inverse=True, return_counts=True)
        asked = np.zeros(len(gram), bool)
        asked[first[sizes[group] > 1]] = True
        cuts = np.cumsum(counts)[:-1]
        pick = lambda mask: [squeezed(a[m]) for a, m in zip(np.split(at, cuts), np.split(mask, cuts))]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "again": pick(again), "asked": pick(asked)})

    def show(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = Texts(table)
        padded = np.concatenate([np.zeros(width, np.uint8), texts.data, np.zeros(least, np.uint8)])
        rows: dict[str, list] = {c: [] for c in ("chunk", "shard", "at", "n_left", "n_right", "around")}
        for shard, asked in zip(replies["shard"].to_pylist(), replies["asked"]):
            at = unsqueezed(asked.as_py(), "u4").astype(np.int64)
            doc = np.searchsorted(texts.bounds, at, "right") - 1
            n_left, n_right = np.minimum(at - texts.bounds[doc], width), np.minimum(texts.bounds[doc + 1] - at, least)
            around = padded[at[:, None] + np.arange(width + least)]
            for name, values in (("at", at.astype(np.uint32)), ("n_left", n_left.astype(np.uint8)), ("n_right", n_right.astype(np.uint16)), ("around", around)):
                rows[name].append(squeezed(values.ravel()))
            rows["chunk"].append(replies["chunk"][0].as_py())
            rows["shard"].append(shard)
        return pa.table(rows, schema=pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), *((c, pa.binary()) for c in ("at", "n_left", "n_right", "around"))]))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        (at, counts), (n_left, _), (n_right, _), (around, _) = (
            joined(table[c], k) for c, k in (("at", "u4"), ("n_left", "u1"), ("n_right", "u2"), ("around", "u1"))
        )
        around = around.reshape(-1, width + least)
        # Bytes beyond a document's ends are neighbours' and must not count.
        right = np.where(np.arange(least) < n_right[:, None], around[:, width:], 0).astype(np.uint8)
        far, near = repeat_reach(around[:, :width][:, ::-1], right, n_left.astype(np.int64), n_right.astype(np.int64), least)
        start, end, hit = (at - far).astype(np.uint32), (at - near + least).astype(np.uint32), far >= 0
        cuts = np.cumsum(counts)[:-1]
        pick = lambda values: [squeezed(a[m]) for a, m in zip(np.split(values, cuts), np.split(hit, cuts))]
        return pa.table({"chunk": table["chunk"], "start": pick(start), "end": pick(end)})

    sent = texts.groupBy("chunk").applyInArrow(announce, "chunk bigint, shard bigint, gram binary, around binary, at binary")
    settled = sent.groupBy("shard").applyInArrow(settle, "chunk bigint, shard bigint, again binary, asked binary")
    shown = (
        texts.groupBy("chunk")
        .cogroup(settled.select("chunk", "shard", "asked").groupBy("chunk"))
        .applyInArrow(show, "chunk bigint, shard bigint, at binary, n_left binary, n_right binary, around binary")
    )
    compared = shown.groupBy("shard").applyInArrow(compare, "chunk bigint, start binary, end binary")
    empty = F.lit(squeezed(np.zeros(0, np.uint32)))
    spans = compared.select("chunk", empty.alias("again"), "start", "end").unionByName(
        settled.select("chunk", "again", empty.alias("start"), empty.alias("end"))
    )
    return texts, spans


def cut_repeats(docs: DataFrame, least: int = 100, per_chunk: int = 2048) -> DataFrame:
    """What is left of every document once bytes of repeated passages are removed.

    A byte goes when a string of ``least`` bytes that covers it also starts earlier:
    in a document with a smaller doc_id, or further up in its own. Strings are judged
    on the given texts. Returns ``doc_id, rest`` (a struct of
    the other columns), ``kept`` (bytes), ``n_bytes, n_removed,
    n_spans`` (maximal removed runs). Null texts are empty; rows that repeat a doc_id
    are ordered by text, null ids come first; an empty table gives no rows.
    """
    texts, spans = repeated_spans(docs, least, per_chunk)
    width = least - GRAM

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        texts = Texts(table)
        start, end, again = joined(found["start"], "u4")[0], joined(found["end"], "u4")[0], joined(found["again"], "u4")[0].astype(np.int64)
        doc = np.searchsorted(texts.bounds, again, "right") - 1
        steps = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(steps, np.concatenate([start, np.maximum(again - width, texts.bounds[doc])]), 1)
        np.add.at(steps, np.concatenate([end, np.minimum(again + least, texts.bounds[doc + 1])]), -1)
        gone = np.cumsum(steps[:-1]) > 0
        rows = []
        for a, b in zip(texts.bounds[:-1], texts.bounds[1:]):
            part = gone[a:b]
            runs = int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())
            rows.append((texts.data[a:b][~part].tobytes(), b - a, int(part.sum()), runs))
        kept, n_bytes, n_removed, n_spans = zip(*rows) if rows else [[]] * 4
        numbers = {"n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}
        return pa.table({"doc_id": texts.doc_id, "rest": texts.rest, "kept": pa.array(kept, pa.binary()), **{k: pa.array(v, pa.int64()) for k, v in numbers.items()}})

    schema = StructType([texts.schema["doc_id"], texts.schema["rest"]]).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return texts.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame, least: int = 100, per_chunk: int = 2048) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that loses a byte goes whole."""

    def read(kept: pa.ChunkedArray) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), read(batch.column(2))], ["doc_id", "rest", "text"])

    cut = cut_repeats(docs, least, per_chunk).select("doc_id", "rest", "kept")
    schema = StructType([*cut.schema.fields[:2], StructField("text", StringType())])
    return cut.mapInArrow(run, schema).select(*(c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))
