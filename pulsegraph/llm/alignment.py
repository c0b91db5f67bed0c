"""Aligning the tokens of two tokenizers.

The tokens of a text spell it byte for byte, so the sizes of their own bytes tell where each ends.
Tokens between two places where tokens of both end form a group, and tokens of one group are linked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsegraph.llm import packing
from pulsegraph.session import checkpoint_dir

#: Documents are counted in chunks of about this many different links.
LINKS_PER_CHUNK = 1 << 20
#: Documents whose groups and links a task holds at a time. They take several times the room of the texts.
ROWS = 512


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """A byte-level vocabulary of ``tokenizers``.

    Where its ``.tiktoken`` form lies beside the ``.json`` file, that encodes: the same ids, several times faster.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        ranks = path.removesuffix(".json") + ".tiktoken"
        self.ranks, self.tokenizer = (ranks, None) if os.path.exists(ranks) else (None, tokenizer)
        letters = _byte_letters()
        words = sorted((i, word) for word, i in tokenizer.get_vocab().items())
        self.bytes = np.empty(words[-1][0] + 1, object)
        self.bytes[:] = b""
        for i, word in words:
            self.bytes[i] = bytes(letters[c] for c in word) if all(c in letters for c in word) else word.encode()
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, whole: str) -> np.ndarray:
        """The ids of a text that begins with a space."""
        if self.ranks:
            return packing.encode(whole, self.ranks, special=False).astype(np.int64)
        return np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids, np.int64)


class Pieces:
    """A vocabulary of ``sentencepiece`` with byte fallback, which puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = np.empty(len(ids), object)
        for i in ids:
            piece = self.model.id_to_piece(i)
            self.bytes[i] = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, whole: str) -> np.ndarray:
        """The ids of a text that begins with a space, which the vocabulary puts there itself."""
        return np.array(self.model.encode(whole[1:]), np.int64)


@cache
def _vocabularies(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces, np.ndarray]:
    """Both vocabularies, and every id as text with each of the three signs that may follow it."""
    a, b = ByteLevel(byte_level), Pieces(pieces)
    ids = range(max(len(a.bytes), len(b.bytes)))
    return a, b, np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], object)


def token_ends(vocabulary: ByteLevel | Pieces, whole: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids and the byte at which each ends; None if the tokens spell something else than ``data``."""
    ids = vocabulary.encode(whole)
    if b"".join(vocabulary.bytes[ids]) != data:
        return None
    return ids, np.cumsum(vocabulary.sizes[ids])


def _links(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of ids that share a group, as one number, and how many of their occurrences do.

    Equal ids of a group are counted first, so a long group without a common end stays small.
    """
    (a, times_a), (b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((group_a, ids_a), (group_b, ids_b)))
    partners = np.bincount(b >> 32)
    first = np.cumsum(partners) - partners
    n = partners[a >> 32]
    at_a = np.repeat(np.arange(len(a)), n)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(n) - n, n) + first[a >> 32].repeat(n)
    low = 0xFFFFFFFF
    pairs, where = np.unique((a[at_a] & low) << 32 | (b[at_b] & low), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, where, times_a[at_a] * times_b[at_b])
    return pairs, times


def _aligned(text: str | None, a: ByteLevel, b: Pieces, names: np.ndarray) -> tuple:
    """``n_a, n_b, n_groups, groups, pairs, times`` of one text."""
    whole = " " + (text or "")
    data = whole.encode()
    found_a = token_ends(a, whole, data) if text else None
    found_b = token_ends(b, whole, data) if found_a else None
    if found_b is None:
        return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    (ids_a, ends_a), (ids_b, ends_b) = found_a, found_b
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    last_a, last_b = (np.diff(g, append=len(cuts)) > 0 for g in (group_a, group_b))
    # The ids in the order of the text, those of a before those of b within a group.
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    signs = np.concatenate([np.where(last_a, 1, 0), np.where(last_b, 2, 0)])
    groups = "".join(names[signs[order], np.concatenate([ids_a, ids_b])[order]])[:-1]
    return len(ids_a), len(ids_b), len(cuts), groups, *_links(ids_a, group_a, ids_b, group_b)


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, chunk bigint, a array<int>, b array<int>, times array<bigint>"


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The token groups of every document: ``doc_id, n_a, n_b, n_groups, groups`` and its links.

    ``byte_level`` is a vocabulary file of ``tokenizers`` (a), ``pieces`` one of ``sentencepiece`` (b).
    Both read the text with a space before it; the names of special tokens are plain text.
    ``groups`` holds the ids as text, ``a1,a2|b1;a3|b2,b3``. Columns ``a, b, times`` are parallel
    arrays: how often each pair of ids is linked; ``chunk`` numbers the documents that
    :func:`count_links` handles together.

    A text that is null, empty, or not spelled exactly by both tokenizers has no tokens, an
    empty ``groups`` and no links. Repeated rows stay. An empty table gives no rows. Other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(byte_level, pieces)
        chunk, room = TaskContext.get().partitionId() << 32, LINKS_PER_CHUNK
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            rows, chunks = [], []
            for text in batch.column(1):
                rows.append(_aligned(text.as_py(), *vocabularies))
                chunks.append(chunk)
                room -= len(rows[-1][4])
                if room < 0:
                    chunk, room = chunk + 1, LINKS_PER_CHUNK
            n_a, n_b, n_groups, groups, pairs, times = zip(*rows)
            bounds = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            pairs, times = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (pairs, times))
            listed = [pa.ListArray.from_arrays(bounds, v) for v in ((pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), times)]
            numbers = [pa.array(v, pa.int64()) for v in (n_a, n_b, n_groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(groups, pa.string()), pa.array(chunks, pa.int64()), *listed],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "chunk", "a", "b", "times"],
            )

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Both ids of each link of all rows, as one number."""
    a, b = (pa.chunked_array(table[c]).combine_chunks().flatten() if isinstance(table[c], pa.ChunkedArray) else table[c].flatten() for c in ("a", "b"))
    return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()


def count_links(aligned: DataFrame) -> DataFrame:
    """Weigh the links of every document by how many documents hold the same pair of ids.

    Takes the columns ``chunk, a, b, times`` of :func:`align_tokens` and returns the others with
    ``n_links``, ``n_best`` (links to the id that most documents link with theirs, ties
    included) and ``count_sum`` (documents with the same link, summed over all links).

    The links are written to the checkpoint folder, since all of them are counted before any is
    weighed. Each chunk of documents asks for the counts of its different links once.
    """
    spark = aligned.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/links-{uuid4().hex}"
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch)
            chunks = np.repeat(batch["chunk"].to_numpy(), batch["a"].value_lengths().to_numpy())
            for chunk in np.unique(chunks):
                found, n = np.unique(keys[chunks == chunk], return_counts=True)
                columns = [np.full(len(found), chunk), (found >> 32).astype(np.int32), (found & 0xFFFFFFFF).astype(np.int32), n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "a", "b", "n"])

    asked = aligned.select("chunk", "a", "b").mapInArrow(ask, "chunk bigint, a int, b int, n bigint")
    counts = asked.groupBy("a", "b").agg(F.sum("n").alias("n"))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    weighed = counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    replies = asked.select("chunk", "a", "b").join(weighed, ["a", "b"])
    kept = [f for f in aligned.schema if f.name not in ("chunk", "a", "b", "times")]
    schema = StructType([*kept, *StructType.fromDDL("n_links bigint, n_best bigint, count_sum bigint")])

    def weigh(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        known = replies["a"].to_numpy().astype(np.int64) << 32 | replies["b"].to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known[order], _keys(table))] if len(known) else np.zeros(0, np.int64)
        times = pa.chunked_array(table["times"]).combine_chunks().flatten().to_numpy()
        row = np.repeat(np.arange(len(table)), pa.chunked_array(table["times"]).combine_chunks().value_lengths().to_numpy())
        sums = []
        for weight in (1, replies["best"].to_numpy()[at], replies["n"].to_numpy()[at]):
            total = np.zeros(len(table), np.int64)
            np.add.at(total, row, times * weight)
            sums.append(total)
        return pa.table({**{f.name: table[f.name] for f in kept}, **dict(zip(("n_links", "n_best", "count_sum"), sums))})

    return aligned.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(weigh, schema)
