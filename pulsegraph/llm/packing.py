"""Packing documents into token sequences by bounded-space online best fit."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

END = 2
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


#: How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one special token. Its id follows the merged ones; a text that spells it gets that id.
SPECIAL = "<|endoftext|>"


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@cache
def _tokenizer(path: str, special: bool) -> Tokenizer:
    found = Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")
    found.encode_special_tokens = not special
    return found


def encode(text: str, ranks: str, special: bool = True) -> np.ndarray:
    """The ids of a text. Unless ``special``, the special token's name is plain text.

    The fast encoder gives up on a million white-space characters in a row. Such
    texts go through the vocabulary's ``.json`` form beside ``ranks``: the same ids, slower.
    """
    fast = _encoding(ranks)
    try:
        return fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:
        return np.array(_tokenizer(ranks, special).encode(text, add_special_tokens=False).ids, np.uint32)


def cut(n: int, room: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``n`` ids: all full but the first, which takes the rest."""
    first = n % room or min(n, room)
    return [(0, first), *((at, room) for at in range(first, n, room))]


def token_pieces(docs: DataFrame, ranks: str, room: int = 1024) -> DataFrame:
    """Pieces of at most ``room`` ids: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are its text's, then the end id. Only documents longer than
    ``room`` are cut. A null text counts as empty and is one piece, the end id.
    ``ranks`` is a file of the vocabulary's tokens in base64 with their ids; see :func:`encode`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", ranks), END).astype("<u4")
                rows += [(name, k, a, n, zlib.crc32(ids[a : a + n])) for k, (a, n) in enumerate(cut(len(ids), room))]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class Bins:
    """A fixed number of open sequences, found by their free space.

    Bit ``f`` of ``free`` is set while some open sequence has exactly ``f`` places
    left, so the tightest fit for a piece is the lowest set bit at or above its
    length. When another sequence would be one too many, the fullest closes.
    """

    def __init__(self, room: int, most: int):
        self.room, self.most = room, most
        self.free, self.open, self.count, self.next = 0, [[] for _ in range(room + 1)], 0, 0

    def _take(self, space: int) -> int:
        found = self.open[space].pop()
        if not self.open[space]:
            self.free ^= 1 << space
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it where a piece of ``length`` goes."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            at = self._take(space)
        else:
            space, at, self.next = self.room, self.next, self.next + 1
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        left = space - length
        if left:
            self.free |= 1 << left
            self.open[left].append(at)
            self.count += 1
        return at, self.room - space


def pack(pieces: DataFrame, room: int = 1024, most_open: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences hold at most ``room`` ids, without gaps.

    Full pieces fill a sequence by themselves. The others are dealt over the tasks
    by hash and packed online there, in an order that does not depend on their
    lengths, with ``most_open`` sequences open in each task. Repeated rows are
    packed apart; an empty table gives no rows; other columns are kept.
    """
    key = F.xxhash64("doc_id", "piece", "start")
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, first = Bins(room, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].tolist()]
            found = np.array(placed, np.int64).reshape(-1, 2)
            yield batch.assign(sequence_id=found[:, 0] + first, offset=found[:, 1])

    return pieces.repartition(key).sortWithinPartitions(key, "doc_id", "piece").mapInPandas(run, schema)


def packed_documents(docs: DataFrame, ranks: str, room: int = 1024, most_open: int = 4096) -> DataFrame:
    """Every document's pieces and their places; see :func:`token_pieces` and :func:`pack`."""
    return pack(token_pieces(docs, ranks, room), room, most_open)
