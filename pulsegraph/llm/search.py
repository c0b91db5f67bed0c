"""Nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes, which are cut into substrings of
eight bits, each with an index of its own. Two codes within a Hamming radius agree
on some substring up to the radius divided by the number of substrings, so looking
up the near values of every substring finds all codes within the radius. Their
vectors are then ranked by exact inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.session import checkpoint_dir


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class Coder:
    """Binary codes from rotations fitted to a sample, and a radius that holds its neighbours."""

    def __init__(self, sample: np.ndarray, k: int, rotations: int = 2, recall: float = 0.995, steps: int = 20):
        """Alternate between signs and the rotation that brings the sample closest to them.

        The radius covers a share ``recall`` of the links from 200 sampled vectors to
        their ``k`` nearest in the sample. Among more rows neighbours are nearer, so
        the radius then holds more of them.
        """
        rng, size = np.random.default_rng(7), sample.shape[1]
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        turns = []
        for _ in range(rotations):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for _ in range(steps):
                a, _, b = np.linalg.svd(unit.T @ np.where(unit @ turn > 0, 1.0, -1.0))
                turn = a @ b
            turns.append(turn)
        self.turn = np.concatenate(turns, 1)
        codes, some = self.codes(sample), min(200, len(sample))
        likeness = sample[:some] @ sample.T
        likeness[np.arange(some), np.arange(some)] = -np.inf
        nearest = np.argsort(-likeness, axis=1)[:, : min(k, max(len(sample) - 1, 1))]
        far = np.bitwise_count(codes[:some, None] ^ codes[nearest]).sum(2)
        self.radius = int(np.quantile(far, recall))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.turn > 0, axis=1)


class Index:
    """Codes of one block of rows, and for each substring and value a bitmap of the rows nearby."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius, parts = codes, radius, codes.shape[1]
        values = np.arange(256, dtype=np.uint8)
        self.near = [np.packbits(np.bitwise_count(values[:, None] ^ codes[:, p]) <= radius // parts, axis=1) for p in range(parts)]

    def within(self, code: np.ndarray) -> np.ndarray:
        """Places of all codes within the radius."""
        hit = np.bitwise_or.reduce([near[value] for near, value in zip(self.near, code)])
        found = np.flatnonzero(np.unpackbits(hit, count=len(self.codes)))
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= self.radius]


def nearest(vectors: DataFrame, queries: Column, k: int = 20, sample: int = 10_000, block: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``queries`` holds are
    searched for among all rows with another vec_id. The coder is fitted on at most
    ``sample`` rows, chosen by a hash of vec_id; every row is indexed. Each pair of a
    block of rows and a block of queries is one task's work. A block where fewer than
    ``k`` codes lie within the radius is ranked whole. Equal scores go to the smaller
    vec_id. Vectors that are null or all zero, hold null or non-finite components, or
    differ in length from most of the sample take no part; neither do null ids. An
    empty table gives no rows; other columns are not read.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    sound = sound.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    schema = "query_id bigint, vec_id bigint, score double"
    some = sound.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()["embedding"].to_pylist()
    if not some:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lengths = [len(v) for v in some]
    size = max(set(lengths), key=lengths.count)
    coder = Coder(np.array([v for v in some if len(v) == size]), k)
    sound = sound.where(F.size("embedding") == size)
    rows, asked = sound.agg(F.count("*"), F.count_if("asks")).first()
    n_rows, n_asked = max(1, math.ceil(rows / block)), max(1, math.ceil(asked / block))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sound.select("vec_id", "embedding", place(n_rows).cast("int").alias("i"), every(n_asked).alias("j"))
    right = sound.where("asks").select("vec_id", "embedding", place(n_asked).cast("int").alias("j"), every(n_rows).alias("i"))

    def search(table: pa.Table, questions: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(table) and len(questions):
            names, points = table["vec_id"].to_numpy(), _matrix(table["embedding"], size)
            index = Index(coder.codes(points), coder.radius)
            asked = _matrix(questions["embedding"], size)
            for name, point, code in zip(questions["vec_id"].to_numpy(), asked, coder.codes(asked)):
                near = index.within(code)
                near = near[names[near] != name]
                if len(near) < k:
                    near = np.flatnonzero(names != name)
                score = (points[near] * point).sum(1)
                best = np.lexsort((names[near], -score))[:k]
                found.append((np.full(len(best), name), names[near][best], score[best]))
        query, vec, score = map(np.concatenate, zip(*found))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    pairs = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
