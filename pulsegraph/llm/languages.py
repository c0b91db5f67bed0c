"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. For each of its bits one
binary n-gram classifier tells the two sides apart. The predicted language is the
one whose codeword loses least against all classifiers' answers, so a few wrong
bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Letters in lower case, other ASCII characters as spaces, bytes of longer characters as they are.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def ngrams(text: str) -> np.ndarray:
    """The buckets of a text's trigrams of bytes."""
    data = FOLD[np.frombuffer(f"  {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    found = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    return found >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """One row of plus and minus ones for each of ``n`` languages.

    Up to seven languages get all different splits in two; more get a fixed
    random code that is long enough to keep them well apart.
    """
    if n <= 7:
        columns = [[1 - 2 * (split >> k & 1) for k in range(n)] for split in range(2, 1 << n, 2)]
        return np.array(columns, np.float64).reshape(-1, n).T
    return np.random.default_rng(n).choice([-1.0, 1.0], (n, 16 * n.bit_length()))


@dataclass
class Model:
    """What the classifiers need: languages, codewords, weights of every bucket for every bit, and trust in each bit."""

    names: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language comes close."""
        if not self.names or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        answer = self.weights[:, ngrams(text)].mean(1)
        loss = np.logaddexp(0, -8 * self.code * answer) @ self.trust
        chance = np.exp(loss.min() - loss)
        best, share = int(loss.argmin()), 1 / chance.sum()
        return self.names[best], float(share), bool(share < 0.6)


def fit(labelled: DataFrame, per_language: int = 2000) -> Model:
    """Fit the classifiers on about ``per_language`` texts of each language.

    ``labelled`` has ``doc_id, text, lang``. The sample is chosen by a hash of
    doc_id, so it does not depend on how rows are stored. Each language's n-gram
    counts are summed on the executors; a bit's weights are the log odds of its two
    sides, each side giving its languages equal say.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Model([], np.zeros((0, 0)), np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, per_language / sizes[n]))))[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                found = ngrams(text.as_py())
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                sums[lang] += np.bincount(found, minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    counts = np.full((len(names), BUCKETS), 0.5)
    summed = sample.select("text", "lang").mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    place = {n: k for k, n in enumerate(names)}
    rows = np.array([place[x] for x in summed["lang"].to_pylist()], np.int64)
    counts[rows, summed["bucket"].to_numpy()] += summed["n"].to_numpy()
    shares, code = counts / counts.sum(1, keepdims=True), codewords(len(names))
    side = lambda sign: ((code.T == sign) / np.maximum((code.T == sign).sum(1, keepdims=True), 1)) @ shares
    weights = np.log(np.maximum(side(1), 1e-12)) - np.log(np.maximum(side(-1), 1e-12))
    # A bit counts by how far apart its classifier holds the languages it was made from.
    apart = ((shares @ weights.T) * code).min(0) if code.size else np.zeros(0)
    trust = np.maximum(apart, 0.01 * max(apart.max(initial=0), 1e-9))
    return Model(names, code, weights.astype(np.float32), trust / max(trust.sum(), 1e-12) * len(trust))


def identify(docs: DataFrame, learn: Column, per_language: int = 2000) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` of every document, after learning from rows where ``learn`` holds.

    Only whole texts are used for predictions. A text that is null or has no letter
    is ``und`` with score 0, as is every text when nothing was labelled. Repeated rows
    are predicted one by one; an empty table gives no rows; other columns are not read.
    """
    model = fit(docs.where(learn), per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            lang, score, close = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(close, pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
