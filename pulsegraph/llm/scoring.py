"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

The model is as large as the corpus, so no worker holds it whole. Its counts lie in
shards, each a sorted array of hashes with its numbers, memory-mapped by the task that
serves it. A chunk of documents asks every shard about its distinct bigrams at once.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegraph.llm.chunks import blocks, chunked, joined, squeezed, steps

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words that no text can hold, since words have no white space.
START, END = " start", " end"
REPLY = "chunk bigint, shard bigint, kind string, found binary, totals array<bigint>"


class SortedTable:
    """Numbers by hash: sorted arrays in an unnamed temporary file, mapped into memory."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """Sum the rows of ``values`` that share a key."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        sums = np.add.reduceat(values[order], new, axis=0) if len(keys) else values.astype(np.int64)
        self.keys, self.values = self._mapped(keys[new]), self._mapped(sums.astype(np.int64))

    @staticmethod
    def _mapped(array: np.ndarray) -> np.ndarray:
        if not array.size:
            return array
        with tempfile.TemporaryFile() as file:
            array.tofile(file)
            file.flush()
            return np.memmap(file, array.dtype, "r", shape=array.shape)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers of ``keys``, all of which are in the table."""
        return np.searchsorted(self.keys, keys)


class Bigrams:
    """A chunk's words and distinct bigrams, in an order that only depends on its texts."""

    def __init__(self, table: pa.Table, shards: int):
        # A group's rows may arrive in another order at each step, and replies go by position.
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
        table = table.take(order).combine_chunks()
        split = pc.ascii_split_whitespace(pc.ascii_lower(table["text"])).combine_chunks()
        words, doc = split.flatten(), pc.list_parent_indices(split).to_numpy()
        full = pc.not_equal(words, "")
        words, doc = words.filter(full).dictionary_encode(), doc[full.to_numpy(zero_copy_only=False)]
        n = table.num_rows
        self.doc_id, learn = table["doc_id"], pc.struct_field(table["rest"], "learn").to_numpy(zero_copy_only=False).astype(bool)
        names = [*words.dictionary.to_pylist(), START, END]
        self.names = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in names], np.uint64)
        lengths = np.bincount(doc, minlength=n)
        after = np.cumsum(lengths + 1)
        self.doc = np.repeat(np.arange(n), lengths + 1)
        self.word = np.full(len(self.doc), len(names) - 1)
        inner = np.ones(len(self.doc), bool)
        inner[after - 1] = False
        self.word[inner] = words.indices.to_numpy()
        self.context = np.r_[0, self.word[:-1]][: len(self.word)]
        self.context[after - lengths - 1] = len(names) - 2
        self.learn = learn[self.doc]
        pair = (self.names[self.context] * MIX + self.names[self.word]) * MIX
        pair ^= pair >> np.uint64(32)
        order = np.argsort(pair)
        new = np.r_[True, pair[order][1:] != pair[order][:-1]][: len(pair)]
        self.of = np.empty(len(pair), np.int64)
        self.of[order] = np.cumsum(new) - 1
        self.pair, self.first = pair[order][new], order[new]
        self.seen = np.bincount(self.of, self.learn, len(self.pair)).astype(np.int64)
        # Places in the shards' replies, which come shard by shard.
        self.pair_shard, self.word_shard = ((h % np.uint64(shards)).astype(np.int64) for h in (self.pair, self.names))
        self.pair_order, self.word_order = np.argsort(self.pair_shard, kind="stable"), np.argsort(self.word_shard, kind="stable")


def _replies(table: pa.Table, kind: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The replies of one kind, shard by shard, and the totals of all shards."""
    table = table.filter(pc.equal(table["kind"], kind)).sort_by("shard")
    found, _ = joined(table["found"], "u4")
    return found.reshape(-1, width).astype(np.int64), np.array(table["totals"].to_pylist(), np.int64).sum(0)


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many things have count 1 to 4."""
    n = np.maximum(n, 1).astype(float)
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1, k - 0.1) for k in (1, 2, 3))])


def _first_four(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def score_texts(docs: DataFrame, learn: Column, per_chunk: int = 2048) -> DataFrame:
    """Every document's log10 probability under a bigram model of the documents where ``learn`` holds.

    Words are runs of anything but ASCII white space, ASCII letters in lower case;
    every text ends with an end token. Returns ``doc_id, n_tokens, n_known`` (tokens
    seen in training), ``train_tokens, base_score`` (a smoothed unigram model) and
    ``score``. A null text counts as empty and still has its end; a null ``learn`` is
    false; repeated rows count as often as they occur; an empty table gives no rows;
    with nothing to learn from, all words are equally likely. Other columns are not read.
    """
    texts, chunks = chunked(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")), per_chunk)
    shards = max(8, chunks // 4)

    def ask(table: pa.Table) -> pa.Table:
        own = Bigrams(table, shards)
        # The low bits chose the shard. In its block hashes ascend, and their steps are short numbers.
        order, high = own.pair_order, own.pair >> np.uint64(16)
        starts = np.flatnonzero(np.diff(own.pair_shard[order], prepend=-1))
        step = np.empty_like(high)
        step[order] = steps(high[order], starts)
        return pa.table(blocks(table["chunk"][0].as_py(), own.pair_shard, shards, step=step, seen=own.seen.astype(np.uint32)))

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        (step, sizes), (seen, _) = joined(table["step"], "u8"), joined(table["seen"], "u4")
        cuts = np.cumsum(sizes)[:-1]
        keys = np.concatenate([np.cumsum(part, dtype=np.uint64) for part in np.split(step, cuts)])
        model = SortedTable(keys, seen.astype(np.int64))
        place = model.find(keys)
        counts = model.values[place]
        # Each learned bigram is counted once, by the first chunk that has it.
        learned = np.flatnonzero(seen)
        mine = np.zeros(len(keys), bool)
        mine[learned[np.unique(place[learned], return_index=True)[1]]] = True
        found = np.stack([counts, mine], 1).astype(np.uint32)
        replies = [squeezed(part.ravel()) for part in np.split(found, cuts)]
        return pa.table({
            "chunk": table["chunk"], "shard": table["shard"], "kind": ["pair"] * len(table), "found": replies,
            "totals": pa.array([_first_four(model.values)] * len(table), pa.list_(pa.int64())),
        })

    def tell(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = Bigrams(table, shards)
        found = np.empty((len(own.pair), 2), np.int64)
        found[own.pair_order], _ = _replies(replies, "pair", 2)
        counts, mine = found[:, 0], found[:, 1] > 0
        context, word, n = own.context[own.first], own.word[own.first], len(own.names)
        columns = {"seen": np.bincount(own.word[own.learn], minlength=n), "before": np.bincount(word[mine], minlength=n)}
        columns["seen"][-2] = np.bincount(own.context[own.learn], minlength=n)[-2]
        for k in (1, 2, 3):
            columns[f"n{k}"] = np.bincount(context[mine & ((counts >= 3) if k == 3 else (counts == k))], minlength=n)
        return pa.table(blocks(table["chunk"][0].as_py(), own.word_shard, shards, name=own.names, **{c: v.astype(np.uint32) for c, v in columns.items()}))

    def total(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        names, sizes = joined(table["name"], "u8")
        model = SortedTable(names, np.stack([joined(table[c], "u4")[0] for c in ("seen", "before", "n1", "n2", "n3")], 1).astype(np.int64))
        found = model.values[model.find(names)].astype(np.uint32)
        words = model.values[model.keys != np.uint64(xxhash.xxh64_intdigest(START))]
        totals = [int(words[:, 0].sum()), int((words[:, 0] > 0).sum()), int(words[:, 1].sum()), *_first_four(words[:, 1]), int((words[:, 1] > 2).sum())]
        return pa.table({
            "chunk": table["chunk"], "shard": table["shard"], "kind": ["word"] * len(table),
            "found": [squeezed(part.ravel()) for part in np.split(found, np.cumsum(sizes)[:-1])],
            "totals": pa.array([totals] * len(table), pa.list_(pa.int64())),
        })

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = Bigrams(table, shards)
        pairs, words = np.empty((len(own.pair), 2), np.int64), np.empty((len(own.names), 5), np.int64)
        pairs[own.pair_order], with_count = _replies(replies, "pair", 2)
        words[own.word_order], (tokens, types, kinds, *with_before, many) = _replies(replies, "word", 5)
        seen, before, ones, twos, threes = words.T
        # Lower order: how many different words a word has followed, then all words alike.
        off = discounts(np.array(with_before))
        rest = (off[1] * with_before[0] + off[2] * with_before[1] + off[3] * many) / kinds if kinds else 1.0
        follows = np.maximum(before - off[np.minimum(before, 3)], 0) / max(kinds, 1) + rest / (types + 1)
        off = discounts(with_count)
        context, word, counts = own.context[own.first], own.word[own.first], pairs[:, 0]
        total, known = np.maximum(seen[context], 1), seen[context] > 0
        backed = np.where(known, (off[1] * ones + off[2] * twos + off[3] * threes)[context] / total, 1.0)
        chance = np.log10(np.maximum(counts - off[np.minimum(counts, 3)], 0) / total + backed * follows[word])
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (types + 1)))
        n = table.num_rows
        sums = lambda values: np.bincount(own.doc, values, n)
        columns = (sums(None).astype(np.int64), sums(seen[own.word] > 0).astype(np.int64), np.full(n, tokens), sums(base[own.word]), sums(chance[own.of]))
        names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        return pa.table({"doc_id": own.doc_id, **dict(zip(names, columns))})

    binary = lambda *names: "chunk bigint, shard bigint, " + ", ".join(f"{c} binary" for c in names)
    asked = texts.groupBy("chunk").applyInArrow(ask, binary("step", "seen"))
    counted = asked.groupBy("shard").applyInArrow(count, REPLY)
    told = texts.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(tell, binary("name", "seen", "before", "n1", "n2", "n3"))
    replies = counted.unionByName(told.groupBy("shard").applyInArrow(total, REPLY))
    schema = StructType([docs.schema["doc_id"]])
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        schema.add(name, kind)
    return texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(score, schema)
