"""The pipeline's stages in turn, on made-up documents with odd rows and columns named like the operators' own."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rest int, taken_copies int, row string"


@pytest.fixture(scope="module")
def stages(spark):
    """The rows that each stage returned, by its name."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words if k % 3 else ["the", "and", "of", "to", "in", "is", "that"]) for k in range(n))
    shared = text(60)
    texts = [text(120) for _ in range(12)]
    texts += [f"{text(90)} {shared} {text(90)}", f"{text(90)} {shared} {text(90)}", texts[0], None, "", "too short"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), 1, 2, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {"given": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        found[name] = docs.collect()
    return found


def test_only_poor_documents_and_copies_go(stages):
    ids = lambda name: sorted(r["doc_id"] for r in stages[name])
    assert ids("quality rules") == list(range(15))
    kept = ids("near duplicates")
    assert len(kept) == 14 and set(range(1, 14)) < set(kept)


def test_a_shared_passage_stays_once(stages):
    before, after = ({r["doc_id"]: r["text"] for r in stages[name]} for name in ("near duplicates", "repeated passages"))
    assert {d for d in before if before[d] != after[d]} == {13}
    assert 300 < len(before[13]) - len(after[13]) < 600
    assert all(r["n_chars"] == len(r["text"]) for r in stages["repeated passages"])


def test_mixed_documents_are_packed_whole(stages):
    taken = Counter(r["doc_id"] for r in stages["source mix"])
    assert taken and max(taken.values()) <= 2
    assert Counter(r["doc_id"] for r in stages["packing"] if r["piece"] == 0) == taken


def test_stages_keep_all_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert set(stages[name][0].asDict()) == set(stages["given"][0].asDict())
