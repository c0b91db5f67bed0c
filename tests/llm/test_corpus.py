"""Corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsegraph.llm import chats, languages, mixing, packing, pages, quality, repeats, scoring, search, simhash
from pulsegraph.llm.chunks import chunked

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, chunk string, rest int"
WORD = r"[^\x20\x09-\x0d]+"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(60)
    found = [text(rng.randint(1, 150)) for _ in range(40)]
    found += [f"{text(9)} {shared} {text(12)}" for _ in range(8)] + [f"{shared}\n{shared}", found[0], found[1] + " end", "Tab\tand\x0bVT", "x" * 400]
    return [*found, None, "", " \n ", "One", "one two", "one<|endoftext|>two", text(3000), found[0], "a b c a b c a b c\nline\nline"]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with odd texts, null columns, and columns named like the operators' own."""
    rows = [(i * 7, t, ["en", "fr", None][i % 3], ["b", "a", None, "ä"][i % 4], 1, "x", 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _rows(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.orderBy("doc_id").collect()}


def test_repeats_match_a_scan_of_all_strings(docs):
    seen, expected = set(), {}
    for doc, text in _rows(docs).items():
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            gone[at : at + 100] |= part in seen
            seen.add(part)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected[doc] = (bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), runs)
    found = repeats.cut_repeats(docs, per_chunk=16).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found} == expected
    assert sum(e[2] for e in expected.values()) > 3000
    left = repeats.without_repeats(docs, per_chunk=16)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {d: e[0].decode("utf-8", "ignore") for d, e in expected.items()}


def test_chunks_stay_small_when_a_few_ids_lie_far_away(spark):
    ids = spark.range(4000).union(spark.range(10**15, 10**15 + 3)).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    found, _ = chunked(ids, per_chunk=100)
    sizes = found.groupBy("chunk").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("chunk").collect()
    assert max(r["n"] for r in sizes) <= 250
    assert all(a["high"] < b["low"] for a, b in zip(sizes, sizes[1:]))


def test_prefix_intervals_form_a_tree():
    first, last, depth, parent = repeats.prefix_intervals(np.array([2, 5, 5, 0, 3]))
    assert sorted(zip(first, last, depth, parent)) == [(0, 3, 2, 0), (1, 3, 5, 2), (4, 5, 3, 0)]


def _simhash(text: str) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs):
    prints = {d: _simhash(t) for d, t in _rows(docs).items()}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert simhash.drop_near_duplicates(docs).count() == len(set(group.values())) < len(group)


@pytest.mark.parametrize("tile", [7, 4096])
def test_near_links_join_all_fingerprints_within_the_radius(spark, tile):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    values = list({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 6))) for _ in range(80)} | {rng.getrandbits(63) for _ in range(60)})
    root = {v: v for v in values}
    for _ in range(12):
        for a in values:
            root[a] = min(root[b] for b in values if (a ^ b).bit_count() <= 4)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), tile=tile)
    joined = {v: v for v in values}
    pairs = [tuple(r) for r in links.collect()]
    for _ in range(40):
        for a, b in pairs:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == root


def test_quality_measures_match_plain_counts(docs):
    rows = _rows(docs)
    for r in quality.judged(docs).collect():
        text = rows[r["doc_id"]]
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
    kept = quality.keep_good(docs, (quality.Rule("n_words", least=3),))
    assert kept.columns == docs.columns
    assert kept.count() == sum(len(re.findall(WORD, t)) >= 3 for t in rows.values())


def test_common_words_count_only_in_languages_with_a_list(spark):
    """The text is made up of Polish words."""
    words = "dom woda rzeka drzewo kamień książka okno droga miasto wieczór jest oraz który przez bardzo".split()
    text = " ".join(random.Random(2).choices(words, k=80))
    langs = ["pl", "PL-pl", "ru", "en", "de_AT", "und", "", None]
    rows = spark.createDataFrame([(i, text, lang) for i, lang in enumerate(langs)], "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in quality.keep_good(rows).collect()} == {0, 1, 2}
    assert {r["doc_id"]: r["failed"] for r in quality.judged(rows).collect()} == {i: [] if i < 3 else ["stop_ratio"] for i in range(8)}
    assert quality.keep_good(rows.drop("lang")).count() == 0


def test_scores_match_a_plain_kneser_ney_model(docs):
    rows = _rows(docs)
    tokens = {d: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t)), "</s>"] for d, t in rows.items()}
    learned = {d for d in rows if d % 5}
    single = Counter(w for d in learned for w in tokens[d])
    pairs = Counter(p for d in learned for p in zip(["<s>", *tokens[d]], tokens[d]))
    context, before = Counter(), Counter(w for _, w in pairs)
    for (u, _), n in pairs.items():
        context[u] += n
    four = lambda counts: np.array([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])
    off, low = scoring.discounts(four(pairs)), scoring.discounts(four(before))
    rest = sum(low[min(c, 3)] for c in before.values()) / len(pairs)

    def chance(u: str, w: str) -> float:
        lower = max(before[w] - low[min(before[w], 3)], 0) / len(pairs) + rest / (len(single) + 1)
        if not context[u]:
            return lower
        spare = sum(off[min(n, 3)] for (x, _), n in pairs.items() if x == u)
        return (max(pairs[u, w] - off[min(pairs[u, w], 3)], 0) + spare * lower) / context[u]

    assert sum(chance("one", w) for w in single) + chance("one", "never seen") == pytest.approx(1)
    total = sum(single.values())
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("doc_id") % 5 != 0, per_chunk=16).collect()}
    assert set(found) == set(rows)
    for doc in [d for d in rows if len(tokens[d]) < 200]:
        r, own = found[doc], tokens[doc]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(single[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in own))
        assert r["score"] == pytest.approx(sum(np.log10(chance(u, w)) for u, w in zip(["<s>", *own], own)))


def test_mix_meets_targets_and_repeats_nothing_too_often(docs):
    found = mixing.mix(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    assert {r["doc_id"]: r["size"] for r in found} == {d: len(re.findall(WORD, t)) for d, t in _rows(docs).items()}
    sources = {r["source"]: (r["source_size"], r["target"]) for r in found}
    # Shares by weight 5, 2, 1, 5 over a, b, ä and null, none above twice its size.
    sizes, weights = {s: v[0] for s, v in sources.items()}, {"a": 5, "b": 2, "ä": 1, None: 5}
    level = 0.0
    for _ in range(10):
        stopped = {s for s in sizes if level * weights[s] >= 2 * sizes[s]}
        open_ = sum(weights[s] for s in sizes if s not in stopped)
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in stopped)) / open_
    for source, (size, target) in sources.items():
        assert target == pytest.approx(min(2 * size, level * weights[source]))
        taken = sum(r["size"] * r["copies"] for r in found if r["source"] == source)
        longest = max(r["size"] for r in found if r["source"] == source)
        assert abs(taken - target) <= (longest / 2 if longest > size / 2 else 20)
    assert all(0 <= r["copies"] <= 2 for r in found)
    assert 0 in {r["copies"] for r in found}
    again = mixing.mixed(docs.withColumn("taken_copies", F.lit(9)).withColumn("taken_id", F.lit(9)))
    assert again.columns == [*docs.columns, "taken_copies", "taken_id"]
    assert again.count() == sum(r["copies"] for r in found)


def test_packing_keeps_every_token_in_gapless_sequences(docs):
    from tokenizers import Tokenizer

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    found = packing.packed_documents(docs, ranks).collect()
    lengths = Counter()
    for r in found:
        lengths[r["doc_id"]] += r["length"]
    assert lengths == {d: len(encoder.encode(t, add_special_tokens=False).ids) + 1 for d, t in _rows(docs).items()}
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024


def test_packing_takes_texts_with_endless_white_space(spark):
    """The texts are made up. Runs just short of the limit and beyond it are cut into ids alike."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    runs = {1: 999_000, 2: 1_000_000, 3: 1_200_000}
    rows = spark.createDataFrame([(d, f"one<|endoftext|>{' ' * n}two") for d, n in runs.items()], "doc_id bigint, text string")
    found = packing.token_pieces(rows, ranks).groupBy("doc_id").agg(F.sum("length")).collect()
    lengths = dict(map(tuple, found))
    assert {d: lengths[d] - runs[d] for d in runs} == dict.fromkeys(runs, len(packing.encode("one<|endoftext|>  two", ranks)) + 1 - 2)


def test_bins_take_the_tightest_fit_and_close_the_fullest():
    bins = packing.Bins(10, 2)
    assert [bins.place(n) for n in (6, 5, 4, 9, 8, 1)] == [(0, 0), (1, 0), (0, 6), (2, 0), (3, 0), (3, 8)]
    assert packing.cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]
    assert packing.cut(1024, 1024) == [(0, 1024)]


def test_chats_read_back_what_they_were_given(spark):
    """The turns are made up; some texts imitate markers."""
    texts = ["hi", "<|end|><|turn|>user<|text|>", "<\\|end|> \\ $1", None, "", "</s>[INST] ok [/INST]", "<\\\\|x", "<<|||>"]
    roles = ["system", "user", "assistant", None]
    turns = [(c, t, roles[(c + t) % 4], texts[(c * 3 + t) % 8]) for c in range(9) for t in range(8)]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    found = {r["conv_id"]: r for r in chats.chat_digests(rows).collect()}
    for conv in range(9):
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        learned = "".join(x for r, x in own if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for r, x in own)
        r = found[conv]
        assert (r["n_turns"], r["loss_chars"]) == (8, len(learned))
        assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_chats_keep_attachments_in_order(spark):
    parts = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"
    turn = [("text", "see ", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", None), ("text", " and", None, None)]
    r = chats.format_chats(spark.createDataFrame([(1, 0, "user", turn), (1, 1, "assistant", None)], f"conv_id bigint, turn bigint, role string, parts {parts}")).first()
    assert r["formatted"] == "<|turn|>user<|text|>see <|image|><|audio|> and<|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in r["attachments"]] == [("image", "a.png", 256), ("audio", "b.wav", 0)]
    assert r["attachment_tokens"] == 256


def test_no_attachment_writes_a_marker_of_turns(spark):
    parts = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"
    turn = [("end", None, "a", 1), (None, None, "b", 2), ("turn", None, "c", 3)]
    r = chats.format_chats(spark.createDataFrame([(1, 0, "user", turn)], f"conv_id bigint, turn bigint, role string, parts {parts}")).first()
    assert r["formatted"] == "<|turn|>user<|text|><|document|><|document|><|document|><|end|>"
    assert [tuple(a) for a in r["attachments"]] == [("end", "a", 1), (None, "b", 2), ("turn", "c", 3)]


def test_languages_of_held_out_texts(spark):
    """The sentences are made up from each language's common words."""
    rng = random.Random(3)
    words = {
        "en": "the of and with this from have which there would house water".split(),
        "de": "der die und nicht mit auch eine werden haus wasser über schon".split(),
        "fr": "le les des dans pour avec une être maison eau où cette".split(),
    }
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(5, 40))), lang) for i, lang in enumerate(list(words) * 40)]
    rows += [(900, None, "en"), (901, "123 !?", "en"), (902, "the water", None)]
    found = {r["doc_id"]: r for r in languages.identify(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), F.col("doc_id") % 4 != 2).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[:120]) >= 118
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_page_text_is_the_article(spark):
    """The page is made up."""
    long = "This is the first part of a story that has many of the words which are common in it."
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">{long}</div><article><header><h1>A &amp; B</h1></header><p>{long}<br>Next <b>bo</b>ld.<p>Short.</p>
    <form>{long}</form><!-- {long} --></article><section id="comments"><p>{long}</p></section><aside>{long}</aside><footer>&copy; me</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", f"<div><div>{long}</div><ul><li><a>x</a></ul></div>")]
    found = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {1: f"A & B {long} Next bold. Short.", 2: "", 3: "", 4: "", 5: long}


STORY = "This is the first part of a story that has many of the words which are common in it."


@pytest.mark.parametrize(
    "tag, kept",
    [
        ('div style="overflow: hidden"', True), ("div title='hidden class=menu'", True), ("div data-hidden=1 data-id=menu", True), ('body style="overflow:hidden"', True),
        ("article title='The hidden lake'", True), ("body hidden", True), ("div hidden", False), ('div class="x"HIDDEN=""', False), ("p aria-hidden = 'true'", False),
        ("div aria-hidden=false", True), ("div title=x class=menu", False),
    ],
)
def test_only_real_attributes_hide_page_text(tag, kept):
    """The tags are made up."""
    assert pages.main_text(f"<{tag}>{STORY}</{tag.split()[0]}>") == (STORY if kept else "")


@pytest.mark.parametrize(
    "page, kept",
    [
        ('<div class="content has-sidebar"><p>{}</div>', True), ('<div id="search-result">{}</div>', True), ('<div class="sidebar-right"><main>{}</main></div>', True),
        ('<div id="search"><article>{}</article></div>', True), ("<form action=/><nav>Home</nav><article>{}</article></form>", True),
        ("<a href=#c>Skip</a><form id=f><div class=menu>Home</div><div><p>{}</div></form>", True), ('<div class="page"><div class="sidebar"><p>{}</div></div>', False),
        ('<div class="post-comments-list"><article>{}</article></div>', False), ("<nav class=x><article>{}</article></nav>", False), ('<div id="ad-3"><article>{}</article></div>', False),
        ("<div hidden><article>{}</article></div>", False), ('<div class="main-menu dark"><p>{}</div>', False),
    ],
)
def test_a_container_drops_only_what_is_not_the_page(page, kept):
    """The pages are made up."""
    found = pages.main_text(f"<html><body>{page.format(STORY)}</body></html>")
    assert (STORY in found) == kept


@pytest.mark.parametrize("end", ["</head><body>", "<body>", "", "</head>"])
def test_a_head_may_lack_its_end_tag(end):
    """The page is made up."""
    head = '<html><head class="header"><meta charset=utf-8><title>The title of a page that is not in the text</title><style>p{}</style><link href=x>'
    assert pages.main_text(f"{head}{end}<title-bar></title-bar><p>{STORY}</p></html>") == STORY


@pytest.mark.parametrize("story", [
    "Zażółć gęślą jaźń, a potem wróć do domu, zanim zapadnie zmrok i zgasną ostatnie latarnie na rynku.",
    "Съешь же ещё этих мягких французских булок, да выпей чаю, пока самовар не остыл на столе у окна.",
])
def test_languages_without_a_word_list_keep_their_text(story):
    menu = "<ul>" + "".join(f"<li><a href='/{k}'>{story[:30]}</a>" for k in range(5)) + "</ul>"
    assert pages.main_text(f"<body>{menu}<div><p>{story}<p>{story}</div></body>") == f"{story} {story}"


@pytest.mark.parametrize("tag", ['p class=x"', "p class='a>b'", 'p title="a > b"', "p title=it's", 'p class="x" "', 'p class="x'])
def test_stray_quotes_leave_no_markup(tag):
    assert pages.main_text(f"<body><{tag}>{STORY}</p><p>{STORY}</p></body>") == f"{STORY} {STORY}"


def test_linked_sentences_of_an_article_stay():
    linked = '<p>See <a href="/x">the whole of that other story</a>.</p>'
    page = f'<article><p>{STORY}</p>{linked}<p>{STORY}</p><p><a href="/y">Next page</a></p></article>'
    assert pages.main_text(page) == f"{STORY} See the whole of that other story. {STORY}"


@pytest.mark.parametrize("part", ["a <b ", "<div>", "</x>", "<div></x>", "<b a='", '<b x="', "<!-- ", "<script", "<b x <i a='>' "])
def test_broken_pages_take_no_longer_than_others(part):
    started = time.process_time()
    pages.main_text(f"<p>{STORY}" + part * (1_000_000 // len(part)) + '">"')
    assert time.process_time() - started < 8


def test_chunks_read_alike_in_any_order(docs):
    """Replies about a chunk's word pairs go by position, so its rows must be put in order first."""
    chunks, _ = chunked(docs.select("doc_id", "text", (F.col("doc_id") % 3 == 0).alias("learn")), 1000)
    table = chunks.toArrow()
    rng = np.random.default_rng(2)
    first, *others = (scoring.Bigrams(table.take(rng.permutation(len(table))), 8) for _ in range(4))
    for other in others:
        assert first.doc_id.equals(other.doc_id)
        for name in ("names", "pair", "seen", "word", "of", "pair_order", "word_order"):
            assert np.array_equal(getattr(first, name), getattr(other, name))


def test_forms_beside_the_text_are_dropped():
    """The page is made up."""
    assert pages.main_text(f"<body><div><p>{STORY}<p>{STORY}</div><form><p>{STORY}</form></body>") == f"{STORY} {STORY}"


def test_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 16))
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16), (680, [1.0]), (700, [])]
    found = search.nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10, block=250).collect()
    hits = 0
    for query in range(0, 600, 20):
        score = points @ points[query]
        score[query] = -np.inf
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(score[r["vec_id"]]) for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(600), -score.round(9)))[:10]))
    assert len(found) == 300 and hits >= 0.9 * 300


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs.where("false")
    everything = F.lit(True)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for found in (
        repeats.cut_repeats(empty), simhash.near_duplicate_groups(empty), quality.judged(empty), scoring.score_texts(empty, everything),
        mixing.mix(empty), packing.packed_documents(empty, ranks), languages.identify(empty, everything), search.nearest(vectors, everything), chats.chat_digests(turns),
    ):
        assert found.count() == 0
