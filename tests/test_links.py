"""Link extraction, graph building and PageRank on small pages built here, plus a brute-force check."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pulsegraph.operators import links as lk
from pulsegraph.plans import links as plans
from pulsegraph.sources.wiki import parse_pages


def page(pid, title, text, redirect=None):
    red = f'\n    <redirect title="{redirect}" />' if redirect else ""
    body = '<text bytes="1" xml:space="preserve" />' if text is None else f'<text bytes="1" xml:space="preserve">{text}</text>'
    return (pid, f"""  <page>
    <title>{title}</title>
    <ns>0</ns>
    <id>{pid}</id>{red}
    <revision>
      <id>{pid * 10}</id>
      <timestamp>2024-01-01T00:00:00Z</timestamp>
      {body}
    </revision>
  </page>""")


@pytest.fixture()
def pages(spark):
    rows = [
        page(1, "A", "[[b|label]] [[C#Part]] [[B]] [[File:x.png]] [[#Top]] [[Missing]] [[AT&amp;T]]\n"
                     "[[File:y.png|see [[D]] here]]\nab[[Open\n"),
        page(2, "E", None),
        page(3, "R &amp; S", "#REDIRECT [[X]]", redirect="X"),
        page(4, "Odd", "[[ Target ]] [[Target|]] [[:Category:X]] [[target]]s [[]] [[a]]]"),
        page(5, "Empty", ""),
    ]
    return parse_pages(spark.createDataFrame(rows, "page_id bigint, page_xml string"))


def test_articles_decode_entities_and_keep_empty_pages(pages):
    got = {r.page_id: r for r in pages.collect()}
    assert got[3].page_title == "R & S" and got[3].redirect_title == "X"
    assert got[2].text == "" and got[5].text == ""
    assert got[1].ns == 0
    assert "\n" in got[1].text


def test_adjacency_cleaning(pages):
    adj = {r.page_title: list(r.links) for r in lk.adjacency(pages).collect()}
    assert adj["A"] == ["B", "C", "B", "Missing", "AT&T"]
    assert adj["E"] == [] and adj["Empty"] == []
    assert adj["R & S"] == ["X"]
    assert adj["Odd"] == [" Target ", "Target", "Target", "A"]


def test_raw_spans_keep_nesting_and_skip_unclosed(pages):
    spans = [r.span for r in lk.link_spans(pages).filter("page_id = 1").orderBy("pos").collect()]
    assert spans == ["b|label", "C#Part", "B", "File:x.png", "#Top", "Missing", "AT&T", "File:y.png|see [[D"]


def small_graph(spark):
    adj = spark.createDataFrame(
        [("A", ["B", "C", "B", "Missing"]), ("B", ["C"]), ("C", []), ("D", ["D"]), ("E", [])],
        "page_title string, links array<string>",
    )
    titles = adj.select("page_title")
    return adj, titles


def brute_force_ranks(edge_list, rounds=None, tol=1e-4, reset=0.15):
    out = defaultdict(int)
    for s, _ in edge_list:
        out[s] += 1
    verts = {v for e in edge_list for v in e}
    r = {v: reset for v in verts}
    n = 0
    while True:
        acc = defaultdict(float)
        for s, d in edge_list:
            acc[d] += r[s] / out[s]
        nr = {v: reset + (1 - reset) * acc[v] for v in verts}
        change = max(abs(nr[v] - r[v]) for v in verts)
        r, n = nr, n + 1
        if (rounds is not None and n == rounds) or (rounds is None and change <= tol):
            return r


def test_pagerank_fixed_rounds_equals_brute_force(spark, sf01):
    edges = plans.link_graph_build(spark, sf01).collect()
    want = brute_force_ranks([(e.src_title, e.dst_title) for e in edges], rounds=10)
    got = {r.page_title: r.rank for r in plans.pagerank_fixed_rounds(spark, sf01).collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-9)


def test_pagerank_converges_near_fixed_point(spark, sf01):
    edges = plans.link_graph_build(spark, sf01).collect()
    want = brute_force_ranks([(e.src_title, e.dst_title) for e in edges], rounds=400)
    got = {r.page_title: r.rank for r in plans.pagerank_by_title(spark, sf01).collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=5e-3)


def test_vertex_ids_unique(spark, sf01):
    ids = plans.vertex_ids(spark, sf01)
    assert ids.count() == ids.select("id").distinct().count() == ids.select("page_title").distinct().count()


def test_graph_text_round_trip(spark, sf01, scratch_dir):
    want = sorted(tuple(r) for r in plans.link_graph_build(spark, sf01).collect())
    got = sorted(tuple(r) for r in plans.graph_text_roundtrip(spark, sf01, f"{scratch_dir}/graph").collect())
    assert got == want


def test_red_links_have_no_page(spark, sf01):
    red = plans.red_link_targets(spark, sf01)
    titles = plans.vertex_ids(spark, sf01).select(F.col("page_title").alias("target"))
    assert red.join(titles, "target").count() == 0
    assert red.filter("n_pages > n_links").count() == 0


def test_landmark_distances_equal_a_plain_search(spark):
    from collections import deque

    from pulsegraph.operators.distances import landmark_distances

    edges = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "B"), ("E", "A"), ("F", "F"), ("C", "G"), ("G", "H")]
    found = landmark_distances(spark.createDataFrame(edges, "src_title string, dst_title string"), spark.createDataFrame([("B",), ("F",), ("X",)], "page_title string"))

    def search(start, edges):
        seen, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for a, b in edges:
                if a == at and b not in seen:
                    seen[b] = seen[at] + 1
                    queue.append(b)
        return seen

    want = set()
    for mark in "BFX":
        forth, back = search(mark, edges), search(mark, [(b, a) for a, b in edges])
        want |= {(mark, page, forth.get(page), back.get(page)) for page in forth.keys() | back.keys()}
    assert {tuple(r) for r in found.collect()} == want
