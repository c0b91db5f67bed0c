import pytest

from pulsegraph.llm.hosts import BLOCK_ABOVE, FOLLOW, Rule, host_scores, judge_urls

RULES = (Rule("allow", "com"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "bad.org"))
SCHEMA = "page_id long, url string, html string, host string"


def to(*hosts):
    return "".join(f'<p><a class="x" HREF="https://{h}/page">there</a>' for h in hosts)


def verdicts(spark, rows):
    table = spark.createDataFrame([(i, url, html, "own column") for i, (url, html) in enumerate(rows)], SCHEMA)
    return [tuple(r)[1:] for r in sorted(judge_urls(table, RULES).collect())]


@pytest.mark.parametrize(
    "url, want",
    [
        ("http://a.COM/x?y#z", ("a.com", "/x", "com/", "allow")),
        ("http://com/", ("com", "/", "com/", "allow")),
        ("http://telecom/", ("telecom", "/", None, "allow")),
        ("http://a.com", ("a.com", "", None, "allow")),
        ("http://m.shop.com/en/1", ("m.shop.com", "/en/1", "shop.com/en/", "block")),
        ("http://m.shop.com/EN/1", ("m.shop.com", "/EN/1", "com/", "allow")),
        ("http://m.www.shop.com/en/1", ("m.www.shop.com", "/en/1", "www.shop.com/en/", "allow")),
        ("x?u=http://bad.org/a/b", ("bad.org", "/a/b", "bad.org/", "block")),
        ("http://bad.org?q=/", ("bad.org", "", None, "allow")),
        ("no scheme", ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_longest_rule_decides(spark, url, want):
    assert verdicts(spark, [(url, None)]) == [want]


def test_hosts_that_lead_to_blocked_hosts_are_blocked(spark):
    rows = [
        ("http://bad.org/", ""),
        ("http://leads.org/", to("bad.org")),
        ("http://further.org/", to("leads.org", "further.org")),
        ("http://mixed.org/", to("bad.org", "a.com", "b.com")),
        ("http://linked.org/", None),
        ("http://a.com/", to("linked.org", "bad.org")),
        ("http://broken.org/", "<a <a <a href=" * 50),
    ]
    got = {host: verdict for host, _, _, verdict in verdicts(spark, rows)}
    assert [h for h, v in got.items() if v == "block"] == ["bad.org", "leads.org", "further.org"]


def test_trusted_links_outweigh_distrust(spark):
    tempted = ("http://tempted.org/", to("bad.org"))
    assert verdicts(spark, [("http://bad.org/", ""), tempted])[1][3] == "block"
    friends = [(f"http://{k}.com/", to("tempted.org")) for k in range(4)]
    assert verdicts(spark, [("http://bad.org/", ""), tempted, *friends])[1][3] == "allow"


def test_scores_equal_a_plain_walk(spark):
    links = {"a": "bc", "b": "c", "c": "ad", "e": "d", "f": "f"}
    pairs = [(s, t) for s, ts in links.items() for t in ts if s != t]
    seeds = {"a": (1.0, 0.0), "b": (0.5, 0.5), "d": (0.0, 1.0), "f": (0.0, 0.25)}
    got = {r.host: (r.trust, r.distrust) for r in host_scores(
        spark.createDataFrame(pairs, "src string, dst string"), spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, allowed double, blocked double")
    ).collect()}
    trust, distrust = dict.fromkeys("abcdef", 0.0), dict.fromkeys("abcdef", 0.0)
    for start in "abcdef":
        at = {start: 1.0}
        for _ in range(200):
            onward = {}
            for host, chance in at.items():
                after = [t for s, t in pairs if s == host]
                stop = chance * (1 - FOLLOW) if after else chance
                trust[host] += stop * seeds.get(start, (0, 0))[0]
                distrust[start] += stop * seeds.get(host, (0, 0))[1]
                for t in after:
                    onward[t] = onward.get(t, 0) + chance * FOLLOW / len(after)
            at = onward
    assert set(got) == set("abcdef")
    for host, found in got.items():
        assert found == pytest.approx((trust[host], distrust[host]), abs=2e-3)
    assert 0 < BLOCK_ABOVE < 1


def test_empty_table(spark):
    assert verdicts(spark, []) == []
