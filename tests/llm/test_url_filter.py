"""Page verdicts: rules row by row, ranks by a dense power iteration."""

from __future__ import annotations

import re

import numpy as np
import pytest

from carelake.llm import url_filter
from carelake.llm.url_filter import RULES, judge_pages, propagate
from tests.llm.rows import read_pandas


def judged_by_rules(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_on_pages(spark, sf001):
    pages = read_pandas(sf001, "pages")
    rows = {r.page_id: r for r in judge_pages(spark.read.parquet(f"{sf001}/pages.parquet")).collect()}
    assert len(rows) == len(pages)
    for page, url in zip(pages["page_id"], pages["url"], strict=True):
        host, path, rule, verdict = judged_by_rules(url)
        r = rows[page]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_links_decide_where_no_rule_fits(spark):
    """Made-up pages: one host is linked from a trusted one, another links to a blocked one."""
    pages = [
        (1, "https://good.com/", '<a href="http://friend.org/x">'),
        (2, "https://bad.net/es/", ""),
        (3, "https://farm.org/", "<a href='//bad.net/es/'><A HREF=https://BAD.net>"),
        (4, "https://friend.org/", None),
        (5, "https://alone.org/", "text"),
        (6, None, "<a href='//bad.net/'>"),
        (6, "no url", ""),
        (None, "x://WWW.Example.COM/en/?a#b", ""),
        (8, "://example.com/en/\nx", ""),
    ]
    docs = spark.createDataFrame([(*p, "x", 0.0) for p in pages], "page_id long, url string, html string, host string, trust double")
    rows = judge_pages(docs).collect()
    assert len(rows) == len(pages)
    assert {r.host: r.verdict for r in rows} == {
        "good.com": "allow", "bad.net": "block", "farm.org": "block", "friend.org": "allow", "alone.org": "allow",
        "": "allow", "www.example.com": "allow", "example.com": "block",
    }
    assert judge_pages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [0, 1])
def test_ranks_as_by_a_dense_matrix(spark, monkeypatch, seed):
    monkeypatch.setattr(url_filter, "CHANGE", 1e-6)
    rng, n = np.random.default_rng(seed), 12
    links = np.where(rng.random((n, n)) < 0.2, rng.integers(1, 4, (n, n)), 0) * (1 - np.eye(n))
    share = links / np.maximum(links.sum(1, keepdims=True), 1)
    seeds = np.zeros((2, n))
    seeds[0, :3], seeds[1, 3:5] = 1 / 3, 1 / 2
    back = share.T / np.maximum(share.sum(0), 1e-300)[:, None]
    expected = seeds.copy()
    for _ in range(300):
        for k, matrix in enumerate((share, back)):
            moved = url_filter.DAMPING * expected[k] @ matrix
            expected[k] = moved + seeds[k] * (1 - moved.sum())
    edges = [(str(a), str(b), float(share[a, b])) for a in range(n) for b in range(n) if share[a, b]]
    given = spark.createDataFrame([(str(k), float(seeds[0, k]), float(seeds[1, k])) for k in range(n)], "host string, trusted double, blocked double")
    ranks = propagate(given, spark.createDataFrame(edges, "source string, target string, share double")).collect()
    assert len(ranks) == n
    for r in ranks:
        assert np.allclose((r.trust, r.distrust), expected[:, int(r.host)])


def test_distrust_reaches_hosts_many_links_away(spark):
    """Made-up hosts in a row: each links to the next, and the last one is blocked."""
    edges = spark.createDataFrame([(f"h{k + 1}", f"h{k}", 1.0) for k in range(22)], "source string, target string, share double")
    seeds = spark.createDataFrame([("h0", 0.0, 1.0), ("good", 1.0, 0.0)], "host string, trusted double, blocked double")
    ranks = {r.host: r for r in propagate(seeds, edges).collect()}
    assert len(ranks) == 24
    assert all(ranks[f"h{k}"].distrust > ranks[f"h{k}"].trust for k in range(23))
