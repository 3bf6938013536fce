"""Test URL rules against hand-computed results and trust propagation against exact PageRank. All hosts are fake."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import create_documents_df, uses_python_udf
from wardledger.llm.link_graph import extract_host_links, propagate_trust
from wardledger.llm.queries import URL_RULES
from wardledger.llm.url_filter import UrlRule, classify_urls, create_rules_df
from wardledger.session import create_local_dataframe

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"


def page_rank(
    links: list[tuple[int, int]], seeds: np.ndarray, damping: float
) -> np.ndarray:
    seeds, adjacency = seeds / seeds.sum(), np.zeros((len(seeds), len(seeds)))
    for source, target in links:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = seeds[:, None]
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * adjacency / adjacency.sum(axis=0),
        (1 - damping) * seeds,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/es/#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://shop.com/fr/a://b/", "shop.com", "/fr/a://b/", "com/fr/", "allow"),
        (
            "://com/de/" + "x" * 300_000,
            "com",
            "/de/" + "x" * 300_000,
            "com/de/",
            "block",
        ),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_documents_df(
        spark,
        [(page_id, case[0], None) for page_id, case in cases_with_ids],
        PAGE_SCHEMA,
    )
    verdicts_df = classify_urls(pages_df, create_rules_df(spark, URL_RULES))
    assert_rows_equal(
        verdicts_df.drop("trust", "distrust"),
        [(page_id, *case[1:]) for page_id, case in cases_with_ids],
    )
    assert not uses_python_udf(get_physical_plan(verdicts_df))


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTP://B.test/p'>b</A><a href=//c.test>c</a><a href="/own">own</a>
        <a href="http://a.test/">self</a><a rel="nofollow" href="http://d.test">d</a><!-- <a href="http://e.test"> -->
        <script>"<a href='http://f.test'>"</script><link href="http://g.test"><a href="https://b.test?again">b</a>"""
    pages_df = create_documents_df(
        spark,
        [(1, "http://a.test/", html), (2, None, html), (3, "http://h.test", None)],
        PAGE_SCHEMA,
    )
    assert_rows_equal(
        extract_host_links(pages_df), [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_scores_match_personalised_page_rank_on_forward_and_reversed_graphs(spark):
    rng = np.random.default_rng(1)
    links = [
        *map(tuple, rng.integers(30, size=(50, 2)).tolist()),
        *((host, 0) for host in range(1, 12)),
    ]
    trusted, blocked = np.zeros((2, 30))
    trusted[[1, 2]], blocked[[0, 7]] = [1, 3], 1
    seeds = zip(map(str, range(30)), trusted, blocked, strict=True)
    scores_df = propagate_trust(
        create_local_dataframe(
            spark,
            [*((str(a), str(b)) for a, b in links * 2), (None, "1")],
            "source STRING, target STRING",
        ),
        create_local_dataframe(
            spark, seeds, "host STRING, trust DOUBLE, distrust DOUBLE"
        ),
        damping=0.5,
    )
    actual = np.zeros((2, 30))
    for host, *host_scores in collect_rows(scores_df):
        actual[:, int(host)] = host_scores
    assert actual[0] == pytest.approx(page_rank(links, trusted, 0.5), abs=1e-3)
    assert actual[1] == pytest.approx(
        page_rank([link[::-1] for link in links], blocked, 0.5), abs=1e-3
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links = {
        "good": ["news"],
        "news": ["spam"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "spam": ["victim"],
        "victim": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}.test/",
            "".join(f'<a href="http://{target}.test">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    rules = [
        UrlRule("allow", "good.test"),
        UrlRule("allow", "spam.test"),
        UrlRule("block", "spam.test"),
        UrlRule("block", None),
    ]
    verdicts_df = classify_urls(
        create_documents_df(spark, rows, PAGE_SCHEMA), create_rules_df(spark, rules)
    )
    assert_rows_equal(
        verdicts_df.filter("verdict = 'block'").select("host"),
        [("spam.test",), ("farm.test",), ("feeder.test",)],
    )


def test_empty_pages_and_rules_return_no_verdicts(spark):
    assert (
        classify_urls(
            create_documents_df(spark, [], PAGE_SCHEMA), create_rules_df(spark, [])
        ).count()
        == 0
    )
