"""Tests for URL rules and host reputation, using synthetic hosts and outcomes."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import queries, urls
from runlens.llm.urls import UrlRule, filter_urls, compute_host_reputation
from tests.helpers import make_df, records, rows
from tests.llm.corpus import assert_runs_in_the_jvm, random_text, read_sample_rows

OUTCOMES_SCHEMA = "url string, is_bad boolean"


def pages(spark, page_urls):
    return make_df(spark, "url string", [(url,) for url in page_urls])


def make_outcomes_df(spark, counts):
    """Build a DataFrame of labelled pages from (bad, good) counts per host."""
    labelled_rows = [
        (f"http://{host}/", i < bad)
        for host, (bad, good) in counts.items()
        for i in range(bad + good)
    ]
    return make_df(spark, OUTCOMES_SCHEMA, labelled_rows)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.com/de/\nx://b": ("É.com", "/de/\nx://b", "com/de/", "block"),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        f"http://{'a.' * 100_000}org/": (f"{'a.' * 100_000}org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = filter_urls(
        pages(spark, expected), make_outcomes_df(spark, {}), queries.URL_RULES
    )
    assert {
        url: tuple(rest)
        for url, *rest in rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    } == expected
    assert_runs_in_the_jvm(verdicts_df)


def test_hosts_inherit_reputation_from_domain_and_suffix(spark, as_on_a_cluster):
    counts = {f"h{i}.site{j}.com": (2, 28) for i in range(3) for j in range(6)}
    counts |= {f"h{i}.spam.com": (28, 2) for i in range(3)} | {
        f"d{i}.test": (29, 1) for i in range(8)
    }
    counts |= {"unlucky.site0.com": (2, 0), "lucky.spam.com": (0, 1)}
    expected = {
        "h0.site0.com": "allow",
        "unlucky.site0.com": "allow",
        "unseen.com": "allow",
        "unseen.elsewhere": "allow",
        "h0.spam.com": "block",
        "me@h0.spam.com.:8080": "block",
        "lucky.spam.com": "block",
        "unseen.spam.com": "block",
        "unseen.test": "block",
        "h1.spam.com": "allow",
    }
    pages_df = pages(spark, [f"http://{host}/" for host in expected])
    verdicts_df = filter_urls(
        pages_df, make_outcomes_df(spark, counts), [UrlRule("allow", "h1.spam.com")]
    )
    assert dict(rows(verdicts_df, "host", "verdict")) == expected


def test_new_domain_with_few_samples_is_not_blocked(spark):
    counts = {
        f"h{i}.site{j}.com": (27, 3) if j < 3 else (3, 27)
        for i in range(3)
        for j in range(8)
    }
    reputation_df = compute_host_reputation(
        make_outcomes_df(spark, counts | {"new.com": (1, 0)})
    )
    [(bad_share, lower_bound)] = rows(
        reputation_df.filter("site = 'new.com'"), "bad_share", "bad_share_bound"
    )
    assert lower_bound < 0.5 < bad_share


def test_posterior_mean_matches_manual_calculation(spark):
    expected = (3 + 1) / (4 + 2)
    for _ in range(3):
        expected = (3 + urls.WEAKEST_PRIOR * expected) / (4 + urls.WEAKEST_PRIOR)
    assert rows(
        compute_host_reputation(make_outcomes_df(spark, {"a.b.com": (3, 1)})),
        "bad_share",
    ) == [(pytest.approx(expected),)]


def test_extracts_registered_domain_and_suffix(spark):
    hosts = ["10.0.0.1", "[::1]:80", "a.b.shop.co.uk", "localhost", "www.example.com"]
    assert rows(
        compute_host_reputation(make_outcomes_df(spark, dict.fromkeys(hosts, (0, 1)))),
        "site",
        "domain",
        "suffix",
    ) == [
        ("10.0.0.1", "10.0.0.1", "(address)"),
        ("[::1]", "[::1]", "(address)"),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("www.example.com", "example.com", "com"),
    ]


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 80, 4000)
    bad_counts = rng.binomial(sizes, rng.beta(6, 14, len(sizes)))
    children_df = make_df(
        spark,
        "parent long, labelled long, bad long",
        zip(np.arange(4000) // 5, sizes, bad_counts, strict=True),
    )
    assert urls.estimate_prior_strength(children_df, "parent") == pytest.approx(
        20, rel=0.15
    )


@pytest.mark.parametrize(("alpha", "beta"), [(5, 5), (30, 4), (3, 40), (500, 400)])
def test_beta_lower_bound_approximates_sampled_quantile(spark, alpha, beta):
    lower_bound = urls.beta_lower_bound(
        F.lit(alpha / (alpha + beta)), F.lit(alpha + beta), 0.95
    )
    expected = np.quantile(np.random.default_rng(1).beta(alpha, beta, 200_000), 0.05)
    assert rows(spark.range(1).select(lower_bound)) == [
        (pytest.approx(expected, abs=0.025),)
    ]


def test_handles_rule_ties_duplicates_column_collisions_and_empty_input(spark):
    pages_df = make_df(
        spark,
        "page_id long, url string, host int, site int, page int",
        [(None, "x://a.com/", 1, 2, 3)] * 2,
    )
    unlabelled_df = make_df(
        spark, OUTCOMES_SCHEMA, [(None, True), ("x://a.com/", None)]
    )
    verdicts_df = filter_urls(
        pages_df,
        unlabelled_df,
        [UrlRule("allow", "a.com/"), UrlRule("block", "a.com/")],
    )
    assert (
        rows(verdicts_df, "page_id", "host", "site", "page", "verdict")
        == [(None, "a.com", 2, 3, "block")] * 2
    )
    assert rows(filter_urls(pages_df.limit(0), unlabelled_df.limit(0))) == []


def test_blocks_host_with_low_quality_pages(spark, tmp_path):
    html_template = (
        "<html><head><title>t</title></head><nav>a | b | c</nav><p>{}</p></html>"
    )
    page_rows = [
        (i, f"http://good.net/{i}", html_template.format(random_text(i, 50)))
        for i in range(40)
    ]
    page_rows += [
        (40 + i, f"http://junk.net/{i}", html_template.format("buy now " * 40))
        for i in range(40)
    ]
    make_df(spark, "page_id long, url string, html string", page_rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = records(queries.url_verdicts(spark, tmp_path))
    assert len(verdicts) == 80
    assert {(row["host"], row["verdict"]) for row in verdicts} == {
        ("good.net", "allow"),
        ("junk.net", "block"),
    }


def compute_expected_posterior_means(counts):
    """Compute each host's posterior mean by hierarchical shrinkage, estimating prior strength per level with ANOVA."""
    labels = defaultdict(list)
    for host, (bad, good) in counts.items():
        for depth in range(4):
            labels[tuple(host.split(".")[::-1][:depth])] += [1] * bad + [0] * good
    means = {(): (sum(labels[()]) + 1) / (len(labels[()]) + 2)}
    for depth in (1, 2, 3):
        groups = {node: group for node, group in labels.items() if len(node) == depth}
        degrees_of_freedom = len(groups) - len({node[:-1] for node in groups})
        within_var = sum(np.var(group) * len(group) for group in groups.values()) / (
            len(labels[()]) - len(groups)
        )
        between_sum_sq = sum(
            len(group) * (np.mean(group) - np.mean(labels[node[:-1]])) ** 2
            for node, group in groups.items()
        )
        weight = sum(
            len(group) * (1 - len(group) / len(labels[node[:-1]]))
            for node, group in groups.items()
        )
        between_var = max(
            (between_sum_sq - degrees_of_freedom * within_var) / weight, 1e-12
        )
        prior_strength = np.clip(
            within_var / between_var, urls.WEAKEST_PRIOR, urls.STRONGEST_PRIOR
        )
        means |= {
            node: (sum(group) + prior_strength * means[node[:-1]])
            / (len(group) + prior_strength)
            for node, group in groups.items()
        }
    return {
        ".".join(node[::-1]): mean for node, mean in means.items() if len(node) == 3
    }


def test_hierarchical_reputation_matches_reference_implementation(spark):
    rng, counts = random.Random(6), {}
    for suffix, suffix_rate in {"com": 0.2, "net": 0.35, "biz": 0.6}.items():
        for domain in range(8):
            domain_rate = suffix_rate + rng.uniform(-0.15, 0.15)
            for host in range(rng.randint(1, 5)):
                host_rate, size = domain_rate + rng.uniform(-0.2, 0.2), rng.randint(
                    1, 60
                )
                bad = sum(rng.random() < host_rate for _ in range(size))
                counts[f"h{host}.d{domain}.{suffix}"] = (bad, size - bad)
    actual = dict(
        rows(
            compute_host_reputation(make_outcomes_df(spark, counts)),
            "site",
            "bad_share",
        )
    )
    assert actual == pytest.approx(compute_expected_posterior_means(counts))


def test_verdicts_match_reference_implementation_with_null_urls_and_html(
    spark, data_root, tmp_path
):
    edge_cases = [
        {"page_id": -1, "url": "http://A.example.ORG/es/"},
        {"page_id": -2, "html": "x"},
        {"page_id": -3, "url": ""},
    ]
    page_rows = read_sample_rows(data_root, "pages") + edge_cases
    make_df(spark, "page_id long, url string, html string", page_rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_by_id = {
        row["page_id"]: row for row in records(queries.url_verdicts(spark, tmp_path))
    }
    assert len(verdicts_by_id) == len(page_rows)
    for page in page_rows:
        host, slash, rest = re.split(
            "[?#]", (page.get("url") or "").partition("://")[2]
        )[0].partition("/")
        url_suffixes = [
            ".".join(host.lower().split(".")[start:]) + slash + rest
            for start in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if any(suffix.startswith(rule.pattern) for suffix in url_suffixes)
        ]
        rule, row = (
            max(matching_rules, key=lambda r: len(r.pattern), default=None),
            verdicts_by_id[page["page_id"]],
        )
        assert (row["host"], row["path"], row["rule"]) == (
            host.lower(),
            slash + rest,
            rule and rule.pattern,
        )
        assert row["verdict"] == (
            rule.verdict
            if rule
            else "block" if row["bad_share_bound"] > 0.5 else "allow"
        )
