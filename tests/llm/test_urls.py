import re

import numpy as np
from pyspark.sql.functions import col

from aidlens.llm import queries
from aidlens.llm.urls import Rule, UrlFilter, beta_lower_bound
from aidlens.sources.inputs import create_small_dataframe
from tests.llm.support import ascii_lower, documents, read_stored_rows
from tests.support import assert_rows

# All URLs and labels in these tests are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://EXAMPLE.com/en/A?x=/#y",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/1",
    "http://awww.example.com/en/1",
    "http://net/es/",
    "http://a.net?u=http://b.com/",
    "http://É.net/fr/a\nb#c",
    "http://example.com:80/en/",
    "http://a.net/es/" + "x" * 10**5,
]


def make_pages_df(spark, urls):
    return documents(spark, enumerate(urls), "page_id long, url string")


def make_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/{page}", page < num_bad)
        for host, (num_bad, total) in counts.items()
        for page in range(total)
    ]
    return documents(spark, rows, "url string, bad boolean")


def expected_rule_match(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = ascii_lower(host_and_path.partition("/")[0])
    path = host_and_path[len(host) :]
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_query_applies_url_rules(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir).toArrow()
    assert_rows(
        verdicts.select(range(5)),
        [
            expected_rule_match(*row)
            for row in read_stored_rows(medium_dir, "pages", "page_id", "url")
        ],
    )
    assert max(verdicts["labelled_pages"].to_pylist()) > 0


def test_rules_apply_to_edge_case_urls_without_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[5]),
        (5, EDGE_CASE_URLS[5]),
    ]
    verdicts_df = UrlFilter(queries.URL_RULES).judge(
        documents(spark, rows, "page_id long, url string"), make_outcomes_df(spark, {})
    )
    assert_rows(
        verdicts_df.toArrow().select(range(5)),
        [expected_rule_match(*row) for row in rows],
    )


def test_verdicts_use_host_and_domain_reputation(spark, no_broadcasts):
    counts = {
        f"h{host}.good{domain}.test": (host % 3, 30)
        for domain in range(4)
        for host in range(10)
    }
    counts |= {f"h{host}.farm.co.uk": (29, 30) for host in range(20)}
    counts |= {"unlucky.good0.test": (1, 1), "hacked.good1.test": (190, 200)}
    expected = {
        "h0.good0.test/": "allow",
        "unlucky.good0.test/": "allow",
        "hacked.good1.test/": "block",
        "hacked.good1.test/help/": "allow",
        "user@new.farm.co.uk:8080/": "block",
        "new.good2.test/": "allow",
        "never.seen.invalid/": "allow",
        "192.0.2.1/": "allow",
        "tie.test/": "block",
    }
    rules = [
        Rule("allow", "good1.test", "/help/"),
        Rule("allow", "tie.test"),
        Rule("block", "tie.test"),
    ]
    verdicts_df = UrlFilter(rules).judge(
        make_pages_df(spark, [f"http://{url}" for url in expected]),
        make_outcomes_df(spark, counts),
    )
    assert_rows(verdicts_df.select("page_id", "verdict"), enumerate(expected.values()))


def test_shrinkage_mse_is_close_to_true_prior_mse(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 12, 1000)
    totals = rng.integers(1, 20, 1000)
    num_bad = rng.binomial(totals, true_rates)
    counts = {
        f"h{host:04d}.example.org": pair
        for host, pair in enumerate(zip(num_bad.tolist(), totals))
    }
    fitted_rates = (
        UrlFilter()
        .reputation(make_outcomes_df(spark, counts))
        .toArrow()
        .sort_by("host")["bad_share"]
        .to_numpy()
    )
    fitted_mse, oracle_mse, raw_mse = (
        np.mean((rates - true_rates) ** 2)
        for rates in (fitted_rates, (num_bad + 4) / (totals + 16), num_bad / totals)
    )
    assert fitted_mse < 1.05 * oracle_mse < raw_mse / 2


def test_beta_lower_bound_conservatively_approximates_quantile(spark):
    shapes = [
        (0.2, 5.0),
        (1.0, 1.0),
        (3.0, 0.8),
        (2.0, 30.0),
        (12.0, 4.0),
        (900.0, 600.0),
    ]
    df = create_small_dataframe(spark, shapes, "alpha double, beta double")
    for alpha, beta, bound in df.select(
        "*", beta_lower_bound(col("alpha"), col("beta"), 0.95)
    ).collect():
        quantile = np.quantile(np.random.default_rng(0).beta(alpha, beta, 10**6), 0.05)
        assert quantile - 0.015 < bound < quantile + 0.005


def test_empty_input_returns_no_verdicts(spark):
    assert (
        UrlFilter()
        .judge(make_pages_df(spark, []), make_outcomes_df(spark, {}))
        .collect()
        == []
    )
