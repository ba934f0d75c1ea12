import random
import re
from itertools import combinations

import pytest

from molclaim.llm import queries
from molclaim.llm.url_filter import (
    TOKEN_RULES_SCHEMA,
    MiningConfig,
    classify_urls,
    mine_rules,
)
from tests.llm.corpora import read_sample_rows
from tests.support import assert_same_rows, create_dataframe, table_to_rows

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def reference_verdict(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.partition("/")[0].encode().lower().decode()
    path = host_and_path[len(host) :]
    rule_parts = {rule: rule.partition("/") for rule in RULES}
    matching_rules = [
        rule
        for rule, (domain, _, path_prefix) in rule_parts.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def generate_labelled_urls(count, seed):
    """Yield (url, true label, noisy label, tokens) tuples, with about 3% of the noisy labels flipped.

    A URL is bad if its host is "casino" or its path contains both "free" and "pills" (neither is bad alone).
    """
    rng = random.Random(seed)
    for i in range(count):
        host, path_words = rng.choice(
            ["news", "shop", "wiki", "blog", "casino"]
        ), rng.sample("free pills a b c".split(), 2)
        is_bad = host == "casino" or set(path_words) == {"free", "pills"}
        tokens = {f"host:{host}", "host:test", *(f"path:{word}" for word in path_words)}
        yield f"https://{host}.test/{'-'.join(path_words)}/{i}", is_bad, is_bad != (
            rng.random() < 0.03
        ), tokens


def reference_rules(examples, config):
    """Mine rules from (label, token set) pairs by brute force, counting every token combination."""
    metrics = {}
    for size in range(1, config.max_tokens + 1):
        for rule in map(
            frozenset,
            combinations(set().union(*(tokens for _, tokens in examples)), size),
        ):
            labels = [label for label, tokens in examples if rule <= tokens]
            if (
                sum(labels) >= config.min_count
                and sum(labels) / len(labels) >= config.min_confidence
            ):
                metrics[rule] = sum(labels), sum(labels) / len(labels)
    return [
        (sorted(rule), support, confidence)
        for rule, (support, confidence) in metrics.items()
        if all(metrics.get(rule - {token}, (0, 0))[1] < confidence for token in rule)
    ]


def sorted_rules(rules):
    return [(sorted(tokens), *metrics) for tokens, *metrics in table_to_rows(rules)]


def test_mined_rules_match_brute_force_reference(session):
    urls = list(generate_labelled_urls(1500, 1))
    config = MiningConfig(min_count=20, max_tokens=3)
    rules = mine_rules(
        create_dataframe(
            session, [(url, label) for url, _, label, _ in urls], LABELLED_URLS_SCHEMA
        ),
        config,
    )
    assert_same_rows(
        sorted_rules(rules), reference_rules([row[2:] for row in urls], config)
    )

    held_out_urls = create_dataframe(
        session,
        [row[:2] for row in generate_labelled_urls(300, 2)],
        LABELLED_URLS_SCHEMA,
    )
    classified = classify_urls(held_out_urls, session.sql(queries.SITE_RULES), rules)
    assert set(table_to_rows(classified, "is_bad", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }
    assert not re.search(
        "Python|InArrow|NestedLoop",
        classified._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("basket_size", [0, 6, 12])
def test_mines_all_rules_from_urls_with_many_tokens(spark, basket_size):
    # Synthetic URLs are bad with probability 0.9 if they contain all three frequent tokens, and 0.1 otherwise.
    rng = random.Random(3)
    config = MiningConfig(min_count=15, basket_size=basket_size)
    rows, examples = [], []
    for i in range(600):
        words = {word for word in "abc" if rng.random() < 0.7}
        is_bad = rng.random() < (0.9 if len(words) == 3 else 0.1)
        words |= {
            word for word in "defghij" if rng.random() < (0.5 if is_bad else 0.25)
        }
        rows.append((f"https://test/{'-'.join(sorted(words))}/{i}", is_bad))
        examples.append((is_bad, {"host:test", *(f"path:{word}" for word in words)}))
    expected = reference_rules(examples, config)
    assert ["path:a", "path:b", "path:c"] in [tokens for tokens, *_ in expected]
    assert_same_rows(
        sorted_rules(
            mine_rules(create_dataframe(spark, rows, LABELLED_URLS_SCHEMA), config)
        ),
        expected,
    )


def test_prunes_combinations_of_tokens_that_always_cooccur(session):
    path = "/".join(a + b for a in "abcdef" for b in "klmnopqrst")
    rows = [(f"http://mixed.test/{path}/{i}", i > 1) for i in range(12)]
    rules = table_to_rows(
        mine_rules(create_dataframe(session, rows, LABELLED_URLS_SCHEMA))
    )
    assert [(len(tokens), support) for tokens, support, _ in rules] == [(1, 10)] * 62


def test_long_near_duplicate_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefghij" for b in "klmnopqrst")
    rows = [(f"http://spam.test/{path}/{i}", True) for i in range(30)]
    rules = mine_rules(
        create_dataframe(
            spark,
            [*rows, *rows, (None, True), ("http://a.test", None)],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert {(len(tokens), support) for tokens, support, _ in table_to_rows(rules)} == {
        (1, 30)
    }


@pytest.mark.parametrize(
    "rows", [[], [("http://a.test/", False)], [(str(i), True) for i in range(20)]]
)
def test_returns_no_rules_without_valid_positive_examples(spark, rows):
    assert mine_rules(create_dataframe(spark, rows, LABELLED_URLS_SCHEMA)).isEmpty()


def test_site_rules_handle_edge_case_urls(session):
    urls = [
        *(
            None,
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://NET/",
            "http://a.net?x=/",
            "x://net/#://",
        ),
        *(
            "http://WWW.Example.net/en/1",
            "http://example.net/EN/",
            "http://myexample.net/en/",
            "http://a.net:80/",
        ),
        *(
            "http://Ä.example.com/de/\n?q#f",
            "ftp://a.org/fr",
            "ftp://a.org/fr/",
            "ftp://a.org/fr/",
            "http://planet/",
        ),
        f"http://{'a.' * 50_000}net/{'b/' * 50_000}",
    ]
    pages = create_dataframe(
        session, [(None, url) for url in urls], "page_id bigint, url string"
    )
    pages = pages.selectExpr("*", "1 AS host", "2 AS key", "3 AS page")
    site_rules = session.sql(queries.SITE_RULES)
    empty_token_rules = create_dataframe(session, [], TOKEN_RULES_SCHEMA)
    classified = table_to_rows(
        classify_urls(pages, site_rules, empty_token_rules),
        "url",
        "key",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert_same_rows(classified, [(url, 2, 3, *reference_verdict(url)) for url in urls])
    assert classify_urls(pages.limit(0), site_rules, empty_token_rules).isEmpty()


def test_site_rule_overrides_mined_rule(spark):
    pages = create_dataframe(
        spark, [("http://casino.org/fr/",), ("http://casino.org/it/",)], "url string"
    )
    mined_rules = create_dataframe(
        spark,
        [(["host:casino"], 10, 0.9), (["path:it", "host:casino"], 10, 1.0)],
        TOKEN_RULES_SCHEMA,
    )
    classified = table_to_rows(
        classify_urls(pages, spark.sql(queries.SITE_RULES), mined_rules),
        "verdict",
        "token_rule",
    )
    assert_same_rows(
        classified, [("allow", "host:casino"), ("block", "host:casino path:it")]
    )


def test_verdict_query(spark, data_root):
    expected = [
        (page_id, *reference_verdict(url))
        for page_id, url in read_sample_rows(data_root, "pages", "page_id", "url")
    ]
    classified = queries.url_verdicts(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        table_to_rows(classified, "page_id", "host", "path", "rule", "verdict"),
        expected,
    )
