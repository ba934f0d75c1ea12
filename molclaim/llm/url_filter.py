"""URL filtering with hand-written site rules and association rules mined from labelled URLs by FP-growth.

Everything here runs in the JVM. The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII
letters lowercased. The path extends from there to the next ``?`` or ``#``. Both are empty if there is no ``://``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
)

from molclaim.operators.skew import prepare_lookup, join_many_to_many
from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.session import (
    create_empty_dataframe,
    repartition_if_small,
    default_partition_count,
)
from molclaim.runtime.sized import SizedTable

TOKEN_RULES_SCHEMA = "tokens array<string>, support bigint, confidence double"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds. A rule has at most ``max_tokens`` tokens and must match at least ``min_count`` bad URLs
    and a ``min_support`` fraction of all bad URLs. At least ``min_confidence`` of its labelled matches must be bad.

    FP-growth enumerates every subset of a frequent itemset, so it only gets URLs with up to ``basket_size`` frequent
    tokens, which bounds its output by ``2 ** basket_size / min_support``. Longer URLs are mined level by level with
    Apriori. All itemsets are counted over all URLs, so the resulting rules do not depend on ``basket_size``.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    max_tokens: int = 4
    basket_size: int = 12


def url_host(url: Column) -> Column:
    return translate(
        regexp_extract(nvl(url, lit("")), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    return regexp_extract(nvl(url, lit("")), _HOST_AND_PATH, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by component: ``host:shop``, ``path:cart``, ``query:ref``."""
    query = regexp_extract(nvl(url, lit("")), _HOST_AND_PATH + r"([^#]*)", 3)

    def tokenize_component(component: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            *map(
                tokenize_component,
                ("host", "path", "query"),
                (url_host(url), url_path(url), query),
            )
        )
    )


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules (``tokens``, ``support``, ``confidence``) that predict bad URLs from ``url`` and ``is_bad`` rows.

    A rule's tokens are sorted rarest first. A rule is pruned if removing one token gives at least the same
    confidence. Rows containing nulls are ignored, and duplicate URLs count once and are labelled bad by strict
    majority vote. The result is empty if there are no bad URLs.
    """
    labels_by_url = labelled.where("url IS NOT NULL AND is_bad IS NOT NULL").groupBy(
        "url"
    )
    baskets = labels_by_url.agg(expr("2 * count_if(is_bad) > count(*) AS is_bad"))
    baskets = baskets.select(
        url_tokens(col("url")), "is_bad", monotonically_increasing_id()
    )
    baskets, (bad_count,) = materialize_with_metrics(
        baskets.toDF("basket", "is_bad", "id"), "count_if(is_bad)"
    )
    min_support_count = max(
        config.min_count, math.ceil(config.min_support * bad_count), 1
    )
    if bad_count < min_support_count:
        return create_empty_dataframe(labelled.sparkSession, TOKEN_RULES_SCHEMA)

    items = baskets.select("id", "is_bad", explode("basket").alias("token"))
    frequent_tokens = SizedTable.write(
        items.groupBy("token")
        .agg(*_label_count_aggs())
        .where(col("support") >= min_support_count)
    )
    transactions = (
        items.where("is_bad")
        .join(frequent_tokens.for_join(), "token")
        .groupBy("id")
        .agg(_collect_tokens_by_rarity("basket"))
    )
    is_short = f"size(basket) <= {config.basket_size}"
    transactions, (short_count, total_count) = materialize_with_metrics(
        transactions.drop("id"), f"count_if({is_short})", "count(*)"
    )

    itemset_counts = [
        frequent_tokens.rows.selectExpr("array(token) AS tokens", "support", "harmless")
    ]
    if short_count < total_count:
        itemset_counts += _mine_frequent_itemsets(
            transactions.where(f"NOT {is_short}"),
            itemset_counts[0],
            baskets,
            min_support_count,
            config.max_tokens,
        )
    if short_count >= min_support_count:
        num_partitions = default_partition_count(labelled.sparkSession)
        fp_growth = FPGrowth(
            itemsCol="basket",
            minSupport=(min_support_count - 0.5) / short_count,
            numPartitions=num_partitions,
        )
        itemsets = fp_growth.fit(transactions.where(is_short)).freqItemsets
        itemset_tokens = itemsets.where(
            size("items").between(2, config.max_tokens)
        ).withColumn("token", explode("items"))
        candidates = (
            itemset_tokens.join(frequent_tokens.for_join(), "token")
            .groupBy("items")
            .agg(_collect_tokens_by_rarity("tokens"))
        )
        itemset_counts.append(
            _count_itemset_support(candidates.select("tokens"), baskets)
        )
    return _filter_by_confidence(
        reduce(DataFrame.union, itemset_counts).distinct(), config.min_confidence
    )


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, token_rules: DataFrame
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, site ``rule``, mined ``token_rule`` and ``confidence``, and ``verdict``.

    A site rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. The longest
    rule takes precedence, then the longer host, then "block". If no site rule matches, URLs containing all tokens of
    a mined rule are blocked and all others, including null URLs, are allowed. The reported mined rule has the highest
    confidence, with ties broken by support. All rows are preserved, including duplicates. Existing columns with the
    output names are replaced; others are preserved.
    """
    # Treat null URLs as empty, and join on a digest to keep the join key small for long URLs.
    key = unhex(sha2(nvl(col("url"), lit("")), 256))
    urls = materialize(pages.select(key.alias("key"), "url").dropDuplicates(["key"]))
    baskets = urls.select("key", url_tokens(col("url")).alias("basket"))
    best_rule = expr("max(struct(confidence, support, tokens)) AS mined")
    token_matches = (
        _match_token_rules(baskets, token_rules).groupBy("key").agg(best_rule)
    )
    rule_matches = prepare_lookup(
        _match_site_rules(urls, site_rules).join(token_matches, "key", "full")
    )

    joined = pages.select(struct("*").alias("page"), key.alias("key"), "url").join(
        rule_matches, "key", "left"
    )
    page = (
        col("page")
        .withField("host", url_host(col("url")))
        .withField("path", url_path(col("url")))
        .withField("rule", col("site.rule"))
        .withField(
            "verdict", expr("nvl(site.verdict, if(mined IS NULL, 'allow', 'block'))")
        )
        .withField("token_rule", array_join(sort_array("mined.tokens"), " "))
        .withField("confidence", col("mined.confidence"))
    )
    return joined.select(page.alias("page")).select("page.*")


def _mine_frequent_itemsets(
    transactions: DataFrame,
    singletons: DataFrame,
    baskets: DataFrame,
    min_support_count: int,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield, level by level, the itemsets in ``transactions`` that are frequent across all ``baskets``.

    Uses Apriori (Agrawal and Srikant 1994). An itemset is pruned unless each token excludes a harmless URL that the
    other tokens match. Otherwise the itemset and all its supersets would have at least the same confidence without
    that token, so none of them can be a rule.
    """
    transactions = materialize(transactions.distinct())
    level = singletons
    for _ in range(max_tokens - 1):
        extendable = level.where("harmless > 0")
        remaining_tokens = "slice(basket, int(array_position(basket, element_at(tokens, -1))) + 1, size(basket))"
        extended = _match_token_rules(
            transactions, extendable.select("tokens")
        ).withColumn("added", expr(f"explode({remaining_tokens})"))
        candidates = (
            _explode_subsets(
                extended.selectExpr("array_append(tokens, added) AS tokens").distinct()
            )
            .join(extendable.selectExpr("tokens AS part", "harmless"), "part")
            .groupBy("tokens")
            .agg(expr("min(harmless) AS to_beat"), expr("count(*) AS parts"))
            .where("parts = size(tokens)")
        )
        candidate_counts = _count_itemset_support(candidates.drop("parts"), baskets)
        next_level = candidate_counts.where(
            f"support >= {min_support_count} AND harmless < to_beat"
        ).drop("to_beat")
        level, (count,) = materialize_with_metrics(next_level, "count(*)")
        if not count:
            return
        yield level


def _filter_by_confidence(
    itemset_counts: DataFrame, min_confidence: float
) -> DataFrame:
    """Keep itemsets that meet ``min_confidence`` and have higher confidence than each of their immediate subsets."""
    rules = itemset_counts.selectExpr(
        "tokens", "support", "support / (support + harmless) AS confidence"
    )
    rules = materialize(rules.where(col("confidence") >= min_confidence))
    subset_rules = rules.selectExpr("tokens AS part", "confidence AS part_confidence")
    redundant = (
        _explode_subsets(rules)
        .join(subset_rules, "part")
        .where("part_confidence >= confidence")
        .select("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per immediate subset (``part``) of each itemset: its ``tokens`` with one token removed."""
    return itemsets.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS part"
    )


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``site`` rule per ``key``, joining on host suffixes up to the maximum rule depth."""
    rules = SizedTable.write(
        site_rules.selectExpr("host AS domain", "path AS prefix", "verdict")
    )
    max_depth = rules.rows.agg(
        expr(r"nvl(max(size(split(domain, '[.]'))), 1)")
    ).first()[0]
    parsed = urls.select(
        "key", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    domain_matches = join_many_to_many(
        parsed.withColumn("domain", explode(domains)), rules, ["domain"]
    )
    precedence = "struct(length(domain || prefix), length(domain), verdict = 'block')"
    best_rule = expr(
        f"max_by(struct(domain || prefix AS rule, verdict), {precedence}) AS site"
    )
    return (
        domain_matches.where("startswith(path, prefix)").groupBy("key").agg(best_rule)
    )


def _match_token_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose ``tokens`` it contains, via an inverted index on each rule's rarest token."""
    index = SizedTable.write(rules.withColumn("token", col("tokens")[0]))
    postings = baskets.withColumn("token", explode("basket"))
    return join_many_to_many(postings, index, ["token"]).where(
        "forall(tokens, token -> array_contains(basket, token))"
    )


def _count_itemset_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count bad and harmless baskets per itemset. The join has high fan-out, so even small inputs are repartitioned."""
    return (
        _match_token_rules(repartition_if_small(baskets), itemsets)
        .groupBy(*itemsets.columns)
        .agg(*_label_count_aggs())
    )


def _label_count_aggs() -> list[Column]:
    return [
        expr("count_if(is_bad) AS support"),
        expr("count_if(NOT is_bad) AS harmless"),
    ]


def _collect_tokens_by_rarity(alias: str) -> Column:
    """Return an aggregate expression that collects the tokens of a URL or itemset in ascending order of frequency."""
    return expr(
        f"sort_array(collect_list(struct(support + harmless, token))).token AS {alias}"
    )
