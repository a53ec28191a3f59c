"""Allow or block URLs using a curated list, falling back to rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.session import shuffle_partitions
from tallyweave.workspace import LoopState, materialize, materialize_result

ALLOW, BLOCK = "allow", "block"
# A rule index larger than this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_RULES = 200_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ListRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` as the path prefix."""

    verdict: str
    host: str
    path: str


def apply_list_rules(pages: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by the longer host. Rule and verdict are
    null if no rule matches.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    parsed = pages.select(
        "page_id",
        "url",
        F.translate(
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            _ASCII_UPPERCASE,
            _ASCII_UPPERCASE.lower(),
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule[1])
        )
        return host_matches & path.startswith(rule[2])

    longest_first = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    rules_array = F.lit([list(rule) for rule in longest_first]).cast(
        "array<array<string>>"
    )
    best_rule = F.get(F.filter(rules_array, matches_url), 0)
    return parsed.withColumns(
        {"rule": F.concat(best_rule[1], best_rule[2]), "verdict": best_rule[0]}
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    max_basket_size: int = 10,
) -> DataFrame:
    """Mine association rules that predict the ``verdict`` of a ``url`` from its ``tokens``.

    A rule must hold for ``min_support`` of the distinct labelled URLs, be correct for
    ``min_confidence`` of those containing its tokens, and have higher confidence than every rule
    with one of its tokens removed. Rows containing nulls are ignored, and duplicate URLs count
    once per verdict.

    Tokens that always co-occur are merged into one item, written ``a|b``, which any of them
    matches. FP-growth enumerates every frequent itemset, and their number doubles with each item of
    a common URL template. So if any URL has more than ``max_basket_size`` frequent items, a pruned
    level-wise search is used instead. Both algorithms find every rule.
    """

    def build_rules() -> DataFrame:
        deduplicated = labelled.select("url", "verdict").dropna().distinct()
        examples = deduplicated.select(
            F.xxhash64("url", "verdict"), url_tokens("url"), "verdict"
        )
        examples = materialize(examples.toDF("example", "present", "label"), "urls")
        n_examples = examples.count()
        n_partitions = shuffle_partitions(labelled.sparkSession)
        frequent_items = materialize(
            _frequent_items(examples, min_support * n_examples), "items"
        )
        baskets = materialize(_build_baskets(examples, frequent_items), "baskets")
        if n_examples and baskets.filter(F.size("items") > max_basket_size).isEmpty():
            transactions = baskets.select(
                F.array_append("items", F.col("label")).alias("items")
            )
            fp_growth = FPGrowth(minSupport=min_support, numPartitions=n_partitions)
            itemsets = fp_growth.fit(transactions).freqItemsets
        else:
            itemsets = _mine_minimal_itemsets(baskets, min_support * n_examples)
        return _derive_confident_rules(
            materialize(itemsets, "itemsets"),
            frequent_items,
            n_examples,
            min_confidence,
        )

    return materialize_result(build_rules, "url-rules")


def judge_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign every page a ``verdict`` using ``apply_list_rules``, falling back to mined rules.

    Mined rules are ranked by confidence, then support, then tokens. The best rule's tokens are
    returned as ``mined_rule``. A URL that matches no rule, including a null URL, is allowed.
    Duplicate rows get the same result.
    """
    list_results = apply_list_rules(pages, list_rules)
    unmatched_urls = list_results.filter(F.isnull("rule")).select("url").distinct()
    joined = salted_lookup_join(
        list_results,
        _select_best_rules(unmatched_urls, mined_rules),
        ["url"],
        identity=["page_id"],
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )


def url_tokens(url: str) -> Column:
    """Return the distinct tokens of a URL's host, path and query, each prefixed with its part."""
    part_patterns = {
        "host": r"://([^/?#]*)",
        "path": r"://[^/?#]*([^?#]*)",
        "query": r"://[^?#]*([^#]*)",
    }

    def tokenize_part(part: str) -> Column:
        text = F.lower(F.regexp_extract(url, part_patterns[part], 1))
        words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, part_patterns)))


def _frequent_items(examples: DataFrame, min_count: float) -> DataFrame:
    """Merge frequent tokens that always co-occur into an ``item``, keyed by its first ``token``."""
    item = F.array_join(F.sort_array(F.collect_list("token")), "|")
    return (
        examples.select(F.explode("present").alias("token"), "example")
        .groupBy("token")
        .agg(F.count("*").alias("uses"), F.bit_xor("example").alias("examples"))
        .filter(F.col("uses") >= min_count)
        .groupBy("uses", "examples")
        .agg(F.min("token").alias("token"), item.alias("item"))
    )


def _build_baskets(examples: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Return each example's ``label`` and frequent ``items``, each represented by its first token.

    The number of frequent tokens is bounded by the mean tokens per URL divided by the support
    threshold, regardless of the number of URLs. FP-growth also keeps this list on every executor.
    """
    tokens = frequent_items.agg(F.sort_array(F.collect_list("token"))).scalar()
    return examples.select(F.array_intersect(tokens, "present").alias("items"), "label")


def _mine_minimal_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Mine the frequent itemsets that can form rules, level by level, with and without a verdict.

    An itemset can improve on its subsets only if each item reduces its coverage and no subset has
    100% confidence. If it fails this check, so do all its supersets, and they can be pruned.
    """
    tokens, items = F.col("tokens"), F.col("items")
    basket_counts = baskets.groupBy("items", "label").agg(F.count("*").alias("freq"))
    state = LoopState(
        basket_counts.withColumn("tokens", F.array().cast("array<string>")), "fits"
    )
    extension_columns = {
        "tokens": F.array_append(tokens, F.col("col")),
        "items": F.slice(items, F.col("pos") + 2, F.size(items)),
    }
    labelled_itemset = F.struct(
        F.array_append(tokens, F.col("label")).alias("items"), "freq"
    )
    levels, frontier = [], None
    while True:
        candidates = (
            state.rows.select("*", F.posexplode(items))
            .withColumns(extension_columns)
            .drop("pos", "col")
        )
        itemsets = (
            candidates.groupBy("tokens", "label")
            .agg(F.sum("freq").alias("freq"))
            .groupBy("tokens")
            .agg(F.sum("freq"), F.max("freq"), F.collect_list(labelled_itemset))
            .toDF("tokens", "covered", "agreeing", "judged")
            .filter(F.col("agreeing") >= min_count)
        )
        if levels:
            itemsets = (
                itemsets.withColumn("token", F.explode(tokens))
                .withColumn("rest", F.array_remove(tokens, F.col("token")))
                .join(frontier.toDF("rest", "wider"), "rest")
                .filter("covered < wider")
                .groupBy(*itemsets.columns)
                .count()
                .filter(F.col("count") == F.size(tokens))
                .drop("count")
            )
        levels.append(materialize(itemsets, "itemsets"))
        frontier = levels[-1].filter("agreeing < covered").select("tokens", "covered")
        if frontier.isEmpty():
            break
        state.replace(
            salted_lookup_join(
                candidates, frontier.select("tokens"), ["tokens"], "semi", ["items"]
            )
        )
    all_itemsets = union_all(levels)
    with_verdict = all_itemsets.select(F.inline("judged")).filter(
        F.col("freq") >= min_count
    )
    return with_verdict.union(all_itemsets.select("tokens", "covered"))


def _derive_confident_rules(
    itemsets: DataFrame,
    frequent_items: DataFrame,
    n_examples: int,
    min_confidence: float,
) -> DataFrame:
    verdicts = F.lit([ALLOW, BLOCK])
    split_itemsets = itemsets.select(
        F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        "freq",
    ).filter(F.size("tokens") > 0)
    antecedent_counts = split_itemsets.filter(F.isnull("verdict")).select(
        "tokens", F.col("freq").alias("covered")
    )
    rules = (
        split_itemsets.filter(F.isnotnull("verdict"))
        .join(antecedent_counts, "tokens")
        .select(
            "tokens",
            "verdict",
            F.col("freq") / n_examples,
            F.col("freq") / F.col("covered"),
        )
        .toDF("tokens", "verdict", "support", "confidence")
        .filter(F.col("confidence") >= min_confidence)
    )
    parent_rules = rules.drop("support").toDF("rest", "verdict", "to_beat")
    return (
        rules.withColumn("token", F.explode("tokens"))
        .withColumn("rest", F.array_remove("tokens", F.col("token")))
        .join(parent_rules, ["rest", "verdict"], "left")
        .join(frequent_items, "token")
        .groupBy(*rules.columns)
        .agg(
            F.max("to_beat").alias("to_beat"),
            F.sort_array(F.collect_list("item")).alias("items"),
            F.min(F.struct("uses", "item"))["item"].alias("rarest_token"),
        )
        .filter(F.coalesce(F.col("confidence") > F.col("to_beat"), F.lit(True)))
        .select(
            F.col("items").alias("tokens"),
            "verdict",
            "rarest_token",
            "support",
            "confidence",
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each URL's ``present`` tokens against an index of rules keyed by their rarest item.

    In the result, ``tokens`` holds the first token found in the URL for each of the rule's items.
    """

    def first_matching_token(item: Column) -> Column:
        return F.array_min(F.array_intersect(F.split(item, r"\|"), "present"))

    rule_index = rules.withColumn(
        "rarest_token", F.explode(F.split("rarest_token", r"\|"))
    )
    rule_index = (
        F.broadcast(rule_index)
        if rule_index.count() <= MAX_BROADCAST_RULES
        else rule_index
    )
    return (
        urls.withColumn("rarest_token", F.explode("present"))
        .join(rule_index, "rarest_token")
        .withColumn("tokens", F.sort_array(F.transform("tokens", first_matching_token)))
        .filter(F.forall("tokens", F.isnotnull))
    )


def _select_best_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    sort_key = (
        -F.col("confidence"),
        -F.col("support"),
        "tokens",
        "verdict",
        "confidence",
    )
    matches = _match_rules(urls.withColumn("present", url_tokens("url")), mined_rules)
    return matches.groupBy("url").agg(F.min(F.struct(*sort_key)).alias("best"))
