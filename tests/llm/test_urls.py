"""Test URL list rules on hand-written cases and mined rules against brute force. URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pyarrow as pa

from tallyweave.llm import queries, urls
from tests.llm.support import read_table_rows, table
from tests.support.results import collect_multiset, rows

URL_CASES = {
    "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
    "http://a.b.EXAMPLE.com/en/x": (
        "a.b.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://www.example.com/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://net/es/1": ("net", "/es/1", "net/es/", "block"),
    "http://example.com?to=/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "x://É.net/fr#://a.com/": ("É.net", "/fr", None, None),
    "?://a.net/fr/\nb": ("a.net", "/fr/\nb", "net/fr/", "block"),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, pages):
    return table(spark, pages, page_id=pa.int64(), url=pa.string())


def make_labelled_urls_df(spark, examples):
    return table(spark, examples, url=pa.string(), verdict=pa.string())


def tokenize_url(url):
    parts = dict(zip(("host", "path", "query"), urlsplit(url or "")[1:4]))
    return {
        f"{name}:{word}"
        for name, part in parts.items()
        for word in re.findall(r"[a-z0-9]+", part)
    }


def mine_all_rules(examples, min_support, min_confidence):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in examples:
        for size in range(1, 9):
            for itemset in combinations(sorted(tokenize_url(url)), size):
                itemset_counts[itemset] += 1
                rule_counts[itemset, verdict] += 1
    confidence_by_rule = {
        (itemset, verdict): count / itemset_counts[itemset]
        for (itemset, verdict), count in rule_counts.items()
        if count >= min_support * len(examples)
        and count / itemset_counts[itemset] >= min_confidence
    }
    return {
        (itemset, verdict, rule_counts[itemset, verdict] / len(examples), confidence)
        for (itemset, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence_by_rule.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    }


def random_url(rng):
    host = rng.choice(["free", "news", "wiki"])
    topic = rng.choice(["chips", "maps", "art"])
    return f"https://{host}.{rng.choice(['org', 'biz'])}/{topic}/{rng.randrange(10**6)}?ref=feed"


def test_longest_matching_list_rule_takes_precedence(spark):
    verdicts_df = urls.apply_list_rules(
        make_pages_df(spark, list(enumerate(URL_CASES))), queries.URL_LIST
    )
    assert {url: tuple(rest) for _, url, *rest in rows(verdicts_df)} == URL_CASES


def test_mined_rules_and_verdicts_match_brute_force(spark, tiny_slices):
    rng, examples = random.Random(1), set()
    while len(examples) < 400:
        url = random_url(rng)
        is_spam = {"host:free", "path:chips"} <= tokenize_url(url) or rng.random() < 0.1
        examples.add((url, "block" if is_spam else "allow"))
    edge_cases = [min(examples)] * 200 + [(None, "block"), ("https://free.org/", None)]
    rules_df = urls.mine_rules(
        make_labelled_urls_df(spark, [*examples, *edge_cases]),
        min_support=0.02,
        min_confidence=0.9,
    )
    expected_rules = mine_all_rules(examples, 0.02, 0.9)
    assert {
        (tuple(tokens), *rest) for tokens, *rest in rows(rules_df.drop("rarest_token"))
    } == expected_rules
    assert (("host:free", "path:chips"), "block") in {
        rule[:2] for rule in expected_rules
    }

    def get_expected_verdict(url):
        if url == "https://free.com/chips/":
            return "allow", None
        matching_rules = [
            rule for rule in expected_rules if set(rule[0]) <= tokenize_url(url)
        ]
        best_rule = min(
            matching_rules,
            key=lambda rule: (-rule[3], -rule[2], rule[0]),
            default=((), "allow"),
        )
        return best_rule[1], " ".join(best_rule[0]) or None

    pages = [(n, random_url(rng)) for n in range(200)] + [
        (n, "https://free.biz/chips") for n in range(99)
    ]
    pages += [
        (None, None),
        (1, "https://free.com/chips/"),
        (2, "https://x.org/" + "art/" * 10**5),
    ] * 2
    verdicts_df = urls.judge_urls(
        make_pages_df(spark, pages), queries.URL_LIST, rules_df
    )
    expected = Counter((page_id, *get_expected_verdict(url)) for page_id, url in pages)
    assert collect_multiset(verdicts_df, "page_id", "verdict", "mined_rule") == expected


def test_long_template_does_not_cause_rule_explosion(spark):
    template = "https://ads.biz/" + "/".join(f"part{n}" for n in range(60))
    examples = [(f"{template}/{n}", "block") for n in range(30)]
    examples += [(f"https://wiki.biz/part0/{n}", "allow") for n in range(30, 90)]
    rules_df = urls.mine_rules(make_labelled_urls_df(spark, examples), min_support=0.1)
    verdicts_df = urls.judge_urls(make_pages_df(spark, [(1, template)]), [], rules_df)
    assert rules_df.count() < 20 and rows(verdicts_df, "verdict") == [("block",)]


def test_long_template_yields_one_rule_per_token(spark):
    parts = [f"part{n}" for n in range(30)]
    examples = [(f"https://a.biz/{'/'.join(parts)}/{n}", "block") for n in range(30)]
    examples += [(f"https://a.biz/{n}", "allow") for n in range(30, 90)]
    rules_df = urls.mine_rules(make_labelled_urls_df(spark, examples), min_support=0.1)
    pages_df = make_pages_df(
        spark, [(n, f"https://b.org/{part}") for n, part in enumerate(parts)]
    )
    expected = Counter(("block", f"path:{part}") for part in parts)
    assert (
        collect_multiset(
            urls.judge_urls(pages_df, [], rules_df), "verdict", "mined_rule"
        )
        == expected
    )


def test_long_template_yields_all_pair_rules_when_tokens_also_occur_separately(spark):
    parts = sorted(f"part{n}" for n in range(40))
    examples = [(f"https://a.biz/{'/'.join(parts)}/{n}", "block") for n in range(20)]
    examples += [(f"https://a.biz/{'/'.join(parts)}/", "allow")]
    examples += [
        (f"https://a.biz/{part}/{part}x{n}", "allow")
        for part in parts
        for n in range(3)
    ]
    rules_df = urls.mine_rules(make_labelled_urls_df(spark, examples), min_support=0.1)
    assert {
        (tuple(tokens), *rest) for tokens, *rest in rows(rules_df.drop("rarest_token"))
    } == {
        ((f"path:{first}", f"path:{second}"), "block", 20 / 141, 20 / 21)
        for first, second in combinations(parts, 2)
    }


def test_empty_tables(spark):
    rules_df = urls.mine_rules(make_labelled_urls_df(spark, []))
    assert (
        rows(urls.judge_urls(make_pages_df(spark, []), queries.URL_LIST, rules_df))
        == []
    )
    assert rows(
        urls.judge_urls(make_pages_df(spark, [(1, "a://b")]), [], rules_df), "verdict"
    ) == [("allow",)]


def test_every_page_in_full_table_gets_verdict(spark, medium_data):
    verdicts = queries.url_verdicts(spark, medium_data).collect()
    expected_url_parts = {
        page_id: urlsplit(url)[1:3]
        for page_id, url in read_table_rows(medium_data, "pages", "page_id", "url")
    }
    assert {
        page.page_id: (page.host, page.path) for page in verdicts
    } == expected_url_parts
    assert {page.verdict for page in verdicts if page.rule is None} == {
        "allow",
        "block",
    }
