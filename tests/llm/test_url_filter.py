from __future__ import annotations

import random

import pytest

from tablewarden.llm.jobs import URL_RULES
from tablewarden.llm.url_filter import RULE_SCHEMA, RuleTrie, apply_url_rules
from tests.helpers import make_df, get_query_plan
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    with_conflicting_columns,
)

URLS_SCHEMA = "page_id bigint, url string"
EXPECTED_BY_URL = {
    "https://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "allow"),
    "ftp://É.net/es/x://y.com/": ("É.net", "/es/x://y.com/", "net/es/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "://net/fr/"
    + "long/" * 100_000: ("net", "/fr/" + "long/" * 100_000, "net/fr/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_trie_lookup_matches_brute_force():
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", ""], k=rng.randint(0, 3))
        return ".".join(labels), "".join(rng.choices("//ab", k=rng.randint(0, 4)))

    for _ in range(50):
        rules = [
            (rng.choice(["allow", "block"]), *generate_host_and_path())
            for _ in range(30)
        ]
        trie = RuleTrie(rules)
        for host, path in (generate_host_and_path() for _ in range(50)):
            matches = [
                (len(domain + prefix), len(domain), verdict, domain + prefix)
                for verdict, domain, prefix in rules
                if (domain in ("", host) or host.endswith(f".{domain}"))
                and path.startswith(prefix)
            ]
            assert trie.longest_match(host, path) == max(matches, default=None)


@pytest.mark.parametrize("block_bytes", [10**6, 20])
def test_verdicts_are_independent_of_block_size(spark, block_bytes):
    urls = with_conflicting_columns(
        make_df(spark, URLS_SCHEMA, enumerate([*EXPECTED_BY_URL, *EXPECTED_BY_URL])),
        "host",
        "Rule",
    )
    result = apply_url_rules(
        urls, make_df(spark, RULE_SCHEMA, URL_RULES), block_bytes=block_bytes
    )
    rows = collect_sorted_by_id(result, "page_id")
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == 2 * list(
        EXPECTED_BY_URL.values()
    )
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in get_query_plan(result)


def test_block_rule_wins_ties_and_null_rule_fields_are_tolerated(spark):
    rules = [("allow", "a.org", "/"), ("block", "A.org", "/"), ("allow", "b.org", None)]
    rules += [(None, "org", ""), ("allow", None, "")]
    urls = make_df(
        spark, URLS_SCHEMA, enumerate(["x://a.org/", "x://b.org", "x://c.org/"])
    )
    rows = collect_sorted_by_id(
        apply_url_rules(urls, make_df(spark, RULE_SCHEMA, rules), default="block"),
        "page_id",
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.org/", "block"),
        ("b.org", "allow"),
        (None, "block"),
    ]


def test_accepts_empty_inputs_and_rejects_unknown_verdicts(spark):
    empty_rules = make_df(spark, RULE_SCHEMA, [])
    urls = make_df(spark, URLS_SCHEMA, [(1, "x://a/")])
    assert apply_url_rules(urls, empty_rules).first().verdict == "allow"
    assert apply_url_rules(urls.limit(0), empty_rules).collect() == []
    with pytest.raises(ValueError, match="neither allows nor blocks"):
        apply_url_rules(urls, make_df(spark, RULE_SCHEMA, [("deny", "a", "/")]))
