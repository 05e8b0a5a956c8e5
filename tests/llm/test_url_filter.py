import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from meterlake.llm.url_filter import apply_url_rules, match_prefixes
from tests.llm.texts import collect, documents
from tests.rows import make_df, collect_sorted_tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING"
RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("com", "/en/a/very/long/path/", "allow"),
        ("tie.example", None, "allow"),
        ("tie.example", "", "block"),
        (None, "/private", "block"),
        ("org", "/", None),
    ]
    expected = {
        "https://M.EXAMPLE.com/en/X?q=/es#top": (
            "m.example.com",
            "/en/X",
            "example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com/en/a/very/long/path/": (
            "example.com",
            "/en/a/very/long/path/",
            "com/en/a/very/long/path/",
        ),
        "http://example.com?/en/": ("example.com", "", None),
        "x://tie.example#y://b/": ("tie.example", "", "tie.example"),
        "http://É.org/private\U0010ffff": ("É.org", "/private\U0010ffff", "/private"),
        "http://example.org/"
        + "a" * 100_000: ("example.org", "/" + "a" * 100_000, None),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None)),
    }
    pages = documents(spark, [(None, url) for url in expected] * 2, PAGE_SCHEMA)
    rows = collect(
        apply_url_rules(
            pages.withColumn("rule", lit(1)), make_df(spark, RULE_SCHEMA, rules)
        )
    )
    actual = Counter(
        (row["url"], (row["host"], row["path"], row["rule"])) for row in rows
    )
    assert actual == dict.fromkeys(expected.items(), 2)
    blocking_rules = {row["rule"] for row in rows if row["verdict"] == "block"}
    assert blocking_rules == {"example.com/en/", "tie.example", "/private"}


def test_url_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (n, "https://" + "".join(generate_host_and_path(4, 5))) for n in range(3000)
    ]
    result_df = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, pages),
        make_df(spark, RULE_SCHEMA, rules),
        default="block",
    )
    rows = result_df.collect()
    assert len(rows) == len(pages)
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_matching_prefixes_are_ordered_shortest_to_longest(spark):
    prefixes = make_df(
        spark, "entry INT, prefix STRING", enumerate(["a", "ab", "abc", "ad"])
    )
    keys = make_df(spark, "key STRING", zip(["abcd", "ac", "ad", "b"]))
    matches = match_prefixes(keys.withColumn("name", col("key")), prefixes)
    assert collect_sorted_tuples(matches) == [
        ("abcd", [0, 1, 2]),
        ("ac", [0]),
        ("ad", [0, 3]),
    ]


@pytest.mark.parametrize(
    ("pages", "rules"), [([], [("com", "/", "block")]), ([(1, "a://b")], [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    result_df = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, pages), make_df(spark, RULE_SCHEMA, rules)
    )
    assert collect_sorted_tuples(result_df, "rule", "verdict") == [
        (None, "allow")
    ] * len(pages)
