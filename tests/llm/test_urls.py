import random
import re
from collections import Counter

from motionfeed.expected import load_expected_sql
from motionfeed.llm.queries import url_verdicts
from motionfeed.llm.urls import apply_url_rules, create_rule_table
from motionfeed.session import session_settings
from tests.llm.corpora import rows_by_id, run_sql

PAGE_SCHEMA = "page_id long, url string, host string, rule string, row string"
RULE_SCHEMA = "verdict string, host string, path string"


def brute_force(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            domain.lower() + (prefix or ""),
            verdict,
        )
        for verdict, domain, prefix in rules
        if verdict
        and domain
        and f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(prefix or "")
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_rules_match_brute_force_across_range_partitions(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "B", "é"], k=rng.randint(1, 3)))

    def random_path(max_length):
        return "/" + "".join(rng.choices("a/é", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path(3))
        for _ in range(300)
    ]
    rules += [
        ("block", "a", None),
        (None, "b", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    urls = [
        f"https://{rng.choice(['', 'www.'])}{random_host()}{random_path(5)}{rng.choice(['', '?q=/a', '#a'])}"
        for _ in range(900)
    ]
    urls += ["http://ab.a/a"] * 450
    urls += [
        None,
        "",
        "a/a",
        "http://",
        "http://a",
        "http://ab?x",
        "http://a:80/",
        "http://É/",
        "x://a/b://ab/\n",
    ]
    rows = [(i % 1000 or None, url) for i, url in enumerate(urls)] + [
        (7, "http://a/")
    ] * 2
    pages = spark.createDataFrame(
        [(*row, "clash", "clash", "clash") for row in rows], PAGE_SCHEMA
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        results = apply_url_rules(
            pages, spark.createDataFrame(rules, RULE_SCHEMA)
        ).collect()
    assert Counter(map(tuple, results)) == Counter(
        (page_id, *brute_force(url, rules)) for page_id, url in rows
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(load_expected_sql("url_verdicts"), data_dir, "pages")
    assert rows_by_id(url_verdicts(spark, data_dir), "page_id") == {
        row["page_id"]: row for row in expected
    }


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a/b", None, None, None)], PAGE_SCHEMA)
    assert tuple(
        apply_url_rules(pages, create_rule_table(spark, []), "block").first()
    ) == (1, "a", "/b", None, "block")
    assert (
        apply_url_rules(
            pages.limit(0), create_rule_table(spark, [("block", "a", "/")])
        ).collect()
        == []
    )
