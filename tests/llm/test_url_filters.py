"""Compare URL rule matching with a brute-force reference that checks every rule against every URL."""

import random
import re

import pytest

from fillcurve.llm import queries, queries_sql
from fillcurve.llm.url_filters import apply_url_rules
from fillcurve.session import create_small_df
from tests.llm.support import lower, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, run_sql


def judged(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string")
    )
    return apply_url_rules(
        pages,
        create_small_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def brute_force_match_rules(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matches = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            rule_host + rule_path,
            "allow" if verdict == "allow" else "block",
        )
        for rule_host, rule_path, verdict in (
            (lower(raw_host), raw_path or "", verdict)
            for raw_host, raw_path, verdict in rules
        )
        if rule_host
        and f".{host}".endswith(f".{rule_host}")
        and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matches, default=(0, 0, None, "allow" if host else "block"))[2:],
    )


@pytest.mark.usefixtures("as_if_large")
def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(4)

    def random_host():
        return ".".join(
            rng.choices(["a", "A", "ab", "b", "a-b", "é", ""], k=rng.randint(1, 3))
        )

    def random_path():
        return "".join(rng.choices(["/", "/", "/x", "y", "/😀"], k=rng.randint(0, 4)))

    rules = [
        (random_host(), "/" + random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [
        (None, "/", "block"),
        ("", "/", "block"),
        ("b", None, None),
        ("b", "", "allow"),
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(600)
    ] + ["x://a.a/x/y"] * 300
    urls += [
        None,
        "",
        "a.a/x",
        "://",
        "http:///x",
        "http://a.a:80/x",
        "see?to=http://a.b/x://y",
        "http://a.a/\n/x",
    ]
    pages = [(i % 700 or None, url) for i, url in enumerate(urls)] + [(601, urls[601])]
    actual = judged(spark, pages, rules, bare_hosts=False).collect()
    expected = [
        (page_id, *brute_force_match_rules(url, rules)) for page_id, url in pages
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_port_and_userinfo_do_not_bypass_rules(spark):
    urls = [
        "http://me@Example.org.:8080/x",
        "http://example.org@example.net/x",
        "http://notexample.org/x",
    ]
    verdicts_df = judged(
        spark, enumerate(urls), [("example.org", "/", "allow")], default="block"
    )
    assert [row.verdict for row in verdicts_df.orderBy("page_id").collect()] == [
        "allow",
        "block",
        "block",
    ]


def test_handles_empty_rules_and_pages(spark):
    assert judged(spark, [(1, "http://a/b")], []).collect() == [
        (1, "a", "/b", None, "allow")
    ]
    assert judged(spark, [], []).count() == 0


def test_url_verdicts_query_runs_in_jvm_and_matches_sql(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", physical_plan(verdicts_df)
    )
    assert_same_rows(verdicts_df, run_sql(queries_sql.URL_VERDICTS_SQL, medium_dir))
