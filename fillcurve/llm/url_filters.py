"""Apply URL allow and block rules with a sort-merge range join, using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that start with a prefix form one
interval of the sort order. These intervals are either nested or disjoint. One sweep finds the rule hosts matching each
URL's host, and a second finds the matching rule paths under each of them. Neither side is broadcast in full, so both
may be large, and a skewed host (even one with a third of all URLs) is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.errors import ConfigError
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.operators.ordering import range_partition_rows, with_running_totals
from fillcurve.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row, including duplicates.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence, with ties broken by the longer host, then by block over allow.
    Rules without a host are ignored, a null path is treated as empty, and any verdict other than "allow" blocks.
    Unmatched URLs get ``default``.

    The host follows the first ``://`` and is ASCII-lowercased. ``bare_hosts`` also strips the user info, port and
    trailing dot, which could otherwise let a URL bypass a rule. A null URL, or one without ``://``, has an empty host
    and path. URLs with an empty host are blocked.
    """
    if default not in (ALLOW, BLOCK):
        raise ConfigError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    rules = materialize(_deduplicate_rules(rules))
    urls = _parse_urls(pages, bare_hosts).select(
        F.struct("*").alias("point"), _reversed_host_key("host").alias("key")
    )

    hosts = (
        rules.select("host_key")
        .distinct()
        .selectExpr("host_key AS prefix", "host_key AS value")
    )
    host_matches = find_matching_prefixes(urls, hosts).select(
        "point", "number", F.explode_outer("stack").alias("host_key")
    )
    paths = host_matches.selectExpr(
        "(number, point AS url) AS point", "concat(host_key, '/', point.path) AS key"
    )
    path_matches = find_matching_prefixes(
        paths, rules.selectExpr("concat(host_key, '/', path) AS prefix", "value")
    )

    fallback_verdict = F.when(F.col("url.host") == "", BLOCK).otherwise(default)
    return (
        path_matches.groupBy("point.number", "point.url")
        .agg(F.max(F.array_max("stack")).alias("winner"))
        .select(
            "url.*",
            "winner.rule",
            F.coalesce("winner.verdict", fallback_verdict).alias("verdict"),
        )
    )


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a unique row ``number`` and the ``stack`` of prefixes matching its ``key``.

    The stack holds the ``value`` of each matching ``prefix``, shortest first; prefixes must be distinct. In the merged
    sort order, a prefix replaces the entry at its nesting depth, and entries whose interval has ended are popped. Each
    range partition is swept independently, starting from the stack carried over from the preceding partitions.
    """
    interval_starts = materialize(_with_nesting_depth(prefixes))
    levels = [
        f"level_{depth}"
        for depth in range((interval_starts.agg(F.max("depth")).first()[0] or 0) + 1)
    ]
    level_entries = {
        level: F.when(F.col("depth") == depth, F.col("entry"))
        for depth, level in enumerate(levels)
    }
    points = points.selectExpr("binary(key) AS key", "true AS is_point", "point")
    events = range_partition_rows(
        interval_starts.unionByName(points, allowMissingColumns=True),
        ["key"],
        ["is_point", "point"],
    )

    preceding_window = Window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_stacks = (
        events.groupBy("_piece")
        .agg(*[F.max(level_entries[level]).alias(level) for level in levels])
        .select(
            "_piece",
            *[F.max(level).over(preceding_window).alias(level) for level in levels],
        )
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.array(
        *[
            F.coalesce(
                F.last(level_entries[level], ignorenulls=True).over(running_window),
                level,
            )
            for level in levels
        ]
    )
    return (
        events.join(broadcast_if_small(initial_stacks), "_piece")
        .withColumn("latest", latest)
        .filter("is_point")
        .selectExpr(
            "point",
            "_row AS number",
            "filter(latest, entry -> key < entry.end).value AS stack",
        )
    )


def _with_nesting_depth(prefixes: DataFrame) -> DataFrame:
    """Return each prefix's interval start as ``key`` and the number of enclosing intervals as ``depth``."""
    # The byte 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with the prefix.
    intervals = prefixes.selectExpr(
        "binary(prefix) AS start",
        "(concat(binary(prefix), X'FF') AS end, value) AS entry",
    )
    events = intervals.selectExpr(
        "entry", "stack(2, start, 1, entry.end, -1) AS (key, step)"
    )
    interval_starts = with_running_totals(events, [], ["key"], ["step"]).filter(
        "step = 1"
    )
    return interval_starts.selectExpr(
        "key", "false AS is_point", "step_before AS depth", "entry"
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)
    return (
        rules.filter("host != ''")
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.expr("coalesce(path, '') AS path"),
        )
        .agg(F.max(verdict).alias("verdict"))
        .withColumns(
            {"host_key": _reversed_host_key("host"), "rule": F.concat("host", "path")}
        )
        .selectExpr(
            "host_key", "path", "(length(rule), length(host), rule, verdict) AS value"
        )
    )


def _parse_urls(pages: DataFrame, bare_hosts: bool) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    if bare_hosts:
        host = F.regexp_replace(
            F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
    return pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_host_key(host_col: str) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``; the trailing dot keeps ``org`` from matching ``organic``."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))
