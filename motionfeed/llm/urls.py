"""URL matching against allow and block rules, using a sort-merge range join built only from native Spark functions.

With its labels reversed, a host shares a prefix with all its subdomains, and a prefix defines an interval in sort
order. The same holds for a path and its subpaths. Rules are never broadcast or collected, so there can be any number.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.llm.frames import materialize_step
from motionfeed.operators.joins import join_per_key

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"
_OPEN, _POINT, _CLOSE = 1, 0, -1


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Return the URL path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(F.inline(rows.cast(_RULES_SCHEMA)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` (null if none) and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a prefix of the
    URL's. Hosts are compared as written, including any port. The longest rule takes precedence, with ties broken by
    longer host, then "block". A rule without a path matches all paths; one without a host or a verdict is ignored.
    A null URL has an empty host and path.
    """
    url_cols = [
        F.col("page_id"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    ]
    urls = materialize_step(
        pages.select(F.monotonically_increasing_id().alias("row"), *url_cols), "urls"
    )
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    rules = rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rules = materialize_step(rules.agg(F.max("verdict").alias("verdict")), "rules")

    host_prefixes = rules.select(_reversed_host_key().alias("prefix")).distinct()
    host_matches = join_matching_prefixes(
        urls.select("host").distinct(), _reversed_host_key(), host_prefixes
    )
    probes = join_per_key(urls, host_matches, ["host"]).select(
        *urls.columns, F.explode_outer("stack.prefix").alias("site")
    )

    rule_name = F.concat("host", "path")
    rank_cols = [
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
    ]
    ranked_rules = rules.select(
        *rank_cols,
        rule_name.alias("rule"),
        "verdict",
        F.concat_ws("/", _reversed_host_key(), "path").alias("prefix")
    )
    rule_matches = join_matching_prefixes(
        probes,
        F.coalesce(F.concat("site", F.lit("/"), "path"), F.lit("")),
        ranked_rules,
    )
    best_matches = rule_matches.groupBy(urls.columns).agg(
        F.max(F.array_max("stack")).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "best.rule", verdict)


def join_matching_prefixes(
    points: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add a ``stack`` column with the rows of ``prefixes`` that each point's key starts with, shortest first.

    Each distinct ``prefix`` defines an interval covering all strings that start with it. These intervals are
    nested or disjoint, so a sweep over the sorted events can track the open ones on a stack. The sweep runs on
    equal-sized range partitions, even with skewed keys. Each partition first reopens the intervals that are
    still open from earlier partitions.
    """
    events = points.select(
        key.cast("binary").alias("at"),
        F.lit(_POINT).alias("step"),
        F.struct("*").alias("point"),
    )
    rules = prefixes.select(F.struct("*").alias("rule"))
    for step in (_OPEN, _CLOSE):
        events = events.unionByName(
            _interval_boundaries(rules, step), allowMissingColumns=True
        )
    sort_cols = [F.col("at"), F.desc("step")]
    # Materialize before repartitioning too, since sampling the range boundaries scans the events an extra time.
    partitioned = materialize_step(events, "events").repartitionByRange(
        *sort_cols, "point"
    )
    events = materialize_step(
        partitioned.withColumn("range", F.spark_partition_id()), "sorted-events"
    )

    rule_spans = (
        events.filter(F.col("step") != _POINT)
        .groupBy("rule")
        .agg(F.min("range"), F.max("range"))
    )
    later_ranges = F.explode(F.sequence(F.col("min(range)") + 1, "max(range)")).alias(
        "range"
    )
    spanning_rules = rule_spans.filter(
        F.col("min(range)") < F.col("max(range)")
    ).select("rule", later_ranges)
    events = events.unionByName(
        _interval_boundaries(spanning_rules, _OPEN), allowMissingColumns=True
    )

    window = (
        Window.partitionBy("range")
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(window).cast("int").alias("height")
    max_height = (
        events.filter(F.col("step") != _POINT)
        .select(height)
        .agg(F.max("height"))
        .first()[0]
        or 1
    )
    pushed_rules = [
        F.when((F.col("step") == _OPEN) & (F.col("height") == n + 1), F.col("rule"))
        for n in range(max_height)
    ]
    stack = F.slice(
        F.array(
            *(F.last(rule, ignorenulls=True).over(window) for rule in pushed_rules)
        ),
        1,
        "height",
    )
    events_with_stack = events.select("*", height).withColumn("stack", stack)
    return events_with_stack.filter(F.col("step") == _POINT).select("point.*", "stack")


def _interval_boundaries(rules: DataFrame, step: int) -> DataFrame:
    """Return each interval's open or close event. Byte 0xFF is a safe upper bound, as it never occurs in UTF-8."""
    boundary = F.concat(
        F.col("rule.prefix").cast("binary"), F.lit(b"\xff" if step == _CLOSE else b"")
    )
    return rules.withColumns({"at": boundary, "step": F.lit(step)})


def _reversed_host_key() -> Column:
    """Turn ``www.example.org`` into ``org.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
