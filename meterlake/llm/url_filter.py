"""URL allowlists and blocklists, applied as a sort-merge range join.

Reversing a host's labels makes it a prefix of all its subdomains (com.example. is a prefix of
com.example.www.), and keys that share a prefix form a contiguous interval in sort order. These
intervals nest, so URLs and interval endpoints can be sorted together and matched in a single sweep
with a stack of open intervals. The first sweep finds the rule hosts matching each URL, and the
second finds the longest matching rule path for each of those hosts. Rules are not broadcast, so the
rule set can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    get,
    inline,
    last,
    length,
    lit,
    log2,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from meterlake.llm.expressions import text_or_empty
from meterlake.llm.frames import bounded_sample, compact_partitions, unique_column_name
from meterlake.llm.lookups import join_lookup
from meterlake.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so prefix + sentinel sorts after every key with that prefix.
_PREFIX_END_SENTINEL = b"\xff"
_SAMPLES_PER_RANGE = 20


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host`, `path`, matched `rule` (its host and path, or null) and `verdict`.

    `rules` has host, path and verdict (allow or block) columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go
    to the longer host, then to block. If no rule matches, the verdict is `default`.

    The host follows the first :// and is ASCII-lowercased; the path ends before ? or #. Both are
    empty if the URL is null or has no ://. A null or empty rule host matches every host, and a null
    or empty rule path matches every path. Rules with any other verdict, including null, are ignored.

    Duplicate rows and other columns are preserved. Empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    address = struct(
        _lower_ascii(
            regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    with materialized(
        compact_partitions(pages.select(address.alias("address")).distinct())
    ) as addresses:
        best_matches = _find_best_matching_rules(addresses, rules)
    join_key = unique_column_name(pages, "address")
    match_column = unique_column_name(pages, "winner")
    keyed_pages = pages.withColumn(join_key, address)
    joined = join_lookup(
        keyed_pages,
        best_matches.toDF(join_key, match_column),
        join_key,
        max_broadcast_rows=0,
    )
    output_columns = {
        "host": col(join_key)["host"],
        "path": col(join_key)["path"],
        "rule": col(match_column)["rule"],
        "verdict": coalesce(col(match_column)["verdict"], lit(default)),
    }
    return joined.withColumns(output_columns).drop(join_key, match_column)


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each matched `address` and its best rule (`winner`)."""
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    # Struct fields are in order of precedence, and block sorts after allow.
    ranked_rule = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("rule"),
    )
    domain = when(host == "", "").otherwise(_reversed_host(host))
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    host_prefixes = rules.select(
        domain.alias("prefix"), domain.alias("entry")
    ).distinct()
    path_prefixes = rules.groupBy(concat(domain, lit("/"), path).alias("prefix")).agg(
        F.max(ranked_rule).alias("entry")
    )

    host_key = concat(_reversed_host(col("address.host")), "address.path")
    host_matches = match_prefixes(addresses.withColumn("key", host_key), host_prefixes)
    path_keys = host_matches.select("address", explode("stack").alias("domain")).select(
        "address", concat("domain", lit("/"), "address.path").alias("key")
    )
    with materialized(compact_partitions(path_keys)) as points:
        path_matches = match_prefixes(points, path_prefixes)
        best_match = F.max(element_at("stack", -1)).alias("winner")
        return materialize(
            compact_partitions(path_matches.groupBy("address").agg(best_match))
        )


def match_prefixes(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the points whose `key` starts with any `prefix`, with a `stack` of matching entries.

    `intervals` has one `entry` per prefix, and each stack is ordered from shortest to longest
    prefix. Keys are range-partitioned into roughly equal numbers of points, splitting skewed hosts
    if needed. Each interval is replicated to every range it overlaps, so ranges are swept
    independently.
    """
    passthrough_columns = [column for column in points.columns if column != "key"]
    points = points.withColumn("key", col("key").cast("binary"))
    boundaries = _compute_range_boundaries(points)
    lower_bound = col("prefix").cast("binary")
    upper_bound = concat(lower_bound, lit(_PREFIX_END_SENTINEL))
    endpoints = array(
        struct(lower_bound.alias("key"), lit(1).alias("step")),
        struct(upper_bound.alias("key"), lit(-1).alias("step")),
    )
    overlapping_ranges = sequence(
        _range_index(lower_bound, boundaries), _range_index(upper_bound, boundaries)
    )
    interval_events = intervals.withColumn("range", explode(overlapping_ranges)).select(
        "range", "entry", inline(endpoints)
    )

    sweep_window = Window.partitionBy("range").orderBy("key", desc("step"))
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each stack level holds the interval most recently pushed at that depth.
    levels = [
        last(when((col("step") == 1) & (col("depth") == level), col("entry")), True)
        for level in range(1, max_depth + 1)
    ]
    stack = F.slice(
        array(*(level.over(running_window) for level in levels)), 1, col("depth")
    )
    point_events = points.withColumns(
        {"range": _range_index(col("key"), boundaries), "step": lit(0)}
    )
    events = point_events.unionByName(interval_events, allowMissingColumns=True)
    events_with_stack = events.withColumn("depth", depth).withColumn("stack", stack)
    return events_with_stack.filter((col("step") == 0) & (col("depth") > 0)).select(
        *passthrough_columns, "stack"
    )


def _compute_range_boundaries(points: DataFrame) -> Column:
    """Sample sorted range partition boundaries. They affect load balancing only, not results."""
    num_ranges = 4 * int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = bounded_sample(
        points.select("key"), "key", num_ranges * _SAMPLES_PER_RANGE
    )
    keys = sorted(bytes(row.key) for row in sample.collect())
    boundaries = [b"", *keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]]
    return array(*map(lit, boundaries))


def _range_index(key: Column, boundaries: Column) -> Column:
    """Count the boundaries less than or equal to `key` using binary search."""

    def advance(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(get(boundaries, candidate - 1) <= key, candidate).otherwise(index)

    highest_bit = ceil(log2(size(boundaries))).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)


def _reversed_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPERCASE, _UPPERCASE.lower())
