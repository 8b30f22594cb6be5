"""Judging captured URLs by a block and allow list as it stood when each was fetched. Built-in functions only.

The list is a log of dated entries: ``rule``, ``effective_at``, ``action`` (block, allow or remove),
``category`` and ``expires_at``. A rule is a domain, which covers its subdomains, and may go on with a
path, which covers what lies below it. An entry holds from its time until it expires or the rule's next
entry takes over.

Each capture names the few rules that could cover it. An as-of join then finds each rule's interval at
fetch time by sorting captures and intervals together, so no pairs are formed, and a domain that holds
much of the crawl is cut into slices of time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from casemill.llm.urls import extract_host, extract_path_segments
from casemill.operators.ordered import as_of_join, versions
from casemill.operators.rows import union_all
from casemill.operators.skew import join_many_to_one
from casemill.session import materialize

# Among entries for one rule at one moment, the later action in this list prevails.
ACTIONS = ("remove", "allow", "block")

_CAPTURE_COLUMNS = ["page_id", "url", "fetched_at"]


def _labels(url: Column | str) -> Column:
    return split(extract_host(url), r"\.")


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``rule``, ``action``, ``category``, ``valid_from`` and ``valid_to``, exclusive and null while in force.

    Rules are put in one spelling, and a rule's intervals never overlap. An entry without host, time
    or known action is ignored; one that repeats the entry before it changes nothing.
    """
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    usable = entries.where(
        extract_host("rule").isNotNull()
        & col("effective_at").isNotNull()
        & (precedence > 0)
    )
    state = ["action", "expires_at", "category"]
    prevailing = F.max(struct(precedence, isnull("expires_at"), *state)).alias("entry")
    rule = _format_rule(_labels("rule"), extract_path_segments("rule")).alias("rule")
    moments = usable.groupBy(rule, "effective_at").agg(prevailing)
    changes = moments.select(
        "rule",
        "effective_at",
        *[f"entry.{name}" for name in state],
        lit(0).alias("tiebreak"),
    )
    stretches = versions(changes, "rule", "effective_at", "tiebreak", state)
    end = least("valid_to", "expires_at").alias("valid_to")
    bounded = stretches.select("rule", "action", "category", "valid_from", end)
    return bounded.where(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _generate_candidate_rules(
    captures: DataFrame, most_labels: int, most_segments: int
) -> DataFrame:
    """Each capture with every ending of its host and beginning of its path that is no longer than the list's rules."""
    labels = col("labels")
    segments = col("segments")
    parsed = captures.select(
        *_CAPTURE_COLUMNS,
        _labels("url").alias("labels"),
        extract_path_segments("url").alias("segments"),
    )
    host_depths = sequence(lit(1), least(size(labels), lit(most_labels)))
    path_depths = sequence(lit(0), least(size(segments), lit(most_segments)))
    deep = parsed.dropna(subset=["labels", "fetched_at"]).withColumn(
        "host_depth", explode(host_depths)
    )
    deep = deep.withColumn("path_depth", explode(path_depths))
    rule = _format_rule(
        F.slice(labels, -col("host_depth"), "host_depth"),
        F.slice(segments, 1, "path_depth"),
    )
    return deep.select(
        *_CAPTURE_COLUMNS, "host_depth", "path_depth", rule.alias("rule")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture's ``page_id``, ``url`` and ``fetched_at``, whether it is ``blocked``, and the interval that decides.

    Of the rules in force that cover a URL, the one with the longest domain decides, and then the one
    with the longest path; ``rules_in_force`` counts them all. A capture that none covers, or that lacks
    a host or a time, is not blocked and has no interval. Repeated captures give one row. An empty list
    blocks nothing. Other columns are ignored.
    """
    captures = captures.select(*_CAPTURE_COLUMNS)
    intervals = materialize(build_validity_intervals(entries), "intervals")
    depths = [
        F.max(size(parts)) for parts in (_labels("rule"), extract_path_segments("rule"))
    ]
    most_labels, most_segments = intervals.agg(*depths).first()
    possible = _generate_candidate_rules(captures, most_labels or 1, most_segments or 0)
    listed = join_many_to_one(
        possible,
        intervals.select("rule").distinct(),
        "rule",
        "left_semi",
        spread_by=_CAPTURE_COLUMNS,
    )

    tiebreak = xxhash64(*_CAPTURE_COLUMNS).alias("tiebreak")
    openings = intervals.select(
        "*", col("valid_from").alias("fetched_at"), lit(0).alias("tiebreak")
    )
    dated = as_of_join(
        materialize(listed, "listed").select("*", tiebreak),
        openings,
        "rule",
        "fetched_at",
        "tiebreak",
    )
    in_force = dated.where(
        "state IS NOT NULL AND (state.valid_to IS NULL OR fetched_at < state.valid_to)"
    )
    interval = [col(f"state.{name}") for name in intervals.columns]
    matches = in_force.select(
        *_CAPTURE_COLUMNS, struct("host_depth", "path_depth", *interval).alias("match")
    )

    judged = union_all([matches, captures]).groupBy(*_CAPTURE_COLUMNS)
    verdicts = judged.agg(
        F.max("match").alias("match"), count("match").alias("rules_in_force")
    )
    blocked = col("match.action").eqNullSafe("block").alias("blocked")
    return verdicts.select(
        *_CAPTURE_COLUMNS,
        blocked,
        *[f"match.{name}" for name in intervals.columns],
        "rules_in_force",
    )
