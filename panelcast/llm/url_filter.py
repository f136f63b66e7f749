"""Filter captured URLs against blocklists and allowlists as of each URL's fetch time.

A list is a changelog of timestamped entries: ``list_name``, ``pattern``, ``action``, ``listed_at``
and optionally ``expires_at``. A pattern is a domain, which also matches its subdomains, optionally
followed by a path, which matches everything below it: ``example.com`` or
``example.com/forum/spam``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import with_lookup_value, unpack, unique_column_name
from panelcast.llm.timelines import SALT_BUCKETS, join_as_of, with_next_time
from panelcast.llm.urls import extract_host, extract_path_segments
from panelcast.runtime import materialize

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_RULE_KEYS = ("pattern", "list_name")
_REPORTED_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _parts(url: Column) -> list[Column]:
    return [
        F.split(extract_host(url), r"\.").alias("labels"),
        extract_path_segments(url).alias("segments"),
    ]


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Compute each entry's half-open validity interval ``[valid_from, valid_to)``.

    An entry ends when it expires or is superseded by the list's next entry for the same pattern;
    otherwise ``valid_to`` is null. A removal only closes the previous interval. Entries without a
    host, timestamp or known action are dropped, repeated entries are deduplicated, and a null list
    name is treated as an empty string.
    """
    expiry = F.col("expires_at") if "expires_at" in entries_df.columns else F.lit(None)
    valid_df = entries_df.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        *_parts(F.col("pattern")),
        F.lower(F.trim("action")).alias("action"),
        F.col("listed_at").try_cast("timestamp").alias("valid_from"),
        expiry.try_cast("timestamp").alias("expires_at"),
    ).filter(
        F.isnotnull("labels")
        & F.isnotnull("valid_from")
        & F.col("action").isin(*ACTIONS)
    )
    precedence = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")),
        F.isnull("expires_at"),
        "expires_at",
        "action",
        F.size("labels").alias("n_labels"),
        F.size("segments").alias("n_segments"),
    )
    changes_df = valid_df.groupBy(
        _build_pattern(F.col("labels"), F.col("segments")).alias("pattern"),
        "list_name",
        "valid_from",
    ).agg(F.max(precedence).alias("entry"))
    return (
        with_next_time(changes_df, _RULE_KEYS, "valid_from", "next_change")
        .select(
            *_RULE_KEYS,
            "entry.n_labels",
            "entry.n_segments",
            "entry.action",
            "valid_from",
            F.least("next_change", "entry.expires_at").alias("valid_to"),
        )
        .filter(
            (F.col("action") != "remove")
            & _ends_after(F.col("valid_to"), F.col("valid_from"))
        )
    )


def _ends_after(end: Column, time: Column) -> Column:
    return end.isNull() | (end > time)


def _expand_candidate_patterns(
    fetches_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Pair each fetch with every pattern that matches its URL, regardless of when it was listed.

    Each URL is exploded into its candidate patterns, up to the maximum depth of any listed pattern,
    so that matching is an equi-join.
    """
    max_labels, max_segments = intervals_df.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    labels = F.col("labels")
    segments = F.col("segments")

    def explode_depths(parts: Column, min_depth: int, max_depth: int | None) -> Column:
        return F.explode(
            F.sequence(
                F.lit(min_depth), F.least(F.size(parts), F.lit(max_depth or min_depth))
            )
        )

    host_suffix = F.slice(labels, -F.col("n_labels"), F.col("n_labels"))
    path_prefix = F.slice(segments, 1, F.col("n_segments"))
    return (
        fetches_df.select("url", "time", *_parts(F.col("url")))
        .filter(F.isnotnull(labels) & F.isnotnull("time"))
        .withColumn("n_labels", explode_depths(labels, 1, max_labels))
        .withColumn("n_segments", explode_depths(segments, 0, max_segments))
        .select(
            "url", "time", _build_pattern(host_suffix, path_prefix).alias("pattern")
        )
        .join(materialize(intervals_df.select(*_RULE_KEYS).distinct()), "pattern")
    )


def evaluate_captures(
    captures_df: DataFrame, entries_df: DataFrame, lanes: int = SALT_BUCKETS
) -> DataFrame:
    """Evaluate each capture (``url``, ``fetched_at``) against the entries active at fetch time.

    The winning entry is chosen by longest domain, then longest path, then block over allow, then
    greatest list name. Adds ``blocked``, ``n_active_entries`` and the winning entry's
    ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. A capture without an active entry,
    a parseable host or a timestamp is not blocked, and those four columns are null.
    """
    intervals_df = materialize(build_validity_intervals(entries_df))
    fetch_key = F.struct(
        F.col("url"), F.col("fetched_at").try_cast("timestamp").alias("time")
    )
    fetches_df = (
        captures_df.select(fetch_key.alias("fetch")).select("fetch.*").distinct()
    )

    interval = F.struct(
        "n_labels", "n_segments", "action", *_RULE_KEYS, "valid_from", "valid_to"
    )
    events_df = intervals_df.select(
        *_RULE_KEYS, F.col("valid_from").alias("time"), interval.alias("event")
    )
    latest_df = join_as_of(
        materialize(_expand_candidate_patterns(fetches_df, intervals_df)),
        events_df,
        _RULE_KEYS,
        lanes,
    )

    winning_entry = F.max("event")
    verdict = F.struct(
        (winning_entry["action"] == "block").alias("blocked"),
        F.count("*").alias("n_active_entries"),
        *(winning_entry[name].alias(name) for name in _REPORTED_COLUMNS),
    )
    verdicts_df = materialize(
        latest_df.filter(
            F.isnotnull("event") & _ends_after(F.col("event.valid_to"), F.col("time"))
        )
        .groupBy(F.struct("url", "time").alias("key"))
        .agg(verdict.alias("value"))
    )
    verdict_col = unique_column_name(captures_df, "verdict")
    return unpack(
        with_lookup_value(captures_df, fetch_key, verdicts_df, verdict_col), verdict_col
    ).withColumns(
        {
            "blocked": F.coalesce("blocked", F.lit(False)),
            "n_active_entries": F.coalesce("n_active_entries", F.lit(0)),
        }
    )
