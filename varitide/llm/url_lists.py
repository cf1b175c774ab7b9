"""Point-in-time filtering of captures against the blocklists and allowlists active at fetch time.

Each list is a changelog with ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or
``remove``) and ``dated_at``. A pattern is a domain with an optional path, such as
``example.org/forum``, and also matches subdomains and subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_micros,
)

from varitide.operators.joins import lookup_join
from varitide.operators.ordering import RunningAggregate, runs, with_running_totals
from varitide.runtime import materialize, repartition_if_small, stage

# In ascending precedence, to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")
# Optional scheme and user, the host, an optional port, the path.
_URL_REGEX = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
)
_LISTING_KEYS = ["list_name", "pattern"]
_MAX_TIMESTAMP = 2**63 - 1


def _host_labels(url: str) -> Column:
    """Split the URL's host into lowercase labels."""
    return array_remove(split(lower(regexp_extract(url, _URL_REGEX, 1)), r"\."), "")


def _path_segments(url: str) -> Column:
    return array_remove(split(regexp_extract(url, _URL_REGEX, 2), "/"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _visit_key_columns() -> list[Column]:
    """Return the non-null join keys that determine a capture's decision: URL and fetch time."""
    fetched_at = unix_micros(col("fetched_at").try_cast("timestamp"))
    return [
        coalesce("url", lit("")).alias("address"),
        coalesce(fetched_at, lit(_MAX_TIMESTAMP)).alias("moment"),
    ]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute the time intervals during which each list blocks or allows a pattern.

    Returns ``list_name``, the normalised ``pattern``, ``action``, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive; null if still active). An entry that repeats the current action is a
    no-op. Entries without a host, a date or a known action are ignored, and a null list name is
    treated as an empty string.
    """
    labels = _host_labels("pattern")
    events = (
        entries.filter(size(labels) > 0)
        .select(
            coalesce("list_name", lit("")).alias("list_name"),
            _build_url_pattern(labels, _path_segments("pattern")).alias("pattern"),
            col("dated_at").try_cast("timestamp").alias("dated_at"),
            "action",
        )
        .filter(col("dated_at").isNotNull() & col("action").isin(*ACTIONS))
        .groupBy(*_LISTING_KEYS, "dated_at")
        .agg(max_by("action", _precedence()).alias("action"))
    )
    return (
        runs(stage(events), _LISTING_KEYS, ["dated_at"], ["action"])
        .filter("state.action != 'remove'")
        .select(
            *_LISTING_KEYS,
            "state.action",
            col("starts_at.dated_at").alias("valid_from"),
            col("next_at.dated_at").alias("valid_to"),
        )
    )


def _precedence() -> Column:
    return array_position(lit(list(ACTIONS)), col("action"))


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture (``url``, ``fetched_at``) against the entries active at fetch time.

    Matching entries are ranked by longest host, then longest path, then block over allow. Each
    output row has a ``capture`` struct with all input columns regardless of their names, a
    ``blocked`` flag, and an ``entry`` struct with the top-ranked `validity_intervals` row, if any.

    Null, empty and hostless URLs are never blocked, and an empty list blocks nothing. Captures
    without a fetch time are evaluated against the latest state of the lists. URLs are never
    truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    intervals = stage(validity_intervals(entries))
    candidates = _match_candidate_listings(
        repartition_if_small(
            materialize(captures.select(_visit_key_columns()).distinct())
        ),
        intervals,
    )
    active_matches = _as_of_join(stage(candidates), intervals).groupBy(
        "address", "moment"
    )
    decisions = active_matches.agg(
        max_by("entry", "entry.rank").dropFields("rank").alias("entry")
    )
    keyed_captures = captures.select(
        *_visit_key_columns(), struct("*").alias("capture")
    )
    return lookup_join(keyed_captures, decisions, ["address", "moment"], "left").select(
        "capture", col("entry.action").eqNullSafe("block").alias("blocked"), "entry"
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures blocked by `evaluate_captures`, preserving all input columns."""
    return (
        evaluate_captures(captures, entries).filter("NOT blocked").select("capture.*")
    )


def _match_candidate_listings(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each visit to every listing that matches its URL, ignoring validity intervals."""
    depths = [
        F.max(size(split_fn("pattern"))) for split_fn in (_host_labels, _path_segments)
    ]
    max_labels, max_segments = (
        lit(depth or 0) for depth in intervals.agg(*depths).first()
    )
    # Cap candidate depth at the deepest listed pattern to bound the explode for deep URLs.
    host_depths = sequence(lit(1), greatest(least(size("labels"), max_labels), lit(1)))
    path_depths = sequence(lit(0), least(size("segments"), max_segments))
    pattern = _build_url_pattern(
        F.slice("labels", -col("n_labels"), col("n_labels")),
        F.slice("segments", 1, col("n_segments")),
    )
    candidates = (
        visits.withColumns(
            {"labels": _host_labels("address"), "segments": _path_segments("address")}
        )
        .withColumn("n_labels", explode(host_depths))
        .withColumn("n_segments", explode(path_depths))
        .select("address", "moment", pattern.alias("pattern"))
    )
    return lookup_join(
        candidates, intervals.select(_LISTING_KEYS).distinct(), ["pattern"]
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return candidates that fall within an interval of their listing, attached as ``entry``.

    Candidates and intervals are sorted into one timeline per listing, and the latest interval is
    forward-filled. The cost stays linear however often a pattern is visited or relisted.
    """
    depths = [size(split_fn("pattern")) for split_fn in (_host_labels, _path_segments)]
    rank = struct(*depths, _precedence(), "list_name").alias("rank")
    entry = struct("valid_from", "valid_to", *_LISTING_KEYS, "action", rank).alias(
        "entry"
    )
    starts = intervals.select(
        *_LISTING_KEYS, unix_micros("valid_from").alias("moment"), entry
    )
    timeline = starts.unionByName(candidates, allowMissingColumns=True)
    # Interval starts have a null address, so they sort before candidates with the same timestamp.
    forward_filled = with_running_totals(
        timeline,
        ["moment", "address"],
        _LISTING_KEYS,
        entry=RunningAggregate(col("entry"), F.max),
    )
    valid_to = unix_micros("entry.valid_to")
    return forward_filled.filter(
        col("address").isNotNull()
        & col("entry").isNotNull()
        & (valid_to.isNull() | (col("moment") < valid_to))
    )
