"""Point-in-time URL filtering: check captured pages against the blocklists and allowlists active at fetch time.

Each list is a change log of timestamped entries. An entry is valid until it expires or is superseded by the
next entry for the same list and pattern. An as-of join finds the validity interval active at each fetch.

A pattern is a host with an optional path, such as `example.com/forum`. It matches that host and its
subdomains, at that path and below. Timestamps are truncated to seconds and read as UTC if they have no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.documents import wrap_in_struct, unwrap_struct
from storeflow.llm.expressions import let
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch, materialize

# In ascending order of precedence, to break ties between entries with the same list, pattern and second.
ACTIONS = ("remove", "allow", "block")

# Group 1 is the host, without scheme, user or port; group 2 is the path. Browsers treat backslashes as slashes.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2})?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#]*)"
_ENTRY_KEY = ["list_name", "pattern"]
_CAPTURE_KEY = ["host", "path", "second"]
_SECONDS_PER_DAY = 86_400


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to intervals with `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    `valid_to` is exclusive, and null for open-ended intervals. Intervals for the same list and pattern
    never overlap.

    `entries` has list_name, pattern, action (one of `ACTIONS`), effective_at and, optionally,
    expires_at. Entries without a host, an effective date or a known action are ignored, and duplicates
    are dropped. A null list name is treated as an empty string.
    """
    bounds = {
        name: _from_epoch_seconds(F.col(name)) for name in ("valid_from", "valid_to")
    }
    return _build_epoch_intervals(entries).withColumns(bounds)


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `host`, `blocked` and the highest-precedence matching interval to each capture.

    `captures` has url and fetched_at; see `build_validity_intervals` for `entries`. Among active
    intervals, precedence goes to the longest host, then the longest path, then block over allow, then
    the last list by name. The match is returned as list_name, pattern, action, valid_from and valid_to.
    If nothing matches, e.g. for a capture with no host or timestamp, these are null and the capture
    isn't blocked. Duplicate captures are preserved and get the same result.
    """
    url = F.col("url")
    keyed = wrap_in_struct(
        captures,
        _extract_host(url).alias("host"),
        _extract_normalized_path(url).alias("path"),
        _to_epoch_seconds(captures, "fetched_at"),
    )
    with Scratch(captures.sparkSession) as scratch:
        intervals = scratch.keep(_build_epoch_intervals(entries))
        host = F.substring_index("pattern", "/", 1)
        depths = F.size(F.split(host, "[.]")), F.size(F.split("pattern", "/"))
        max_labels, max_segments = intervals.agg(*map(F.max, depths)).first()
        valid_captures = keyed.filter("host != '' AND second IS NOT NULL").select(
            _CAPTURE_KEY
        )
        candidates = valid_captures.withColumn(
            "pattern", F.explode(_covering_patterns(max_labels or 1, max_segments or 1))
        )
        lists_by_pattern = scratch.keep(
            intervals.groupBy("pattern").agg(F.collect_set("list_name").alias("lists"))
        )
        probes = join_dimension(
            candidates, lists_by_pattern, "pattern", "inner", spread_by=_CAPTURE_KEY
        )
        probes = scratch.keep(
            probes.select(
                *_CAPTURE_KEY, "pattern", F.explode("lists").alias("list_name")
            )
        )
        active_intervals = scratch.keep(
            _join_as_of(probes.select(*_ENTRY_KEY, "second").distinct(), intervals)
        )
        matched = join_dimension(
            probes,
            active_intervals,
            [*_ENTRY_KEY, "second"],
            "inner",
            spread_by=_CAPTURE_KEY,
        )
        precedence = (
            F.length(host).alias("host_length"),
            F.length("pattern").alias("length"),
            "action",
            *_ENTRY_KEY,
        )
        best_match = F.max(F.struct(*precedence, "valid_from", "valid_to"))
        decisions = materialize(
            matched.groupBy(_CAPTURE_KEY).agg(best_match.alias("winner"))
        )
    best_match = F.col("winner")
    return unwrap_struct(
        join_dimension(keyed, decisions, _CAPTURE_KEY),
        host=F.nullif("host", F.lit("")),
        blocked=best_match["action"].eqNullSafe("block"),
        **{name: best_match[name] for name in (*_ENTRY_KEY, "action")},
        **{
            name: _from_epoch_seconds(best_match[name])
            for name in ("valid_from", "valid_to")
        },
    )


def _build_epoch_intervals(entries: DataFrame) -> DataFrame:
    """Build the intervals described in `build_validity_intervals`, with bounds in epoch seconds."""
    pattern = F.col("pattern")
    action = F.lower("action")
    expires = (
        _to_epoch_seconds(entries, "expires_at")
        if "expires_at" in entries.columns
        else F.lit(None).cast("bigint")
    )
    priority = F.array_position(F.array(*map(F.lit, ACTIONS)), action)
    valid_entries = entries.filter(
        (_extract_host(pattern) != "")
        & (priority > 0)
        & F.col("effective_at").isNotNull()
    ).select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.concat(_extract_host(pattern), _extract_normalized_path(pattern)).alias(
            "pattern"
        ),
        _to_epoch_seconds(entries, "effective_at").alias("valid_from"),
        F.struct(
            priority, expires.isNull(), expires.alias("expires"), action.alias("action")
        ).alias("terms"),
    )
    changes = valid_entries.groupBy(*_ENTRY_KEY, "valid_from").agg(
        F.max("terms").alias("terms")
    )
    # Negate the timestamps so that `previous` holds the start of the next entry.
    with_next_start = _with_previous_value(
        changes.withColumns(
            {"second": -F.col("valid_from"), "value": F.col("valid_from")}
        )
    )
    valid_to = F.least("previous", "terms.expires").alias("valid_to")
    intervals = with_next_start.select(
        *_ENTRY_KEY, "terms.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join distinct (list, pattern, second) `probes` to the interval active at that time, dropping unmatched rows."""
    interval = F.struct("action", "valid_from", "valid_to").alias("value")
    starts = intervals.select(
        *_ENTRY_KEY, F.col("valid_from").alias("second"), interval
    )
    timeline = _with_previous_value(
        starts.unionByName(probes, allowMissingColumns=True)
    )
    candidates = timeline.filter("value IS NULL AND previous IS NOT NULL").select(
        *_ENTRY_KEY, "second", "previous.*"
    )
    return candidates.filter("valid_to IS NULL OR second < valid_to")


def _with_previous_value(timeline: DataFrame) -> DataFrame:
    """Add `previous`, the last non-null `value` before each row for the same list and pattern.

    Within a second, rows with a value sort first. To avoid sorting a hot key in a single task, one
    window is partitioned by day, which has a bounded number of seconds, and another forward-fills
    each day's last value into later days.
    """
    day_key = [*_ENTRY_KEY, "day"]
    has_value = F.col("value").isNotNull()
    timeline = timeline.withColumn("day", F.floor(F.col("second") / _SECONDS_PER_DAY))

    def get_previous_value(window: Window) -> Column:
        return F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    daily_last = timeline.groupBy(day_key).agg(
        F.max_by("value", F.when(has_value, F.col("second"))).alias("value")
    )
    forward_filled = daily_last.select(
        *day_key,
        get_previous_value(Window.partitionBy(_ENTRY_KEY).orderBy("day")).alias(
            "carried"
        ),
    )
    previous_in_day = get_previous_value(
        Window.partitionBy(day_key).orderBy("second", has_value.desc())
    )
    return timeline.join(forward_filled, day_key).withColumn(
        "previous", F.coalesce(previous_in_day, "carried")
    )


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Return all patterns that match `host` and `path`, up to the maximum host and path depth in the lists."""

    def build_affixes(
        column: str, separator: str, max_depth: int, direction: int
    ) -> Column:
        depths = F.sequence(
            F.lit(1),
            F.least(F.size(F.split(column, f"[{separator}]")), F.lit(max_depth)),
        )
        args = F.col(column), F.lit(separator)
        return F.transform(
            depths,
            lambda depth: F.call_function("substring_index", *args, depth * direction),
        )

    def prepend_hosts(paths: Column) -> Column:
        hosts = build_affixes("host", ".", max_labels, -1)
        return F.flatten(
            F.transform(
                hosts,
                lambda host: F.transform(paths, lambda path: F.concat(host, path)),
            )
        )

    return let(build_affixes("path", "/", max_segments, 1), prepend_hosts)


def _extract_host(url: Column) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def _extract_normalized_path(url: Column) -> Column:
    """Return the percent-decoded path with empty and dot segments resolved, e.g. `/a/b`. The root path is ''."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent_path = F.when(segment == "..", F.regexp_replace(path, "/[^/]*+$", ""))
        return parent_path.otherwise(F.concat(path, F.lit("/"), segment))

    def resolve_segments(segments: Column) -> Column:
        joined_path = F.concat_ws("/", F.lit(""), segments)
        return F.when(
            F.array_contains(segments, ".."),
            F.aggregate(segments, F.lit(""), apply_segment),
        ).otherwise(joined_path)

    raw = F.trim(F.regexp_extract(url, _URL_PATTERN, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw
    )
    return let(
        F.filter(F.split(decoded, r"[/\\]"), lambda segment: ~segment.isin("", ".")),
        resolve_segments,
    )


def _to_epoch_seconds(df: DataFrame, column: str) -> Column:
    """Convert a date or timestamp column to epoch seconds, aliased `second`, regardless of the session time zone."""
    if dict(df.dtypes)[column] == "timestamp":
        return F.unix_seconds(column).alias("second")
    timestamp = F.col(column).try_cast("timestamp_ntz")
    second_of_day = (
        F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    return (
        F.unix_date(timestamp.cast("date")).cast("bigint") * _SECONDS_PER_DAY
        + second_of_day
    ).alias("second")


def _from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))
