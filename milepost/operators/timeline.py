"""Window operations over each vehicle's track: its events ordered by `ts`, then `event_id`.

Vehicle ids can be heavily skewed (the factory default id is a hot key), so no window here spans
all of a vehicle's events. Events are ordered within short time slices, and only one summary row
per slice feeds a second window, whose size is bounded by the time range. A slice that is still
skewed, because many devices share an id and a stuck clock, is split further.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    zeroifnull,
)

from milepost.functions.clock import period_index, seconds_between
from milepost.functions.measures import sum_columns
from milepost.functions.predicates import is_true, all_not_null
from milepost.functions.sampling import uniform
from milepost.operators.joins import lookup_join, union_all
from milepost.operators.ordering import sort_into_blocks
from milepost.session import estimate_size_bytes
from milepost.sources.scratch import materialize, materialize_parquet

SLICE_SECONDS = 300
SLICE = "_slice"
# The slice comes first because Spark sorts fastest on its first key, and ids share a common prefix.
SLICE_KEY = [SLICE, "vehicle_id"]
TRACK_ORDER = ("ts", "event_id")

# A slice with at least this many events is considered skewed.
SKEW_THRESHOLD_EVENTS = 5_000_000
# Approximate stored size of an event, and the expected sample count for a slice at the threshold.
_EVENT_BYTES = 32
_SKEW_THRESHOLD_SAMPLES = 100
# Spark's maximum number of shuffle partitions.
_MAX_BLOCKS = 2**24

# An aggregate that can be applied to its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def with_time_slice(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add the time slice column, dropping events with a null `vehicle_id` or `ts`."""
    valid_events = events.filter(all_not_null("vehicle_id", "ts"))
    return valid_events.withColumn(SLICE, period_index("ts", slice_seconds))


def _find_skewed_slices(
    events: DataFrame, crowded_events: int, order: Sequence[str]
) -> DataFrame | None:
    """Return the keys of slices too large for one task, or None if there are none.

    `events` comes from `with_time_slice`. Skew is estimated from a small sample, and only for inputs
    large enough to reach the threshold. The estimate affects partitioning, never results.
    """
    if estimate_size_bytes(events) < crowded_events * _EVENT_BYTES:
        return None
    fraction = min(_SKEW_THRESHOLD_SAMPLES / crowded_events, 1.0)
    sample_counts = (
        events.filter(uniform(0, *order) < fraction).groupBy(*SLICE_KEY).count()
    )
    skewed = materialize_parquet(
        sample_counts.filter(col("count") >= crowded_events * fraction).select(
            *SLICE_KEY
        )
    )
    return None if skewed.isEmpty() else skewed


def build_tracks(
    events: DataFrame,
    slice_seconds: int = SLICE_SECONDS,
    crowded_events: int = SKEW_THRESHOLD_EVENTS,
    order: Sequence[str] = TRACK_ORDER,
) -> DataFrame:
    """Assign events to time slices, splitting skewed slices by `order` so each fits in one task."""
    events = with_time_slice(events, slice_seconds)
    if (skewed := _find_skewed_slices(events, crowded_events, order)) is None:
        return events
    non_skewed, to_split = (
        lookup_join(events, skewed, SLICE_KEY, how) for how in ("anti", "semi")
    )
    return (
        union_all(
            [
                non_skewed,
                sort_into_blocks(to_split, [*SLICE_KEY, *map(asc_nulls_last, order)]),
            ]
        )
        .withColumn(SLICE, col(SLICE) * _MAX_BLOCKS + zeroifnull("_block"))
        .select(*events.columns)
    )


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*SLICE_KEY).orderBy(*map(asc_nulls_last, TRACK_ORDER))


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("vehicle_id").orderBy(SLICE)


def track_order_struct(*fields: str) -> Column:
    """Build a struct of `ts`, `event_id` and `fields` whose min and max are the first and last event."""
    extra_fields = [field for field in fields if field not in ("ts", "event_id")]
    return struct("ts", isnull("event_id").alias("_no_id"), "event_id", *extra_fields)


def with_previous(
    events: DataFrame, fields: Sequence[str] = (), vehicles: DataFrame | None = None
) -> DataFrame:
    """Add `gap_seconds` since the vehicle's previous event, and that event's `previous_<field>`.

    `events` comes from `build_tracks`. The new columns are null on a vehicle's first event.

    `vehicles` optionally supplies columns to add to the events, with one row per `vehicle_id` or per
    (`vehicle_id`, `period`), where `period` is the `period_index` for `SLICE_SECONDS`. It is joined
    to the slice summaries, so the events need no extra shuffle regardless of its size.
    """
    # Aggregating only the timestamp keeps the slice summary a plain hash aggregate.
    lag_value = track_order_struct(*fields) if fields else col("ts")
    summaries = (
        events.groupBy(*SLICE_KEY)
        .agg(F.max(lag_value).alias("_last"))
        .withColumn("_handed_over", lag("_last").over(_across_slices_window()))
    )
    attributes = []
    if vehicles is not None:
        join_keys = [
            name for name in ("vehicle_id", "period") if name in vehicles.columns
        ]
        period = period_index("_last.ts" if fields else "_last", SLICE_SECONDS)
        summaries = summaries.withColumn("period", period).join(
            vehicles, join_keys, "left"
        )
        attributes = vehicles.drop(*join_keys).columns
    lagged = events.withColumn(
        "_neighbour", lag(lag_value).over(_within_slice_window())
    )
    previous = coalesce("_neighbour", "_handed_over")
    return lagged.join(summaries, SLICE_KEY, "left").select(
        *events.columns,
        *attributes,
        seconds_between(previous["ts"] if fields else previous, "ts").alias(
            "gap_seconds"
        ),
        *(previous[field].alias(f"previous_{field}") for field in fields),
    )


def summarize_runs(
    events: DataFrame,
    starts: Column,
    number: str,
    measures: Mapping[str, Measure],
    min_events: int = 1,
) -> DataFrame:
    """Aggregate each run of consecutive events to one row. A run begins wherever `starts` is true.

    `events` comes from `with_previous`. `starts` must be non-null, and true on each vehicle's first
    event. The result has `vehicle_id`, the run's per-vehicle `number`, `event_count` and the measures.
    Runs shorter than `min_events` are dropped, leaving gaps in the numbering.
    """
    running_window = _within_slice_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = events.withColumn("_starts", starts).withColumns(
        {
            "_started": count_if("_starts").over(running_window),
            "_next_starts": lead("_starts").over(_within_slice_window()),
        }
    )
    if min_events > 1:
        flagged = flagged.filter(~is_true(col("_starts") & col("_next_starts")))
    has_min_events = col("event_count") >= min_events
    # Pre-aggregate runs within each slice. `_started` = 0 continues a run from an earlier slice.
    partial_runs = materialize(
        flagged.groupBy(*SLICE_KEY, "_started")
        .agg(
            count("*").alias("event_count"),
            F.max(isnull("_next_starts")).alias("_at_edge"),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()),
        )
        .filter(has_min_events | col("_at_edge") | (col("_started") == 0))
    )

    preceding_window = _across_slices_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_run_count = F.sum("_started").over(preceding_window).alias("_started_before")
    offsets = partial_runs.filter("_at_edge").select(*SLICE_KEY, prior_run_count)
    return (
        partial_runs.join(offsets, SLICE_KEY)
        .groupBy(
            "vehicle_id",
            (zeroifnull("_started_before") + col("_started")).alias(number),
        )
        .agg(
            *sum_columns("event_count"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
        )
        .filter(has_min_events)
    )


def slice_spans(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate time-sliced events to one span per slice, with any additional `aggregates`."""
    bounds = F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    return events.groupBy(*SLICE_KEY).agg(*bounds, *aggregates)


def number_sessions(spans: DataFrame, gap_seconds: float, number: str) -> DataFrame:
    """Number each vehicle's sessions: sequences of spans at most `gap_seconds` apart.

    A span has `start_ts` and `end_ts`, and may overlap others. Callers first aggregate events to one
    span per time slice, so the number of spans per vehicle is bounded by the time range.
    """
    window = Window.partitionBy("vehicle_id").orderBy("start_ts", "end_ts")
    max_prior_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~is_true(
        seconds_between(max_prior_end, "start_ts") <= gap_seconds
    )
    return (
        spans.withColumn("_opens", is_session_start)
        .withColumn(number, count_if("_opens").over(window))
        .drop("_opens")
    )


def merge_spans(
    spans: DataFrame,
    gap_seconds: float,
    sum_cols: Sequence[str] = (),
    number: str = "session",
) -> DataFrame:
    """Return one row per `number_sessions` session, with its start, end and `sum_cols` totals."""
    return (
        number_sessions(spans, gap_seconds, number)
        .groupBy("vehicle_id", number)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *sum_columns(*sum_cols),
        )
    )


def _merge_partial_aggregates(
    agg_fn: Callable[[Column | str], Column], left: str, right: str
) -> Column:
    """Apply the aggregate of a `Measure` to two partial results, either of which may be null."""
    if agg_fn is F.sum:
        return coalesce(col(left) + col(right), left, right)
    return (least if agg_fn is F.min else greatest)(left, right)


def with_running_aggregates(
    events: DataFrame,
    before: Mapping[str, Measure],
    after: Mapping[str, Measure],
    order: Sequence[str] = TRACK_ORDER,
    scope: Sequence[str] = (),
    slices: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the vehicle's events `before` and `after` each one; null if none.

    `events` comes from `build_tracks` with the same `order`. The aggregates are further partitioned
    by the `scope` columns, which must be non-null.

    If no slice spans two scopes, `slices` may supply those columns instead of `events`, with one
    row per slice. They are joined to the slice summaries, so the events are shuffled only once.
    """
    measures = {**before, **after}
    group_keys = [*SLICE_KEY, *scope] if slices is None else SLICE_KEY

    def build_running_agg(
        name: str,
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> Column:
        direction = asc_nulls_last if name in before else desc_nulls_first
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return measures[name][0](value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    across_slices = {
        f"_beyond_{name}": build_running_agg(
            name, name, ["vehicle_id", *scope], [SLICE]
        )
        for name in measures
    }
    aggregates = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
    ]
    summaries = events.groupBy(*group_keys).agg(*aggregates)
    if slices is not None:
        summaries = summaries.join(slices, SLICE_KEY)
    running_summaries = summaries.withColumns(across_slices).select(
        *group_keys, *across_slices
    )
    within_slice = {
        name: build_running_agg(name, value, group_keys, order)
        for name, (_, value) in measures.items()
    }
    merged_aggs = {
        name: _merge_partial_aggregates(measures[name][0], name, f"_beyond_{name}")
        for name in measures
    }
    joined = events.withColumns(within_slice).join(
        running_summaries, group_keys, "left"
    )
    return joined.withColumns(merged_aggs).select(*events.columns, *measures)


def _as_of_join(
    events: DataFrame,
    lookup: DataFrame,
    value_col: str,
    forward: bool,
    crowded_events: int,
) -> DataFrame:
    """Union events with lookup rows, which sort first on ties, and forward- or back-fill the value."""
    sides = [
        events.withColumn("_is_event", lit(True)),
        lookup.withColumnRenamed(value_col, "_mark"),
    ]
    combined = union_all(sides).withColumn("_is_event", is_true("_is_event"))
    order = [
        name for name in ("ts", "_is_event", "event_id") if name in combined.columns
    ]
    before, after = (
        ({}, {value_col: (F.min, "_mark")})
        if forward
        else ({value_col: (F.max, "_mark")}, {})
    )
    tracks = build_tracks(combined, crowded_events=crowded_events, order=order)
    filled = with_running_aggregates(tracks, before, after, order)
    return filled.filter("_is_event").select(*events.columns, value_col)


def as_of_join_backward(
    events: DataFrame,
    lookup: DataFrame,
    value_col: str,
    crowded_events: int = SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """As-of join: add `value_col` from the vehicle's latest lookup row at or before each event.

    `value_col` must sort by the lookup row's timestamp first, and its ordering breaks ties.
    """
    return _as_of_join(events, lookup, value_col, False, crowded_events)


def as_of_join_forward(
    events: DataFrame,
    lookup: DataFrame,
    value_col: str,
    crowded_events: int = SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """As-of join: add `value_col` from the vehicle's earliest lookup row strictly after each event.

    `value_col` must sort by the lookup row's timestamp first, and its ordering breaks ties.
    """
    return _as_of_join(events, lookup, value_col, True, crowded_events)
