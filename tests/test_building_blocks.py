"""Tests that the skew-resistant operators match their naive, single-task equivalents."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    lag,
    lit,
    median,
    row_number,
    spark_partition_id,
    when,
)

from milepost.operators.components import iter_chunks, with_component
from milepost.operators.distributions import exact_median
from milepost.operators.joins import build_range_filter, lookup_join, salted_join
from milepost.operators.ordering import number_rows, running_totals
from milepost.operators.recovery import impute_from_trips
from milepost.operators.safety import safety_by_firmware
from milepost.operators.timeline import (
    SLICE_KEY,
    build_tracks,
    as_of_join_forward,
    with_previous,
)
from milepost.operators.trips import disengagement_context
from milepost.queries.inputs import silver, table
from milepost.session import create_local_df
from milepost.sources.tables import write_table
from tests.odd_tables import SKEWED_VEHICLE_ID
from tests.support import assert_same_rows, at, column, sql


@pytest.fixture(scope="module")
def skewed(spread_spark):
    """Return a DataFrame with a hot key in a third of the rows and a null key in up to a tenth."""
    return spread_spark.range(3000, numPartitions=4).selectExpr(
        "id AS event_id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 50 END AS key",
        "double(id * 37 % 101) AS value",
    )


def _largest_task_share(df):
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(row[1] for row in partition_sizes) / sum(
        row[1] for row in partition_sizes
    )


def test_number_rows_restarts_for_each_group(skewed):
    df = skewed.withColumn("group", col("event_id") % 4)
    expected = row_number().over(
        Window.partitionBy("group").orderBy("value", "event_id")
    )
    numbered = number_rows(df, ["value", "event_id"], "n", group="group")
    assert_same_rows(numbered, df.withColumn("n", expected))


def test_number_rows_matches_global_row_number(skewed):
    order = [desc_nulls_first("key"), "event_id"]
    expected = skewed.withColumn("n", row_number().over(Window.orderBy(*order)) + 99)
    assert_same_rows(number_rows(skewed, order, "n", start=100), expected)


def test_number_rows_spreads_hot_key_across_partitions(skewed):
    numbered = number_rows(skewed.withColumn("key", lit(1)), ["key", "event_id"], "n")
    partition_sizes = [
        row["count"] for row in numbered.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_running_totals_match_window_sums(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "running_value": F.sum("value").over(window.orderBy("event_id")),
            "total_value": F.sum("value").over(window),
        }
    )
    assert_same_rows(running_totals(df, "key", "event_id", ["value"]), expected)


def test_exact_median(skewed):
    expected = skewed.dropna().groupBy("key").agg(median("value").alias("median_value"))
    assert_same_rows(exact_median(skewed.dropna(), "key", "value"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_salts_table_too_large_to_broadcast(
    spread_spark, skewed, folder, how, capsys
):
    lookup_df = write_table(
        spread_spark.range(40).selectExpr("id AS key", "hex(id) AS name"), folder
    )
    skewed = skewed.withColumnRenamed("event_id", "any_name")
    for limit_bytes, plan_fragment in ((10**6, "BroadcastHashJoin"), (10, "_salt")):
        joined = lookup_join(skewed, lookup_df, ["key"], how, limit_bytes)
        joined.explain()
        assert plan_fragment in capsys.readouterr().out
        assert_same_rows(joined, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    df = skewed.withColumn("key", col("key") % 1)
    key_counts = df.groupBy("key").count()
    joined = salted_join(df, key_counts, ["key"])
    assert_same_rows(joined, df.join(key_counts, "key"))
    assert _largest_task_share(joined) < 0.45


def test_range_filter_excludes_gap_next_to_outlier(spark):
    target_ids = create_local_df(spark, [(3,), (9000,), (9010,), (None,)], "id long")
    assert column(
        spark.range(10_000).filter(build_range_filter(target_ids, "id")), "id"
    ) == [
        3,
        *range(9000, 9011),
    ]
    assert (
        spark.range(10).filter(build_range_filter(target_ids.limit(0), "id")).isEmpty()
    )


def _assert_matches_single_window(events):
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "ts", asc_nulls_last("event_id")
    )
    fields = ["event_id", "ts", "accel"]
    expected = events.select(
        "event_id",
        *(lag(name).over(vehicle_window).alias(f"previous_{name}") for name in fields),
    )
    assert_same_rows(with_previous(events, fields).select(*expected.columns), expected)


@pytest.mark.parametrize("slice_seconds", [1, 300, 10**6])
def test_previous_event_is_independent_of_slice_size(spark, odd_tables, slice_seconds):
    _assert_matches_single_window(
        build_tracks(silver(spark, odd_tables), slice_seconds)
    )


def test_build_tracks_splits_hot_key_with_constant_timestamp(spread_spark, odd_tables):
    skewed_ts = when(col("vehicle_id") == SKEWED_VEHICLE_ID, at(0)).otherwise(col("ts"))
    events = silver(spread_spark, odd_tables).withColumn("ts", skewed_ts)
    unsplit, split = (
        build_tracks(events, crowded_events=limit) for limit in (10**6, 50)
    )
    max_slice_sizes = [
        max(column(df.groupBy(*SLICE_KEY).count(), "count")) for df in (unsplit, split)
    ]
    assert max_slice_sizes[1] < 0.45 * max_slice_sizes[0]
    assert split.count() == unsplit.count()
    _assert_matches_single_window(split)


@pytest.mark.parametrize(
    "name", ["disengagement_context", "recover_lost_events", "safety_by_firmware"]
)
def test_splitting_skewed_slices_preserves_results(spread_spark, odd_tables, name):
    events = silver(spread_spark, odd_tables)
    updates = table(spread_spark, odd_tables, "vehicle_updates")
    actual = {
        "disengagement_context": lambda: disengagement_context(
            events, crowded_events=5
        ),
        "recover_lost_events": lambda: impute_from_trips(events, crowded_events=5),
        "safety_by_firmware": lambda: safety_by_firmware(
            events, updates, crowded_events=5
        ),
    }[name]()
    expected = sql(odd_tables, f"FROM ${{{name}}}")
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_as_of_join_splits_skewed_slice_with_distinct_timestamps(spread_spark):
    ts_expr = "timestamp_micros(id) AS ts"
    events = spread_spark.range(3000).selectExpr(
        "id AS event_id", "'shared' AS vehicle_id", ts_expr
    )
    right_df = events.filter("event_id % 1000 = 999").withColumn(
        "next_id", col("event_id")
    )
    joined = as_of_join_forward(events, right_df, "next_id", crowded_events=100)
    expected = [999] * 999 + [1999] * 1000 + [2999] * 1000 + [None]
    assert column(joined, "next_id", "event_id") == expected
    slice_sizes = build_tracks(events, crowded_events=100).groupBy(*SLICE_KEY).count()
    assert max(column(slice_sizes, "count")) < 0.45 * 3000


@pytest.mark.parametrize("batches", [3, 30])
def test_chunk_size_is_bounded_regardless_of_input_size(batches):
    stream = [pa.record_batch({"node": range(70)})] * batches
    sizes = [len(chunk) for chunk in iter_chunks(stream, 100)]
    assert max(sizes) == 100 and sum(sizes) == 70 * batches


def _flood_fill(node_count, edges):
    components = {node: {node} for node in range(node_count)}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    return set(map(frozenset, components.values()))


def _make_graphs():
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(300), 300)
    return {
        "no edges": [],
        "scrambled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "star": [(150, node) for node in range(100, 200)],
        "sparse": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
    }


@pytest.mark.parametrize("shape", _make_graphs())
def test_connected_components_span_partitions(spark, shape):
    edges = _make_graphs()[shape]
    edges_df = create_local_df(spark, edges, "source bigint, target bigint")
    components = defaultdict(list)
    for row in with_component(
        spark.range(300).toDF("node"), edges_df, chunk_rows=100
    ).collect():
        components[row.component].append(row.node)
    assert sum(map(len, components.values())) == 300
    assert set(map(frozenset, components.values())) == _flood_fill(300, edges)
