"""Test operators that distribute a large group across many tasks against brute-force results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from swellmark.operators import partitioning
from swellmark.operators.components import component_roots
from swellmark.operators.frequencies import describe_counts
from swellmark.operators.layout_similarity import find_similar_pairs
from swellmark.operators.layouts import with_field_name_and_position
from swellmark.operators.ordered import with_lag, with_rank
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_rows,
    write_table,
)


def test_histogram_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "odd count": [rng.gauss(0, 1) for _ in range(301)],
        "with spikes": [1e30, -1e6, *(rng.randint(0, 40) / 10 for _ in range(400))],
        "split middle": [*range(20), *range(10**6, 10**6 + 20)],
        "single": [7],
    }
    counts = [
        (name, float(x), values.count(x))
        for name, values in groups.items()
        for x in set(values)
    ]
    counts += [("single", None, 5), ("only nulls", None, 2)]
    stats_df = describe_counts(
        create_df(spark, "g string, num_value double, n_rows bigint", counts),
        ["g"],
        sort_limit=8,
    )

    expected = [("only nulls", None, None, None, None)]
    for name, values in groups.items():
        central_stats = [
            statistics.median(values),
            statistics.median_low(values),
            statistics.mean(values),
        ]
        expected.append(
            (
                name,
                *map(float, central_stats),
                statistics.stdev(values) if len(values) > 1 else None,
            )
        )
    assert_same_rows(
        collect_rows(stats_df.select("g", "median", "low_median", "mean", "stddev")),
        expected,
    )


@pytest.mark.parametrize("limit", [0, partitioning.BROADCAST_BYTES])
def test_skew_aware_join_salts_only_above_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", limit)
    skewed_df = spark.range(300).withColumn("key", F.least("id", F.lit(3)))
    joined_df = partitioning.skew_aware_join(
        skewed_df,
        create_df(spark, "key bigint, fact string", [(1, "a"), (3, "b")]),
        ["key"],
        "id",
    )
    assert_same_rows(
        collect_rows(joined_df),
        [(1, 1, "a"), *((3, row_id, "b") for row_id in range(3, 300))],
    )
    assert ("salt" in joined_df._jdf.queryExecution().toString()) == (limit == 0)


def test_lag_crosses_blocks_but_not_groups(spark):
    times_by_key = {"a": [1, 2, 3, 10, 35, 36, 50], "b": [4]}
    rows = [
        (key, ts // 10, ts, None if ts == 3 else ts)
        for key in times_by_key
        for ts in times_by_key[key]
    ]
    result = with_lag(
        create_df(spark, "key string, block int, t int, x int", rows),
        ["key"],
        "block",
        "t",
        "x",
    )
    expected = {1: None, 2: 1, 3: 2, 10: None, 35: 10, 36: 35, 50: 36, 4: None}
    assert dict(collect_rows(result.select("t", "previous"))) == expected


def test_ranks_are_consecutive_across_range_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).withColumn("key", F.col("id") < 400)
    ranks = dict(
        collect_rows(
            with_rank(df, ["key"], [F.desc("id")], "place").select("id", "place")
        )
    )
    assert ranks == {
        row_id: (400 if row_id < 400 else 500) - row_id for row_id in range(500)
    }


@pytest.mark.parametrize("edges_per_batch", ["2", "1000"])
def test_connected_components_of_shuffled_chain_and_star_graphs(
    spark, settings, edges_per_batch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 520)),
        (700, 700),
    ]
    roots = dict(collect_rows(component_roots(create_df(spark, "a int, b int", edges))))
    assert roots == dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        [*range(501, 520), 999], 500
    )


def test_fields_are_named_in_file_order_regardless_of_partitioning(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    catalog_df = create_df(
        spark, "field_catalog", [("f", 5 * i, f"p.s.v{i % 3}") for i in range(90)]
    )
    expected = [("f", i + 1, f"v{i % 3}.{i // 3 + 1}") for i in range(90)]
    assert (
        sorted(collect_rows(with_field_name_and_position(catalog_df.repartition(7))))
        == expected
    )


def test_tiled_similarity_join_finds_every_pair_once(spark, tmp_path):
    rng = random.Random(0)
    leaf_sets = [rng.sample(range(23), rng.randint(18, 23)) for _ in range(70)]
    catalog_rows = [
        (f"file{i}", pos, f"v{leaf}")
        for i, leaves in enumerate(leaf_sets)
        for pos, leaf in enumerate(leaves)
    ]
    write_table(tmp_path, "field_catalog", catalog_rows)
    pairs_df = find_similar_pairs(
        create_df(spark, "field_catalog", catalog_rows), tile_size=12
    )
    assert_matches_sql(pairs_df, connect_duckdb(tmp_path), "similar_layouts")
