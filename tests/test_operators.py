"""Compare operators with plain Python results, using skewed keys and many partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.operators import expectations, joins, ordered, ranking, schema
from tarnworks.operators.aggregates import sum_in_ranges, with_share
from tarnworks.operators.constants import constant_table
from tarnworks.operators.graph import compute_pagerank, trace_roots
from tarnworks.operators.id_lists import map_ids
from tarnworks.operators.sketches import frequent_items
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed():
    """Return (key, step, value) rows, about half of which have the key 'hot'."""
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "b", "", None]
    return [
        (rng.choice(keys), step, rng.choice([None, *range(500)])) for step in range(600)
    ]


@pytest.fixture
def skewed_table(spark, skewed):
    return constant_table(spark, skewed, "key string, step int, value int").repartition(
        5
    )


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id", "id").toDF("Route ID", "startDate", "a.b")
    assert schema.normalize_names(df).columns == ["route_id", "start_date", "a.b"]
    assert schema.normalize_names(df, "ALL_CAPS").columns == [
        "ROUTE_ID",
        "START_DATE",
        "A.B",
    ]
    with pytest.raises(ValueError, match="collide.*route_id"):
        schema.normalize_names(df.toDF("Route ID", "routeID", "x"))


def test_conform_warns_of_missing_and_duplicate_columns(spark):
    df = constant_table(spark, [(1, 2, 3)], "a int, b int, c int").toDF(
        "id", "ID", "extra"
    )
    with pytest.warns(schema.SchemaWarning) as caught:
        result_df = schema.conform(
            df, StructType.fromDDL("TAGS array<string>, Id long, N int")
        )
    messages = [str(w.message) for w in caught if w.category is schema.SchemaWarning]
    assert messages == ["missing columns: TAGS, N", "duplicate columns: id"]
    assert result_df.first().asDict() == {"tags": [], "id": 1, "n": None}


def test_union_fills_missing_columns_and_rejects_type_mismatch(spark):
    stores_df = constant_table(spark, [(None, 1)], "store string, id int")
    web_df = constant_table(spark, [(1,)], "id int")
    union_df = schema.union_conformed([stores_df, web_df, web_df], {"store": "0"})
    assert_same_rows(union_df.collect(), [(None, 1), ("0", 1), ("0", 1)])
    with pytest.raises(TypeError, match="id is int in one table and bigint"):
        schema.union_conformed([stores_df, spark.range(1)])


@pytest.mark.parametrize(
    "arguments",
    [("unique", "id"), ("not_null",), ("count_equal",), ("count_equal", "id", 1)],
)
def test_expectation_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        expectations.Expectation(*arguments)


@pytest.mark.parametrize("how", joins.LOOKUP_JOIN_TYPES)
def test_salted_join_matches_unsalted_join(spark, skewed_table, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = constant_table(spark, lookup_rows, "key string, found int")
    hot_keys = joins.find_hot_keys(skewed_table, ["key"], min_rows=180)
    assert len(hot_keys) == 1
    salted_df = joins.salted_join(skewed_table, lookup_df, ["key"], hot_keys, how)
    assert_same_rows(
        salted_df.collect(), skewed_table.join(lookup_df, "key", how).collect()
    )


def test_keys_exceeding_average_partition_size_are_hot(spark, settings):
    settings("spark.sql.shuffle.partitions", "1000")
    key = F.when(F.col("id") < 18_000, F.col("id") % 300).otherwise(F.col("id"))
    df = spark.range(30_000).withColumn("key", key)
    assert len(joins.find_hot_keys(df, ["key"], min_rows=10)) == 300
    settings("spark.sql.shuffle.partitions", "8")
    assert joins.find_hot_keys(df, ["key"], min_rows=10) == []


def test_large_lookup_join_skips_broadcast_and_salts_hot_key(spark):
    key = F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 1000).cast("int")
    facts_df = spark.range(600_000, numPartitions=16).withColumn("key", key)
    lookup_df = spark.range(1000).toDF("key")
    joined_df = joins.lookup_join(
        facts_df, lookup_df, ["key"], broadcast_max_bytes=1000
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 250_000


def test_size_estimate_scales_with_row_count_and_value_size(spark):
    df = spark.range(10).withColumn("text", F.repeat(F.lit("é"), 100))
    assert joins.estimate_size_bytes(df) == 10 * (1 + 200 + joins.ROW_OVERHEAD_BYTES)
    assert joins.estimate_size_bytes(df.limit(0)) == 0


@pytest.mark.parametrize("inline_max_rows", [256, 0], ids=["inline", "joined"])
def test_ids_map_to_names_in_order(spark, inline_max_rows):
    lookup_rows = [(1, "A"), (2, None), (2, "B2"), (2, "B"), (None, "X")]
    lookup_df = constant_table(spark, lookup_rows, "id long, name string")
    id_lists = [[2, 1, 9, 1], [2, 1, 9, 1], [], None]
    df = constant_table(spark, [(ids,) for ids in id_lists], "ids array<long>")
    mapped_df = map_ids(df, "ids", lookup_df, "id", "name", "names", inline_max_rows)
    names = ["B", "B2", None, "A", None, "A"]
    assert_same_rows(
        mapped_df.collect(), zip(id_lists, [names, names, [], []], strict=True)
    )


def test_running_min_and_max_span_range_partitions(skewed, skewed_table):
    df = ordered.with_max_before(
        skewed_table, ["key"], ["step"], F.col("value"), "most"
    )
    df = ordered.with_min_before(df, ["key"], [F.desc("step")], F.col("value"), "least")
    expected = []
    for key, step, value in skewed:
        non_null = [
            (pos, val) for group, pos, val in skewed if group == key and val is not None
        ]
        max_before = max((val for pos, val in non_null if pos < step), default=None)
        min_after = min((val for pos, val in non_null if pos > step), default=None)
        expected.append((key, step, value, max_before, min_after))
    assert_same_rows(df.collect(), expected)


def test_global_row_number_uses_multiple_partitions(skewed_table):
    numbered_df = ordered.with_row_number(skewed_table, [], [F.desc("step")], "number")
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.number == 600 - row.step for row in rows)
    assert len({row.task for row in rows}) > 2


def test_top_n_per_group_is_independent_of_partitioning(skewed, skewed_table):
    top_df = ranking.top_n_per_group(
        skewed_table, ["key"], [F.desc("step")], 3, "place"
    )
    expected = [
        (*row, rank)
        for key in {row[0] for row in skewed}
        for rank, row in enumerate(
            [row for row in skewed if row[0] == key][:-4:-1], start=1
        )
    ]
    assert_same_rows(top_df.collect(), expected)


def test_sample_depends_on_seed_but_not_partitioning(skewed_table):
    def sample(df, seed):
        sampled_df = ranking.sample_per_group(
            df.drop("step"), ["key"], 20, seed, "place"
        )
        return Counter(sampled_df.collect())

    assert sample(skewed_table, 1) == sample(
        skewed_table.orderBy("value").repartition(2), 1
    )
    assert sample(skewed_table, 1) != sample(skewed_table, 2)


def test_duplicate_rows_are_sampled_proportionally(spark):
    # In each of 100 groups, a third of the 300 rows are duplicates with the value -1.
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(30_000).select(
        (F.col("id") % 100).alias("key"), value.alias("value")
    )
    sample = ranking.sample_per_group(df, ["key"], 30, 5, "place").collect()
    duplicate_counts = Counter(row.key for row in sample if row.value == -1)
    assert len(sample) == 3000
    assert duplicate_counts.total() == pytest.approx(1000, abs=100)
    assert len(duplicate_counts) == 100 and max(duplicate_counts.values()) < 22


def test_sum_in_ranges_handles_overlapping_and_reversed_ranges(spark):
    counts_df = constant_table(spark, [(1, 10), (2, 5), (4, 1)], "year int, n long")
    ranges_df = constant_table(
        spark, [(1, 2), (2, 4), (4, 1), (7, 9)], "first int, last int"
    )
    summed_df = sum_in_ranges(counts_df, "year", "n", ranges_df, "first", "last")
    assert_same_rows(summed_df.collect(), [(1, 2, 15), (2, 4, 6), (4, 1, 0), (7, 9, 0)])


def test_with_share_handles_null_group_and_zero_total(spark):
    df = constant_table(
        spark, [(None, 1), (None, 3), ("a", 2), ("a", -2)], "key string, n long"
    )
    expected = [(None, 1, 0.25), (None, 3, 0.75), ("a", 2, None), ("a", -2, None)]
    assert_same_rows(with_share(df, "n", "share", ["key"]).collect(), expected)


def test_trace_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(1, node, node - 1) for node in range(130)]
    cycles = [(2, 0, 0), (2, 1, 2), (2, 2, 1), (2, 3, 2), (2, 4, None)]
    nodes_df = constant_table(spark, chain + cycles, "scope int, node int, parent int")
    expected = [(1, node, 0, node) for node in range(130)]
    expected += [(2, node, None, None) for node in range(4)] + [(2, 4, 4, 0)]
    assert_same_rows(
        trace_roots(nodes_df, ["scope"], "node", "parent").collect(), expected
    )


def test_pagerank_on_star_graph(spark):
    edges = [("hub", "a"), ("a", "hub"), ("b", "hub"), ("hub", "c"), ("c", "c")]
    hub_score = leaf_score = 1.0
    for _ in range(12):
        hub_score, leaf_score = (
            0.15 + 0.85 * 3 * leaf_score,
            0.15 + 0.85 * hub_score / 3,
        )
    scores_df = compute_pagerank(
        constant_table(spark, edges, "x string, y string"), [], "x", "y", 12, 0.85
    )
    assert_same_rows(
        scores_df.collect(),
        [("hub", 3, hub_score), *((name, 1, leaf_score) for name in "abc")],
    )


def test_salting_hub_node_preserves_graph_results(spark):
    num_leaves = 2 * joins.HOT_KEY_MIN_ROWS
    parent_id = F.when(F.col("id") > 0, F.lit(0).cast("long"))
    star_df = spark.range(num_leaves + 1).withColumn("parent", parent_id)
    assert len(joins.find_hot_keys(star_df, ["parent"])) == 1
    roots_df = trace_roots(star_df, [], "id", "parent").groupBy("root", "depth").count()
    assert_same_rows(roots_df.collect(), [(0, 0, 1), (0, 1, num_leaves)])
    scores_df = (
        compute_pagerank(star_df, [], "id", "parent", 1, 0.85)
        .groupBy("degree")
        .agg(F.avg("score"))
    )
    assert_same_rows(
        scores_df.collect(),
        [(1, 0.15 + 0.85 / num_leaves), (num_leaves, 0.15 + 0.85 * num_leaves)],
    )


def test_frequent_items_stay_within_error_bounds_at_high_cardinality(spark):
    bucket = F.col("id") % 1000
    item = (
        F.when(bucket < 100, "tenth")
        .when(bucket < 105, "just")
        .when(bucket < 108, "below")
    )
    df = spark.range(400_000).select(
        item.otherwise(F.col("id").cast("string")).alias("item")
    )
    estimates = dict(frequent_items(df, "item", 0.005, 0.001, "estimate").collect())
    assert estimates == pytest.approx({"tenth": 40_000, "just": 2000}, abs=400)
