"""Test that key skew does not change the results of joins, row numbering or row replication."""

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from pagehop.operators import skew
from pagehop.operators.frames import literal_table
from pagehop.operators.iteration import adjacency, loop_settings
from pagehop.operators.numbering import number_rows, top_per_group
from pagehop.operators.skew import SALT_COLUMN, HotKeys, join_skewed, measure_size
from tests.comparing import rows

# Key 0 has a third of the rows, and the null key a sixth.
SKEWED_ROWS = [
    (0 if n % 3 == 0 else None if n % 6 == 1 else n % 40, n) for n in range(300)
]


@pytest.fixture
def keyed(spark):
    return literal_table(spark, SKEWED_ROWS, "key BIGINT, value BIGINT")


@pytest.fixture
def third_on_one_key(spark):
    return spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS src", "id AS dst")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_join_side_is_prefiltered_with_semi_join(spark, keyed, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    right_df = spark.range(5, 5000).selectExpr("id AS key", "-id AS label")
    joined_df = join_skewed(keyed, right_df, "key", how)
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(keyed.join(right_df, "key", how))


def test_join_side_is_broadcast_only_within_size_limit(
    spark, third_on_one_key, monkeypatch
):
    right_df = spark.range(-1, 1000).toDF("src")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_skewed(third_on_one_key, right_df, "src")
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    plan = get_physical_plan(join_skewed(third_on_one_key, right_df, "src"))
    assert "Broadcast" not in plan
    assert SALT_COLUMN in plan


def test_long_strings_count_toward_broadcast_limit(spark):
    strings_df = spark.range(40).select(repeat(lit("x"), 2**20).alias("text"))
    assert not measure_size(strings_df).fits_broadcast


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(300_000), ["id"])


def test_hub_edges_are_spread_across_partitions(spark, third_on_one_key):
    with adjacency(third_on_one_key) as links:
        counts_df = (
            links.follow(spark.range(-1, 0)).groupBy(spark_partition_id()).count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) <= 60_000


def test_frontier_rows_at_high_in_degree_page_are_spread_across_partitions(spark):
    edges_df = spark.range(-1, 300_000).selectExpr(
        "id AS src", "if(id % 3 = 0, -1, id) AS dst"
    )
    frontier_df = spark.range(100_000).selectExpr("id AS source", "-1L AS id")
    with adjacency(edges_df, rows_per_page=100_000) as links:
        counts_df = links.follow(frontier_df).groupBy(spark_partition_id()).count()
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) <= 60_000


def test_loop_settings_derive_shuffle_partitions_from_edge_count(spark):
    with loop_settings(spark, 8 * 10**9):
        assert skew.get_shuffle_partitions(spark) == 1000


def test_nested_strings_count_toward_broadcast_limit(spark):
    nested_df = spark.range(40).selectExpr(
        f"array(struct(repeat('x', {2**20}) AS text)) AS items"
    )
    assert not measure_size(nested_df).fits_broadcast


def test_adjacency_restores_session_config_after_error(spark):
    conf_before = spark.conf.getAll
    self_loops_df = spark.range(3).selectExpr("id AS src", "id AS dst")
    with pytest.raises(RuntimeError), adjacency(self_loops_df):
        raise RuntimeError
    assert spark.conf.getAll == conf_before


def expected_positions():
    return [
        (key, value, sum(1 for k, v in SKEWED_ROWS if k == key and v >= value))
        for key, value in SKEWED_ROWS
    ]


def test_group_limit_is_applied_before_shuffle(keyed):
    plan = get_physical_plan(top_per_group(keyed, ["key"], ["value"], 3))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_weighted_rows_occupy_multiple_positions(spark):
    weighted_df = spark.range(1, 50).selectExpr("id", "id AS copies")
    numbered_df = number_rows(weighted_df, [], ["id"], copies="copies")
    assert rows(numbered_df, "id", "position") == [
        (n, 1 + sum(range(n))) for n in range(1, 50)
    ]
