"""Test that link aggregation bounds the rows per task regardless of input split size."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pagehop.operators import neighbors, skew, structure
from tests.comparing import rows


@pytest.fixture
def links(spark, monkeypatch):
    """Return a single partition with 1,000 bidirectional links and 1,000 copies of a self-loop."""
    monkeypatch.setattr(skew, "GROUPED_ROWS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    endpoint_exprs = "if(id < 0, -1, id) AS src", "if(id < 0, -1, id ^ 1) AS dst"
    return spark.range(-1000, 2000, numPartitions=1).selectExpr(*endpoint_exprs)


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_duplicate_link_aggregation_bounds_partition_size(links):
    pairs_df = structure.aggregate_link_pairs(links)
    assert rows(pairs_df) == [
        (-1, -1, 1000),
        *((page, page ^ 1, 1) for page in range(2000)),
    ]
    assert get_max_partition_size(pairs_df) <= 200


def test_mutual_link_aggregation_bounds_partition_size(links):
    mutual_df = neighbors.mutual_links(links.withColumn("n_links", lit(1)))
    assert rows(mutual_df) == [
        (-1, -1, 1000),
        *((page, page ^ 1, 1) for page in range(2000)),
    ]
    assert get_max_partition_size(mutual_df) <= 200
