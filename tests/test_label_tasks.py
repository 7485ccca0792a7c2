"""Tests that label propagation launches a limited number of tasks."""

from pagehop.operators.iteration import LABEL_EDGES_PER_TASK, adjacency
from pagehop.operators.skew import get_shuffle_partitions
from pagehop.session import session_settings


def test_label_propagation_reduces_shuffle_partitions(spark):
    edges = spark.range(100).selectExpr("id AS src", "id AS dst")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        with adjacency(edges, uses_per_edge=10**6, edges_per_task=LABEL_EDGES_PER_TASK):
            assert get_shuffle_partitions(spark) == 25
