"""Tests that iterative algorithms shuffle only messages and clean up their shuffle files."""

from pagehop.operators.iteration import adjacency, iterate
from pagehop.sources import scratch
from tests.comparing import rows
from tests.shuffles import get_shuffle_ids_on_disk, get_new_shuffle_ids


def test_send_does_not_shuffle_vertex_state(spark):
    with adjacency(spark.range(3).selectExpr("id AS src", "id + 1 AS dst")) as links:
        state = (
            spark.range(3)
            .selectExpr("id", "id = 2 AS active")
            .repartition("id")
            .checkpoint()
        )
        next_state = links.send(
            state, n_heard=("count_if", "true"), heard=("min", "id")
        )
        assert rows(next_state, "id", "n_heard", "heard")[2:] == [
            (2, 0, None),
            (3, 1, 2),
        ]
        plan = next_state._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Union") < plan.index("Exchange")


def test_iterate_cleans_up_shuffle_files_from_earlier_iterations(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SECONDS_BETWEEN_SWEEPS", 0, raising=False)
    baseline_ids = get_shuffle_ids_on_disk(spark)
    with adjacency(
        spark.range(9).selectExpr("id AS src", "(id + 1) % 9 AS dst")
    ) as links:

        def step(state):
            return links.send(state, heard=("min", "id")).select("id", "active")

        iterate(
            spark.range(9).selectExpr("id", "true AS active"), step, limit=12, stride=1
        )
    assert len(get_new_shuffle_ids(spark, baseline_ids, 3)) <= 3
