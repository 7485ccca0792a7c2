"""Test the shuffle and write costs of graph and search operations."""

from pagehop.operators.neighbors import mutual_links
from tests.comparing import rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mutual_links_shuffles_each_link_once(small_graph):
    mutual_df = mutual_links(small_graph.pairs)
    assert get_physical_plan(mutual_df).rindex("Generate") < get_physical_plan(
        mutual_df
    ).index("Exchange")
    assert rows(mutual_df.filter("id IN (2, 7)")) == [(2, 1, 2), (7, 7, 1)]


def test_persisted_tables_use_zstd_compression(small_graph):
    assert {path.split(".")[-2] for path in small_graph.pairs.inputFiles()} == {"zstd"}
