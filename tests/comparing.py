"""Helpers that compare DataFrames with expected rows."""

import glob
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pagehop.sources.tables import SCHEMAS, table_path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_null_safe(map(tuple, selected_df.collect()))


def read_rows_in_file_order(table_dir: str, *columns: str) -> list[tuple]:
    """Read the rows of a local Parquet table in the order they were written."""
    paths = sorted(glob.glob(f"{table_dir}/part-*"))
    parts = (pq.read_table(path, columns=list(columns)) for path in paths)
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def corrupt_unneeded_part_files(spark, table_dir: Path, predicate: str) -> None:
    """Corrupt partitions with no rows matching ``predicate``, so that an unpruned scan fails."""
    matching_files = (
        spark.read.parquet(str(table_dir))
        .filter(predicate)
        .selectExpr("input_file_name()")
    )
    needed_partitions = {Path(name).parent.name for (name,) in matching_files.collect()}
    unneeded_files = [
        path
        for path in table_dir.glob("*=*/*.parquet")
        if path.parent.name not in needed_partitions
    ]
    assert unneeded_files
    for path in unneeded_files:
        path.write_text("damaged on purpose for the test")


def sort_null_safe(tuples) -> list[tuple]:
    """Sort tuples that may contain ``None``, nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dictionary; the keys must be unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = glob.glob(f"{path}/*.parquet") if os.path.isdir(path) else [path]
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet({files})")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query, comparing floats with rtol=1e-9."""
    actual = _normalize_for_comparison(df.toArrow())
    expected = _normalize_for_comparison(run_sql(sql, data_dir))
    assert list(actual.dtypes.items()) == list(expected.dtypes.items())
    float_cols = [name for name in actual if pd.api.types.is_float_dtype(actual[name])]
    pd.testing.assert_frame_equal(
        actual.drop(columns=float_cols),
        expected.drop(columns=float_cols),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual[float_cols].astype(float),
        expected[float_cols].astype(float),
        rtol=1e-9,
        atol=0,
    )


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    sort_keys = [
        name
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    ]
    sorted_table = pa.table(columns).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    return sorted_table.to_pandas(types_mapper=pd.ArrowDtype)
