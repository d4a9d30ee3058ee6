"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

START = datetime(2025, 4, 1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point summation error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)

    def row_key(row):
        return repr(
            [(k, f"{v:.5e}" if type(v) is float else v) for k, v in sorted(row.items())]
        )

    def is_close(a, b):
        return (
            math.isclose(a, b, rel_tol=1e-9) if type(a) is type(b) is float else a == b
        )

    pairs = zip(sorted(actual, key=row_key), sorted(expected, key=row_key))
    rows_match = all(
        a.keys() == b.keys() and all(is_close(a[k], b[k]) for k in a) for a, b in pairs
    )
    actual_counts = Counter(map(row_key, actual))
    expected_counts = Counter(map(row_key, expected))
    assert rows_match and len(actual) == len(
        expected
    ), f"unexpected: {sorted(actual_counts - expected_counts)[:3]}\nmissing: {sorted(expected_counts - actual_counts)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_row_reads(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows Spark has evaluated."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
