"""Helpers for comparing results and for building small input tables."""

import math
import os
import shutil
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cratewise.sources.schemas import KPIS, SCHEMAS
from cratewise.sources.warehouse import Warehouse

INPUT_TABLES = [name for name in SCHEMAS if name != KPIS]
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day of the year 2026."""
    return date(2025, 12, 31) + timedelta(days=day_of_year)


def write_table(
    path: Path, table: str, records: Iterable[Mapping[str, object]]
) -> None:
    """Write records to one Parquet file using the table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping[str, object]]]
) -> str:
    """Write all input tables to a directory and return its path; omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the query's columns, non-nested types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_nested(
            actual_field.type
        ), actual_field.name
    assert_same_records(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, ignoring order."""
    assert_same_records(left_df.toArrow().to_pylist(), right_df.toArrow().to_pylist())


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def list_parquet_files(directory: Path | str) -> list[Path]:
    """Recursively list the Parquet files in a directory."""
    return sorted(Path(directory).rglob("*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def drop_catalog_entry(warehouse: Warehouse, name: str, tmp_dir: Path) -> None:
    """Drop a managed table but keep its files, simulating a new session without a metastore."""
    table_dir = warehouse.folder_of(name).removeprefix("file:")
    shutil.copytree(table_dir, tmp_dir / f"saved {name}")
    warehouse.spark.sql(f"DROP TABLE {warehouse.qualified(name)}")
    (tmp_dir / f"saved {name}").rename(table_dir)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_tables(df: DataFrame) -> list[str]:
    """Return the file or directory name for each scan in the optimized plan, excluding cached relations."""
    jvm_leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = (jvm_leaves.apply(i) for i in range(jvm_leaves.size()))
    file_indexes = (
        leaf.relation().location()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    return [index.rootPaths().head().getName() for index in file_indexes]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two lists contain the same records, ignoring order, with a float tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def _sort_key(record: dict) -> tuple[str, str]:
    values = [record[name] for name in sorted(record)]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value:.6g}" for value in values if isinstance(value, float)]
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
