"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailgauge.plans import catalog
from trailgauge.sources.lines import LINE_SCHEMA

TABLES = (
    "access_lines",
    "signal_lines",
    "visit_lines",
    "cell_sites",
    "agent_rules",
    "ip_blocks",
)


def parse_ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    arrival_date = "2024-03-13"
    return create_df(
        spark,
        [
            (name, parse_ts(arrival_date), line)
            for name, lines in files.items()
            for line in lines
        ],
        LINE_SCHEMA,
    )


def write_text_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def read_output_text(output_dir: Path) -> str:
    """Concatenate the part files of an output directory in filename order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(output_dir.glob("part-*"))
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(_to_tuples(df.toArrow()))


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else _sort_rows(result)
    )
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str, **views: str) -> pa.Table:
    """Run DuckDB SQL on the tables in ``data_dir``. ``views`` maps extra table names to reference query names."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        for view, query_name in views.items():
            conn.sql(f"CREATE TABLE {view} AS {catalog.get_reference_sql(query_name)}")
        return pa.table(conn.sql(sql).arrow())


def fetch_sql_rows(data_dir: str, sql: str, **views: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql, **views))


def assert_matches_definition(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the reference SQL for ``query_name``, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, catalog.get_reference_sql(query_name))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows
