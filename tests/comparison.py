"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from ridegauge.sources.schemas import TABLES


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet extract registered as a view named after its table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).to_view(name)
        return conn.sql(query).to_arrow_table()


def _normalize_type(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    float_flags = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(float_flags, row), key=lambda cell: cell[0])
        return [
            () if v is None else (float(f"{v:.7g}") if is_float else v,)
            for is_float, v in floats_last
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_table(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert [(f.name, _normalize_type(f)) for f in found.schema] == [
        (f.name, _normalize_type(f)) for f in wanted.schema
    ]
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows, not {wanted.num_rows}"
    for row, expected in zip(_sorted_rows(found), _sorted_rows(wanted)):
        assert all(
            map(_values_match, row, expected)
        ), f"found {row}, expected {expected}"
