"""Helpers for building small input tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offermill.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START_TIME = datetime(2023, 7, 1, tzinfo=UTC)


def at(**offset):
    return START_TIME + timedelta(**offset)


class InputTables:
    """A data directory of initially empty input tables. Each ``add`` call appends one Parquet file."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.ids = count(1)
        for table_name in TABLE_SCHEMAS:
            Path(folder, f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name)

    def add(self, table_name, *rows):
        """Append rows, using defaults for omitted IDs, timestamps and required strings, and null for other columns."""
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(","))
        )
        rows_with_defaults = [
            dict.fromkeys(
                ("capture_id", "message_id", "record_id", "page_id", "line_no"),
                next(self.ids),
            )
            | dict.fromkeys(
                ("fetched_at", "enqueued_at", "rejected_at", "stored_at"), START_TIME
            )
            | {
                "status": 200,
                "file_name": "seeds",
                "log_id": "log",
                "title": "",
                "detail_location": "",
            }
            | {"real_estate_type": "nha_rieng"}
            | row
            for row in rows
        ]
        path = f"{self.folder}/{table_name}.parquet/part-{next(self.ids):06d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)
        return path


def run_sql(folder, statement):
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return column_names, [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (tuple(row.values()) for row in collect_rows(df.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df, expected):
    """Assert multiset equality on the DataFrame's columns, comparing doubles approximately and JSON objects by value."""
    expected = list(expected)
    json_columns = {
        name for row in expected for name in df.columns if isinstance(row[name], dict)
    }

    def normalize(value):
        if isinstance(value, dict):
            return json.dumps(value, sort_keys=True)
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    actual = [
        row | {name: json.loads(row[name]) for name in json_columns}
        for row in collect_rows(df)
    ]
    actual_rows, expected_rows = (
        sorted(
            (tuple(normalize(row[name]) for name in df.columns) for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = (
            pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == expected_row or dict(zip(df.columns, actual_row)) == dict(
            zip(df.columns, approx_row)
        )
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row):
    def to_sortable(value):
        if not isinstance(value, float):
            return value
        return (True, 0) if math.isnan(value) else (False, float(f"{value:.7g}"))

    return [(value is not None, to_sortable(value)) for value in row]
