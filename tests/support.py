"""Helpers for building small test tables and comparing results."""

import contextlib
import io
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spokelake.operators.lookup import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from spokelake.sources.tables import TABLE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Forces every lookup onto the code path used for tables that are too large to broadcast.
NO_BROADCAST_CONF = {BROADCAST_BYTES_CONF: "-1", ROWS_PER_SALT_CONF: "20"}
# Disables AQE partition coalescing so that tests can see how rows are distributed across tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextlib.contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def create_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts (missing keys become null). ``columns`` is DDL or an input table name."""
    fields = [
        column.split() for column in TABLE_COLUMNS.get(columns, columns).split(",")
    ]
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in fields])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark, columns, rows):
    """Create a DataFrame from ``rows``. ``columns`` is a DDL schema or an input table name."""
    return spark.createDataFrame(
        create_arrow_table(columns, rows), TABLE_COLUMNS.get(columns, columns)
    )


def write_tables(folder, **tables):
    """Write every input table as three Parquet files. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        rows = tables.get(name, [])
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                create_arrow_table(name, rows[part::3]), path / f"part-{part}.parquet"
            )
    return str(folder)


def query(source_dir, sql):
    """Run DuckDB SQL against the input tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def records(table):
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in records(table))


def sort_rows(rows):
    def floats_last_key(row):
        rounded_floats = [
            f"{value + 0:.7g}" for value in row if isinstance(value, float)
        ]
        return (
            repr([float if isinstance(value, float) else value for value in row]),
            rounded_floats,
        )

    return sorted(rows, key=floats_last_key)


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [str(dtype) for dtype in actual.schema.types] == [
        str(dtype) for dtype in expected.schema.types
    ]
    actual_rows, expected_rows = (
        to_sorted_tuples(_normalise_json_formatting(table))
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return value == wanted


def _normalise_json_formatting(table):
    """Re-serialise the JSON of corrupt station records, since engines differ in whitespace and escaping."""
    if not {"Corrupted", "uid"} <= set(table.column_names):
        return table

    def normalise_json(text):
        try:
            return json.dumps(json.loads(text))
        except (TypeError, ValueError):
            return text

    normalised = pa.array(
        [normalise_json(text) for text in table["Corrupted"].to_pylist()], pa.string()
    )
    return table.set_column(
        table.column_names.index("Corrupted"), "Corrupted", normalised
    )


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_data_file_mtimes(folder):
    """Map each Parquet data file under ``folder`` to its modification time."""
    files = Path(str(folder).removeprefix("file:")).rglob("part-*.parquet")
    return {str(file): file.stat().st_mtime_ns for file in files}
