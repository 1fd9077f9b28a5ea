"""Helpers for building small test inputs and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.names import TABLE_REQUEST
from tablewarden.schemas import INPUT_TABLES
from tablewarden.sources.stored_table import StoredTable


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings (missing keys become null). `schema` is DDL or an input table name."""
    parsed_schema = StructType.fromDDL(INPUT_TABLES.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(parsed_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )


def make_event(
    event_id: int,
    event_ms: int,
    email: str | None = "a@x",
    status: int | None = 200,
    **overrides,
) -> dict:
    """Build an `audit_events` row. Defaults to a successful request to read table `t`."""
    params = {
        "table_full_name": overrides.pop("table", "t"),
        "operation": overrides.pop("operation", "READ"),
    }
    return {
        "event_id": event_id,
        "workspace_id": 1,
        "event_ms": event_ms,
        "received_at": at(event_ms),
        "service_name": "dataCatalog",
        "action_name": TABLE_REQUEST,
        "user_identity": {"email": email},
        "request_params": params,
        "response": {"status_code": status},
        **overrides,
    }


def make_grant(
    statement_id: int,
    securable: str,
    principal: str | None,
    privileges: str | None,
    **overrides,
) -> dict:
    """Build a `grant_log` row. Defaults to a table grant issued at the Unix epoch."""
    return {
        "statement_id": statement_id,
        "issued_at": at(0),
        "verb": "GRANT",
        "securable_type": "TABLE",
        "securable": securable,
        "principal": principal,
        "privilege_list": privileges,
        **overrides,
    }


def at(epoch_ms: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=epoch_ms)


def add_input_file(data_dir: Path, table: str, rows: DataFrame | pa.Table) -> Path:
    """Write a new Parquet file to an input table's directory, and return its path."""
    path = data_dir / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.toArrow() if isinstance(rows, DataFrame) else rows, path)
    return path


def backdate(path: Path, years: int = 1) -> None:
    """Backdate a file to simulate a backfill that preserves modification times."""
    os.utime(path, (path.stat().st_mtime - years * 365 * 86_400,) * 2)


@contextmanager
def stopped(table: str, after_switch: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after a write to the named table commits, and expect the block to raise."""
    original_commit = StoredTable._switch_to

    def failing_commit(self, version):
        is_target = self.name == table and (self.exists() or version.folders)
        if after_switch or not is_target:
            original_commit(self, version)
        if is_target:
            raise InterruptedError("stopped by the test")

    commit_patch = mock.patch.object(StoredTable, "_switch_to", failing_commit)
    with commit_patch, pytest.raises(Exception, match="stopped by the test"):
        yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the query plan of every table and intermediate result that the block writes as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(self, *args, **kwargs):
        plans.append(get_query_plan(self._df))
        original_write(self, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield plans


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset of tuples, with timestamps in UTC and floats rounded to twelve significant digits."""
    if isinstance(rows, DataFrame):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = bag(actual), bag(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus, {len(missing)} missing: {unexpected[:5]}, {missing[:5]}"


def run_sql(data_dir: Path | str, sql: str):
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: Path | str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Mapping):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
