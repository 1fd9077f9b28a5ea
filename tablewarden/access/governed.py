"""Named dynamic views with row-level security.

A view's SQL and source locations are stored in the warehouse under the name used in grants, so later sessions need
only the warehouse root to open it. Each read uses the current version of every source and binds its own reader.
Neither is kept in session state, where it could leak to another thread or become stale.

Views only compute the permitted rows. Access to the underlying files must be restricted by the storage system.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Mapping
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.access.grants import Grant, record_grants
from tablewarden.names import ALL_STAFF
from tablewarden.scratch import make_broadcastable
from tablewarden.sources.files import FileStore
from tablewarden.sources.inputs import ParquetSource
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

Source = DataFrame | StoredTable | ParquetSource

# Name of the source queried by the membership functions.
MEMBERSHIPS = "group_members"

_MEMBERSHIP_SCOPES = {"is_member": "workspace", "is_account_group_member": "account"}
_READER_GROUPS_VIEW = "_tablewarden_own_groups"
_IS_IN_GROUP = f"EXISTS (SELECT 1 FROM {_READER_GROUPS_VIEW} WHERE group_scope = '{{scope}}' AND group_name = {{group}})"
_LITERAL = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_LITERAL_OR_MEMBERSHIP_CALL = re.compile(
    rf"(?i){_LITERAL}|--.*|\b({'|'.join(_MEMBERSHIP_SCOPES)})\(\s*({_LITERAL})\s*\)"
)
_reader_groups_lock = threading.Lock()


class RowFilteredSource(NamedTuple):
    """A view source filtered to the rows where `column` equals the reader's name."""

    source: Source
    column: str


def publish_view(
    warehouse: Warehouse,
    name: str,
    sql_text: str,
    sources: Mapping[str, Source | RowFilteredSource],
) -> str:
    """Create a view if it does not exist, grant SELECT on it to all staff, and return its name.

    See `run_sql_as` for `sql_text` and `sources`. Stored tables and Parquet sources are saved by reference, so the view
    reflects later changes. A DataFrame has no persistent location, so it is saved as a snapshot.
    """
    files = FileStore(warehouse.spark, warehouse.root)
    if not files.exists(_view_definition_path(name)):
        serialized_sources = {
            key: _serialize_source(warehouse, f"{name}.{key}", source)
            for key, source in sources.items()
        }
        with suppress(FileExistsError):
            files.publish(
                _view_definition_path(name),
                json.dumps({"text": sql_text, "sources": serialized_sources}).encode(),
            )
    record_grants(warehouse, [Grant("VIEW", name, ALL_STAFF, "SELECT")])
    return name


def read_view(warehouse: Warehouse, name: str, reader: str | None = None) -> DataFrame:
    """Return the rows of a published view currently visible to `reader`, which defaults to the session user."""
    files = FileStore(warehouse.spark, warehouse.root)
    if not files.exists(_view_definition_path(name)):
        raise LookupError(f"There is no view named {name} in {warehouse.root}")
    definition = json.loads(files.read_text(_view_definition_path(name)))
    sources = {
        key: _deserialize_source(warehouse.spark, **location)
        for key, location in definition["sources"].items()
    }
    return run_sql_as(warehouse.spark, reader, definition["text"], sources)


def run_sql_as(
    spark: SparkSession,
    reader: str | None,
    sql_text: str,
    sources: Mapping[str, Source | RowFilteredSource],
) -> DataFrame:
    """Run a SQL query as `reader`. The query can reference `sources` by name and use the `:reader` parameter.

    Given a source named `group_members`, it can also call `is_member(group)` and `is_account_group_member(group)` to check
    the reader's direct workspace and account memberships. Spark plans each call as a join. A null group returns false.
    """
    reader = spark.sparkContext.sparkUser() if reader is None else reader
    source_dfs = {
        key: _read_source_as(spark, source, reader) for key, source in sources.items()
    }
    ctes = ", ".join(f"{key} AS (SELECT * FROM {{{key}}})" for key in source_dfs)
    query = f"WITH {ctes} SELECT * FROM (\n{sql_text.replace('{', '{{').replace('}', '}}')}\n)"
    referenced_functions = [
        function
        for function in _MEMBERSHIP_SCOPES
        if re.search(rf"(?i)\b{function}\b", sql_text)
    ]
    if not referenced_functions:
        return spark.sql(query, {"reader": reader}, **source_dfs)
    reader_groups = _read_source_as(
        spark, RowFilteredSource(source_dfs[MEMBERSHIPS], "member_name"), reader
    )
    # SQL functions look up tables by name, so the temp view must stay bound to this reader until the query is resolved.
    with _reader_groups_lock:
        reader_groups.createOrReplaceTempView(_READER_GROUPS_VIEW)
        try:
            for function in referenced_functions:
                predicate = _IS_IN_GROUP.format(
                    scope=_MEMBERSHIP_SCOPES[function], group="wanted"
                )
                spark.sql(
                    f"CREATE OR REPLACE TEMP FUNCTION {function}(wanted STRING) RETURNS BOOLEAN RETURN {predicate}"
                )
            return spark.sql(
                _LITERAL_OR_MEMBERSHIP_CALL.sub(_rewrite_as_subquery, query),
                {"reader": reader},
                **source_dfs,
            )
        finally:
            spark.catalog.dropTempView(_READER_GROUPS_VIEW)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, ParquetSource):
        return source.read(spark)
    return source.read() if isinstance(source, StoredTable) else source


def _rewrite_as_subquery(match: re.Match) -> str:
    """Rewrite a membership call with a literal group name as a subquery, avoiding a nested loop join over every row."""
    function, group = match.groups()
    return (
        f"({_IS_IN_GROUP.format(scope=_MEMBERSHIP_SCOPES[function.lower()], group=group)})"
        if function
        else match[0]
    )


def _read_source_as(
    spark: SparkSession, source: Source | RowFilteredSource, reader: str
) -> DataFrame:
    """Read a source as `reader`. Filtered results are sized on each read so Spark broadcasts them only when small."""
    if isinstance(source, RowFilteredSource):
        return make_broadcastable(
            read_source(spark, source.source).filter(F.col(source.column) == reader)
        )
    return read_source(spark, source)


def _serialize_source(
    warehouse: Warehouse, name: str, source: Source | RowFilteredSource
) -> dict[str, str]:
    if isinstance(source, RowFilteredSource):
        return {
            **_serialize_source(warehouse, name, source.source),
            "reader_column": source.column,
        }
    if isinstance(source, ParquetSource):
        return source._asdict()
    table = (
        warehouse.table(name).create_as(source)
        if isinstance(source, DataFrame)
        else source
    )
    return {"path": table.location}


def _deserialize_source(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    reader_column: str | None = None,
) -> Source | RowFilteredSource:
    source = StoredTable(spark, path) if schema is None else ParquetSource(path, schema)
    return source if reader_column is None else RowFilteredSource(source, reader_column)


def _view_definition_path(name: str) -> str:
    return f"views/{quote(name, safe='')}.json"
