"""Intercept writes made through Spark's native API.

Spark's listeners require a callback port to receive write events, so the write methods are monkey-patched instead
while any watcher is registered. Only watchers in the calling context are notified, and only after a call succeeds.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, DataFrameWriterV2, SparkSession


class InterceptedWrite(NamedTuple):
    """A `query` written to a catalog `table` or a `path`. If neither is set, `query` is a SQL statement's result."""

    query: DataFrame
    table: str | None = None
    path: str | None = None


class _InterceptedCall(NamedTuple):
    owner: Any
    arguments: tuple
    options: dict[str, Any]
    result: Any

    def argument(self, position: int, name: str) -> Any:
        return (
            self.arguments[position]
            if position < len(self.arguments)
            else self.options.get(name)
        )


_write_listeners: ContextVar[tuple[Callable[[InterceptedWrite], None], ...]] = (
    ContextVar("write_watchers", default=())
)
# A `writeTo` writer receives its target table in the constructor and doesn't expose it afterwards.
_writer_targets: WeakKeyDictionary[DataFrameWriterV2, str] = WeakKeyDictionary()


def _capture_sql_statement(call: _InterceptedCall) -> InterceptedWrite:
    return InterceptedWrite(call.result)


def _capture_table_write(call: _InterceptedCall) -> InterceptedWrite:
    return InterceptedWrite(call.owner._df, table=call.argument(0, "name"))


def _capture_positional_insert(call: _InterceptedCall) -> InterceptedWrite:
    query = call.owner._df
    table = call.argument(0, "tableName")
    return InterceptedWrite(
        query.toDF(*query.sparkSession.table(table).columns), table=table
    )


def _capture_path_write(call: _InterceptedCall) -> InterceptedWrite | None:
    path = call.argument(0, "path")
    return InterceptedWrite(call.owner._df, path=path) if path else None


def _record_v2_target(call: _InterceptedCall) -> None:
    _writer_targets[call.owner] = call.argument(1, "table")


def _capture_v2_write(call: _InterceptedCall) -> InterceptedWrite | None:
    table = _writer_targets.get(call.owner)
    return InterceptedWrite(call.owner._df, table=table) if table else None


# Maps each intercepted method to the handler that extracts the write details from a call.
_INTERCEPTED_METHODS: dict[
    tuple[type, str], Callable[[_InterceptedCall], InterceptedWrite | None]
] = {
    (SparkSession, "sql"): _capture_sql_statement,
    (DataFrameWriter, "saveAsTable"): _capture_table_write,
    (DataFrameWriter, "insertInto"): _capture_positional_insert,
    **{
        (DataFrameWriter, name): _capture_path_write
        for name in ("save", "parquet", "orc", "json", "csv", "text", "xml")
    },
    (DataFrameWriterV2, "__init__"): _record_v2_target,
    **{
        (DataFrameWriterV2, name): _capture_v2_write
        for name in (
            "create",
            "replace",
            "createOrReplace",
            "append",
            "overwrite",
            "overwritePartitions",
        )
    },
}


class _MethodPatcher:
    """Reference-counted context manager that patches methods on first entry and restores them on last exit, across threads."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._blocks = 0
        self._originals = {}

    def __enter__(self) -> None:
        with self._lock:
            self._blocks += 1
            if self._blocks == 1:
                self._originals = {
                    method: getattr(*method) for method in _INTERCEPTED_METHODS
                }
                for method, original in self._originals.items():
                    setattr(
                        *method,
                        _wrap_write_method(original, _INTERCEPTED_METHODS[method]),
                    )

    def __exit__(self, *_: object) -> None:
        with self._lock:
            self._blocks -= 1
            if not self._blocks:
                for method, original in self._originals.items():
                    setattr(*method, original)


_patcher = _MethodPatcher()


@contextmanager
def watching_plain_writes(
    watcher: Callable[[InterceptedWrite], None],
) -> Iterator[None]:
    """Call `watcher` after each `write` or `writeTo` operation and each SQL statement within the context."""
    token = _write_listeners.set((*_write_listeners.get(), watcher))
    try:
        with _patcher:
            yield
    finally:
        _write_listeners.reset(token)


def _wrap_write_method(
    method: Callable,
    capture_write: Callable[[_InterceptedCall], InterceptedWrite | None],
) -> Callable:
    @wraps(method)
    def wrapper(instance: Any, *args: Any, **kwargs: Any) -> Any:
        result = method(instance, *args, **kwargs)
        if write := capture_write(_InterceptedCall(instance, args, kwargs, result)):
            for watcher in _write_listeners.get():
                watcher(write)
        return result

    return wrapper
