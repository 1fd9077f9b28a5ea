"""Tests for JSON Lines ingestion. All malformed and type-mismatched lines are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewarden import Warehouse
from tablewarden.ingest import fields
from tablewarden.ingest.declared import load_new_files
from tablewarden.ingest.evolving import RESCUED_LINE, EvolvingTable
from tablewarden.ingest.lines import NOT_AN_OBJECT, TYPE_MISMATCH, rejected_lines
from tablewarden.operators.compaction import compact
from tablewarden.session import session_settings
from tablewarden.sources.json_folder import (
    list_files,
    read_numbered_lines,
    stream_lines,
)
from tablewarden.sources.stored_table import Batch
from tests.helpers import assert_same_rows, backdate, make_df, stopped

DECLARED_SCHEMA = "id bigint, score double, name string"
SCHEMA_HINTS = "part bigint, params map<string, string>"


def lines(spark, **files: list[str]):
    rows = [(name, line) for name, content in files.items() for line in content]
    return make_df(spark, "file_path string, line_text string", rows)


def make_evolving_table(warehouse) -> EvolvingTable:
    return EvolvingTable(
        Warehouse(warehouse.spark, warehouse.root),
        "t",
        SCHEMA_HINTS,
        partition_by="part",
    )


def get_non_null_counts(table: EvolvingTable) -> dict[str, int]:
    return dict(table.field_profile().select("field_path", "filled_rows").collect())


def test_every_line_is_loaded_rejected_or_skipped(spark, warehouse):
    valid = {
        '{"id": 1, "score": 2, "name": "caf\\u00e9", "unknown": [1]}': (1, 2.0, "café"),
        '{"name": 1.0, "id": null}': (None, None, "1.0"),
        '{"name": {"a": [true]}, "ID": "other field", "id": -9223372036854775808}': (
            -(2**63),
            None,
            '{"a":[true]}',
        ),
        '{"_unfit": "an ordinary unknown field", "id": 3}': (3, None, None),
        "{}": (None, None, None),
    }
    mistyped = [
        '{"id": "1"}',
        '{"id": 1.0}',
        '{"id": 9223372036854775808}',
        '{"id": ""}',
    ]
    mistyped += ['{"score": "NaN"}', '{"score": true}']
    malformed = [
        '{"id": 1',
        '{"id": 1} x',
        '[{"id": 1}]',
        "\t",
        "null",
        '{"id": 1},{"id": 2}',
        '{}],"x":[{}',
    ]
    table = warehouse.table("t").create(DECLARED_SCHEMA)
    load_new_files(
        warehouse,
        lines(spark, a=[*valid, *valid, "", "  "], b=mistyped + malformed),
        table,
        DECLARED_SCHEMA,
    )

    assert_same_rows(table.read(), 2 * list(valid.values()))
    assert_same_rows(
        rejected_lines(warehouse, table).read(),
        [("b", line, TYPE_MISMATCH) for line in mistyped]
        + [("b", line, NOT_AN_OBJECT) for line in malformed],
    )


@pytest.mark.parametrize("stop_at", ["t_files", "t_rejected", "t"])
def test_interrupted_load_recovers_after_new_files_arrive(spark, warehouse, stop_at):
    table = warehouse.table("t").create(DECLARED_SCHEMA)
    initial_lines = ['{"id": 1}', "junk"]
    with stopped(stop_at):
        load_new_files(warehouse, lines(spark, a=initial_lines), table, DECLARED_SCHEMA)
    for _ in range(2):
        load_new_files(
            warehouse,
            lines(spark, a=initial_lines, b=['{"id": 2}']),
            table,
            DECLARED_SCHEMA,
        )
    assert_same_rows(table.read().select("id"), [(1,), (2,)])
    assert rejected_lines(warehouse, table).read().count() == 1


def test_loads_and_lists_files_in_folder(spark, warehouse, tmp_path):
    table = warehouse.table("t").create(DECLARED_SCHEMA)
    (tmp_path / "a.json").write_text('{"id": 1}\n\n{"id": 1}\n')
    load_new_files(
        warehouse, stream_lines(spark, str(tmp_path)), table, DECLARED_SCHEMA
    )
    (tmp_path / "later day").mkdir()
    (tmp_path / "later day" / "b.json").write_text('{"id": 2}')
    backdate(tmp_path / "later day" / "b.json")
    load_new_files(
        warehouse, stream_lines(spark, str(tmp_path)), table, DECLARED_SCHEMA
    )
    assert_same_rows(table.read().select("id"), [(1,), (1,), (2,)])
    files_df = list_files(spark, str(tmp_path)).select("entry_name", "size_bytes")
    assert_same_rows(files_df, [("a.json", 21), ("b.json", 9)])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    content = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 501)
    ]
    (tmp_path / "large.json").write_text("\n".join(content))
    (tmp_path / "small.json").write_text("only")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path)).select(
            "line_no", "line_text"
        )
    assert_same_rows(numbered_df, [*enumerate(content, start=1), (1, "only")])


def test_reconcile_reports_missing_and_duplicate_lines(spark, warehouse):
    table = make_evolving_table(warehouse)
    complete_lines = ["{}", " ", "cut {"]
    table.store_batch(
        lines(spark, whole=complete_lines, doubled=["{}", "{}"]), Batch("s", 0)
    )
    assert_same_rows(
        table.reconcile(
            lines(spark, whole=complete_lines, doubled=["{}"], lost=["{}"])
        ),
        [
            ("whole", 3, 1, 1, 1, 0),
            ("doubled", 1, 0, 2, 0, -1),
            ("lost", 1, 0, 0, 0, 1),
        ],
    )


def test_schema_evolves_across_runs_and_interruptions(spark, warehouse, tmp_path):
    def run_ingest():
        make_evolving_table(warehouse).ingest(stream_lines(spark, str(tmp_path)))

    initial_content = '{"part": 1, "params": {"n": 5, "b": true, "x": null}, "reply": {"code": 200}}\ncut'
    (tmp_path / "a.json").write_text(initial_content)
    run_ingest()
    (tmp_path / "b.json").write_text(
        '{"part": 5000000000, "reply": {"code": 403, "error": "no"}, "tags": ["t"]}\ncut'
    )
    with stopped("t"):
        run_ingest()
    with stopped("t", after_switch=True):
        run_ingest()
    run_ingest()

    table = make_evolving_table(warehouse)
    result_df = (
        table.table.read()
        .orderBy("part")
        .select("part", "params", "reply.*", "tags", RESCUED_LINE)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (1, {"n": "5", "b": "true", "x": None}, 200, None, None, None),
        (5_000_000_000, None, 403, "no", ["t"], None),
    ]
    assert table.rejected.read().count() == 2


TYPE_CONFLICT_LINES = [
    '{"id": 1, "n": "200", "s": 7, "o": "text"}',
    '{"id": 2, "n": 200, "s": "x", "o": {"k": 1}, "part": "wrong"}',
    '{"id": 3, "n": 2.5, "s": {"a": 1}, "o": {"k": [1], "m": "v"}, "params": [1], "part": 4}',
    '{"id": 4, "N": 9, "s": true, "o": {}, "params": {}, "_rescued_line": "own", "": 1, "a.`b": 2}',
]


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3]], [[0], [1], [2, 3]], [[3], [2], [1, 0]]], ids=str
)
def test_read_results_are_independent_of_batching(spark, warehouse, batches):
    table = make_evolving_table(warehouse)
    for batch_id, batch in enumerate(batches):
        table.store_batch(
            lines(spark, f=[TYPE_CONFLICT_LINES[index] for index in batch]),
            Batch("s", batch_id),
        )
    assert_same_rows(
        table.read_as(
            "id bigint, n bigint, s string, o struct<k: bigint, m: string>, part bigint, absent string"
        ),
        [
            (1, None, "7", None, None, None),
            (2, 200, "x", (1, None), None, None),
            (3, None, '{"a":1}', (None, "v"), 4, None),
            (4, None, "true", (None, None), None, None),
        ],
    )
    seen_once = dict.fromkeys(["N", "s.a", "o", "o.m", "_rescued_line", "", "a.`b"], 1)
    assert get_non_null_counts(table) == {
        "id": 4,
        "n": 3,
        "s": 3,
        "o.k": 2,
        "part": 2,
        "params": 2,
        **seen_once,
    }


def test_load_and_compaction_preserve_special_field_names(spark, warehouse):
    names = [
        "_write",
        "_metadata",
        "_corrupt_record",
        "_source_file",
        "value",
        "record",
        "row",
        "files",
        "a b.c",
    ]
    table = make_evolving_table(warehouse)
    for batch_id in range(2):
        table.store_batch(
            lines(spark, f=[json.dumps(dict.fromkeys(names, batch_id))]),
            Batch("s", batch_id),
        )
    compact(table.table)
    assert len(table.table.read().inputFiles()) == 1
    assert get_non_null_counts(table) == dict.fromkeys(names, 2)
    assert_same_rows(
        table.read_as("_write bigint, _metadata bigint, `a b.c` bigint"),
        [(0, 0, 0), (1, 1, 1)],
    )


def test_schema_inference_uses_majority_type(spark, warehouse):
    table = make_evolving_table(warehouse)
    content = [
        '{"code": 200, "ratio": 1, "flag": true, "list": [], "mixed": [1, {"a": 2}], "nothing": null}',
        '{"code": 403, "ratio": 2, "list": []}',
        '{"code": "pending", "ratio": 0.5, "list": [1]}',
    ]
    table.store_batch(lines(spark, f=content), Batch("s", 0))
    dtypes = {
        name: dtype
        for name, dtype in table.table.read().dtypes
        if not name.startswith(("_", "par"))
    }
    assert dtypes == {
        "code": "bigint",
        "ratio": "double",
        "flag": "boolean",
        "list": "array<bigint>",
        "mixed": "array<variant>",
    }


def test_wide_and_deep_objects_are_rescued_without_displacing_columns(spark, warehouse):
    wide = {f"f{index}": index for index in range(5000)}
    deep = "leaf"
    for _ in range(12):
        deep = {"d": deep}
    table = make_evolving_table(warehouse)
    for batch_id, records in enumerate(
        [[wide, {"id": 1, "bag": wide}], [{"id": 2, "auditLevel": "high"}, deep]]
    ):
        table.store_batch(
            lines(spark, f=list(map(json.dumps, records))), Batch("s", batch_id)
        )
    stored_df = table.table.read()
    assert {name for name in stored_df.columns if name[0] != "_"} == {
        "part",
        "params",
        "id",
        "auditLevel",
    }
    assert_same_rows(
        stored_df.filter(F.col(RESCUED_LINE).isNull()).select("id", "auditLevel"),
        [(2, "high")],
    )
    seen_once = [
        *wide,
        *(f"bag.{name}" for name in wide),
        "auditLevel",
        ".".join("d" * 12),
    ]
    assert get_non_null_counts(table) == {"id": 2, **dict.fromkeys(seen_once, 1)}


def test_frequent_fields_are_added_beyond_column_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(fields, "MANY_COLUMNS", 6)
    sparse_lines = [json.dumps({f"f{index}": index}) for index in range(200)]
    table = make_evolving_table(warehouse)
    table.store_batch(lines(spark, f=sparse_lines), Batch("s", 0))
    table.store_batch(
        lines(spark, f=sparse_lines + ['{"common": 1}'] * 10), Batch("s", 1)
    )
    assert len(table.table.read().columns) == 6 + 1 + 3
    assert table.table.read().filter(F.col(RESCUED_LINE).isNull()).count() == 2 * 4 + 10
    assert get_non_null_counts(table) == {
        "common": 10,
        **{f"f{index}": 2 for index in range(200)},
    }


NUMBERS = [
    "1.50",
    "1e3",
    "-0",
    "-0.0",
    "0.0001",
    "12345678.5",
    "2.5",
    "7",
    "0.12345678901234567891",
]
NUMBERS += ["18446744073709551615", "18446744073709551614", "9" * 50, "1E400"]


@pytest.mark.parametrize("text_comes_first", [False, True])
def test_numeric_literals_round_trip_unchanged(spark, warehouse, text_comes_first):
    numeric_cases = {number: number for number in NUMBERS}
    batches = [
        numeric_cases,
        {r'"a \" 1.50"': 'a " 1.50', '[1.50,"1.50"]': '[1.50,"1.50"]'},
    ]
    table = make_evolving_table(warehouse)
    for batch_id, batch in enumerate(batches[::-1] if text_comes_first else batches):
        content = [
            f'{{"level": {value}, "params": {{"k": {value}}}}}' for value in batch
        ]
        table.store_batch(lines(spark, f=content), Batch("s", batch_id))
    expected = [text for batch in batches for text in batch.values()]
    assert_same_rows(table.table.read().select("params.k"), zip(expected))
    result_df = table.read_as("level string, params map<string, string>").select(
        "level", "params.k"
    )
    assert_same_rows(result_df, zip(expected, expected, strict=True))


def test_declared_string_column_preserves_numeric_literals(spark, warehouse):
    table = warehouse.table("t").create(DECLARED_SCHEMA)
    content = [
        f'{{"long": "{"x 1.0 " * 50_000}", "score": 1.50, "name": {number}}}'
        for number in NUMBERS
    ]
    load_new_files(warehouse, lines(spark, a=content), table, DECLARED_SCHEMA)
    assert_same_rows(table.read(), [(None, 1.5, number) for number in NUMBERS])


def test_incremental_read_skips_files_from_earlier_batches(spark, warehouse):
    table = make_evolving_table(warehouse)
    table.store_batch(lines(spark, f=['{"id": 1}']), Batch("s", 0))
    version = table.table.version()
    earlier_files = table.table.read().inputFiles()
    table.store_batch(lines(spark, f=['{"id": 2}']), Batch("s", 1))
    incremental_df = table.read_as("id bigint", after_batch=version)
    assert_same_rows(incremental_df, [(2,)])
    assert set(incremental_df.inputFiles()).isdisjoint(earlier_files)


def test_stream_propagates_unexpected_errors(spark, warehouse, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    error_df = stream_lines(spark, str(tmp_path)).withColumn(
        "file_path", F.raise_error("disk on fire").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="disk on fire"):
        make_evolving_table(warehouse).ingest(error_df)
