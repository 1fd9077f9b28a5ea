"""Synthetic dirty test data: copies of the input tables with injected nulls, duplicates and hot keys."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewarden.schemas import INPUT_TABLES

NON_NULLABLE_COLUMNS = {
    "audit_events": {"event_id", "event_ms", "received_at"},
    "grant_log": {"statement_id", "issued_at", "verb", "securable_type", "securable"},
    "landing_lines": {"file_path", "line_no", "feed", "delivered_at", "line_text"},
    "lineage_log": {"run_id", "run_at"},
    "permission_feed": {"change_id", "changed_at"},
    "securables": {"securable", "securable_type", "created_at"},
    "storage_listing": {"entry_path", "entry_name"},
}
TABLES_WITHOUT_DUPLICATES = {
    "grant_log",
    "landing_lines",
    "permission_feed",
    "securables",
    "storage_listing",
}

# Each value is assigned to about a third of the rows to simulate data skew.
SKEWED_VALUES = {
    "analyst_permissions": {"analyst_email": "lead.analyst@corp.example"},
    "audit_events": {
        "user_identity": {"email": "lead.analyst@corp.example"},
        "session_id": "busy",
    },
    "customers": {"id": 7},
    "grant_log": {"principal": "account users", "securable": "core.acl.customers"},
    "group_members": {"member_name": "lead.analyst@corp.example"},
    "lineage_log": {
        "source_table": "core.acl.customers",
        "target_table": "core.acl.customers",
    },
    "menu": {"recipe_id": 7},
    "permission_feed": {"analyst_email": "lead.analyst@corp.example"},
    "recipe_prices": {"recipe_id": 7},
}


def write_dirty_copy(source: Path, target: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for table in INPUT_TABLES:
        original = pq.read_table(source / f"{table}.parquet")
        rows = original.to_pylist()
        if table == "audit_events":
            rows = list({row["event_id"]: row for row in rows}.values())
        for row in rows:
            for column, value in SKEWED_VALUES.get(table, {}).items():
                if rng.random() < 1 / 3:
                    row[column] = value
            for column in row:
                if (
                    column not in NON_NULLABLE_COLUMNS.get(table, ())
                    and rng.random() < 0.06
                ):
                    row[column] = (
                        ""
                        if isinstance(row[column], str) and rng.random() < 0.3
                        else None
                    )
        if table not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * (
                len(rows) // 3
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{table}.parquet"
        )


def write_empty_copy(source: Path, target: Path) -> None:
    for table in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(source / f"{table}.parquet").empty_table(),
            target / f"{table}.parquet",
        )
