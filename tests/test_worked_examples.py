"""Test jobs against a small fictional company dataset. All expected rows were calculated by hand."""

from __future__ import annotations

import pytest

from tablewarden.access.catalogs import registry_table
from tablewarden.access.grants import grants_table
from tablewarden.access.owners import owners_table
from tablewarden.job_index import discover_jobs
from tablewarden.locations import lifecycle
from tablewarden.names import CUSTOMER_TABLE
from tablewarden.sources.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    at,
    add_input_file,
    make_event,
    make_df,
    make_grant,
    stopped,
)

LOCATION = "EXTERNAL LOCATION"
COPY, REPORT = "core.acl.copy", "core.acl.report"

# ann is in team and bob is in division; the two groups form a membership cycle. cat is only in a workspace group.
TABLES = {
    "group_members": [
        ("ann@x", "team", "account"),
        ("ann@x", "team", "account"),
        ("team", "division", "account"),
        ("division", "team", "account"),
        ("bob@x", "division", "account"),
        ("cat@x", "team", "workspace"),
        ("ann@x", "ANALYST_FR", "account"),
        ("bob@x", "ANALYST_FR", "account"),
        ("bob@x", "ANALYST_USA", "account"),
        ("bob@x", "ANALYST_ATLANTIS", "account"),
    ],
    "securables": [
        ("core", "CATALOG", None, "ann@x", at(0), None, None),
        ("empty", "CATALOG", None, None, at(0), None, None),
        ("core.acl", "DATABASE", "core", None, at(0), None, None),
        (
            CUSTOMER_TABLE,
            "TABLE",
            "core.acl",
            None,
            at(0),
            "s://lake/acl/customers",
            ["customer_email", None],
        ),
        (COPY, "TABLE", "core.acl", None, at(0), "s://lake/acl2/copy/", []),
        (REPORT, "VIEW", "core.acl", None, at(0), None, None),
        ("key", "STORAGE CREDENTIAL", None, "cat@x", at(0), None, None),
        ("spare key", "STORAGE CREDENTIAL", None, None, at(0), None, None),
        ("lake", LOCATION, "key", "ann@x", at(0), "s://lake", None),
        ("inner", LOCATION, "key", None, at(0), "s://lake/acl/", None),
        ("twin", LOCATION, "spare key", None, at(0), "s://lake/acl", None),
    ],
    "grant_log": [
        make_grant(1, CUSTOMER_TABLE, "team", " select ,SELECT", issued_at=at(100)),
        make_grant(2, COPY, "cat@x", "ALL PRIVILEGES", issued_at=at(100)),
        make_grant(3, "core.acl", "team", "USAGE", securable_type="DATABASE"),
        make_grant(4, "core", "cat@x", "USAGE", securable_type="CATALOG"),
        make_grant(5, "lake", "division", "READ FILES", securable_type=LOCATION),
        make_grant(6, "inner", "ann@x", "ALL PRIVILEGES", securable_type=LOCATION),
        make_grant(7, "twin", "cat@x", "READ FILES", securable_type=LOCATION),
        make_grant(
            8,
            "core",
            "bob@x",
            None,
            securable_type="CATALOG",
            verb="OWNER",
            issued_at=at(9),
        ),
        make_grant(
            9,
            "core",
            "cat@x",
            None,
            securable_type="CATALOG",
            verb="OWNER",
            issued_at=at(8),
        ),
    ],
    "lineage_log": [
        (1, at(10), "job", CUSTOMER_TABLE, "customer_email", COPY, "mail", None),
        (1, at(10), "job", CUSTOMER_TABLE, "customer_email", COPY, "mail_hash", "HASH"),
        (2, at(10), "job", COPY, "mail", REPORT, "contact", "EXPR"),
        (2, at(10), "job", COPY, "mail_hash", REPORT, "id", "COPY"),
        (3, at(30), "job", None, None, CUSTOMER_TABLE, None, "LOAD"),
    ],
    "audit_events": [
        *2 * [make_event(1, 100, "ann@x", table=CUSTOMER_TABLE)],
        make_event(2, 99, "cat@x", table=COPY),
        make_event(
            3,
            200,
            "cat@x",
            table=COPY,
            response={"status_code": 403, "error_message": "no"},
        ),
        make_event(
            4,
            200,
            None,
            action_name=None,
            response={"status_code": 403, "error_message": ""},
        ),
        make_event(
            5, 200, "bob@x", service_name="jobs", action_name="run", response=None
        ),
    ],
    "analyst_permissions": [
        ("ann@x", "FR", 1),
        ("bob@x", "FR", 1),
        ("bob@x", "FR", None),
        ("cat@x", "USA", 1),
    ],
    "customers": [{"country": country} for country in ("FR", "FR", "USA", None)],
    "storage_listing": [
        {"entry_path": f"s://lake/{name}"}
        for name in ("a", "acl/", "acl/b", "acl2/c", "acl2/copy/d")
    ],
}

EXPECTED = {
    "catalog_inventory": [("core", "bob@x", 1, 2, 1, 1), ("empty", None, 0, 0, 0, 0)],
    "external_locations_describe": [
        ("lake", "s://lake", "key", "ann@x", None, None, 1, 0),
        ("inner", "s://lake/acl/", "key", None, "lake", None, 1, 1),
        ("twin", "s://lake/acl", "spare key", None, "lake", "inner", 0, 0),
    ],
    "storage_credentials_describe": [
        ("key", "cat@x", 2, 2, 1),
        ("spare key", None, 1, 0, 0),
    ],
    "pii_propagation": [
        (CUSTOMER_TABLE, "customer_email", 0, 1),
        (COPY, "mail", 1, 1),
        (REPORT, "contact", 2, 1),
    ],
    "pii_untagged_tables": [(COPY, 1, 1, 1), (REPORT, 1, 2, 0)],
    "effective_privileges": [
        ("team", "TABLE", CUSTOMER_TABLE, "SELECT", True, 0),
        ("ann@x", "TABLE", CUSTOMER_TABLE, "SELECT", False, 1),
        ("division", "TABLE", CUSTOMER_TABLE, "SELECT", False, 1),
        ("cat@x", "TABLE", COPY, "ALL PRIVILEGES", True, 0),
        ("team", "DATABASE", "core.acl", "USAGE", True, 0),
        ("ann@x", "DATABASE", "core.acl", "USAGE", False, 1),
        ("division", "DATABASE", "core.acl", "USAGE", False, 1),
        ("cat@x", "CATALOG", "core", "USAGE", True, 0),
        ("division", LOCATION, "lake", "READ FILES", True, 0),
        ("team", LOCATION, "lake", "READ FILES", False, 1),
        ("bob@x", LOCATION, "lake", "READ FILES", False, 1),
        ("ann@x", LOCATION, "inner", "ALL PRIVILEGES", True, 0),
        ("cat@x", LOCATION, "twin", "READ FILES", True, 0),
    ],
    "table_readers_nested": [
        (CUSTOMER_TABLE, 2, 0, 1),
        (COPY, 1, 1, 0),
        (REPORT, 0, 0, 0),
    ],
    "grants_missing_usage": [
        ("ann@x", CUSTOMER_TABLE, True, False),
        ("cat@x", COPY, False, True),
    ],
    "unused_grants": [(COPY, "cat@x", at(100), 0)],
    "access_policy_conflicts": [
        ("ann@x", "FR", "clear", "masked", 2),
        ("bob@x", "USA", "clear", "none", 1),
        ("cat@x", "USA", "none", "masked", 1),
    ],
    "stale_tables": [(COPY, at(10), 1, CUSTOMER_TABLE, at(30))],
    "audit_failure_rollup": [
        (
            "action",
            "dataCatalog",
            "generateTemporaryTableCredential",
            3,
            1,
            1,
            1,
            1 / 3,
        ),
        ("action", "dataCatalog", None, 1, 0, 1, 0, 0.0),
        ("action", "jobs", "run", 1, 0, 0, 0, 0.0),
        ("service", "dataCatalog", None, 4, 1, 2, 1, 0.25),
        ("service", "jobs", None, 1, 0, 0, 0, 0.0),
        ("all", None, None, 5, 1, 2, 1, 0.2),
    ],
    "location_grant_bypass": [(CUSTOMER_TABLE, "inner", 0, 1), (COPY, "lake", 2, 0)],
    "masking_bypass_report": [("ann@x", CUSTOMER_TABLE, 3, 1), ("cat@x", COPY, 1, 1)],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("company")
    for table, rows in TABLES.items():
        add_input_file(input_dir, table, make_df(spark, table, rows))
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, company, name):
    assert_same_rows(discover_jobs()[name](spark, company), EXPECTED[name])


def test_location_lifecycle_updates_file_and_grantee_counts(spark, company):
    changes = {
        "create": "new",
        "url": "s://lake/acl2",
        "rename": "inner",
        "new_name": "zone",
        "drop": "new",
    }
    report_df = discover_jobs()["external_location_lifecycle"](
        spark, company, **changes
    )
    expected = {
        "create": [("lake", 1, 1), ("inner", 1, 1), ("twin", 1, 0), ("new", 1, 2)],
        "rename": [("lake", 1, 1), ("zone", 1, 0), ("twin", 1, 1), ("new", 1, 2)],
        "drop": [("lake", 1, 3), ("zone", 1, 0), ("twin", 1, 1)],
    }
    assert_same_rows(
        report_df.select("stage", "location_name", "grantees", "files"),
        [(stage, *row) for stage, rows in expected.items() for row in rows],
    )


def test_interrupted_rename_completes_on_retry_and_invalid_changes_are_noops(
    spark, warehouse, company
):
    lifecycle.bootstrap_registry(
        warehouse, *map(Inputs(spark, company).read, ["securables", "grant_log"])
    )
    with stopped("securables"):
        lifecycle.rename_location(warehouse, "lake", "sea")
    lifecycle.rename_location(warehouse, "lake", "sea")
    tables = registry_table(warehouse), owners_table(warehouse), grants_table(warehouse)
    registry_row, owner_row, grant_row = (
        table.read().filter("securable = 'sea'").first() for table in tables
    )
    assert (registry_row.storage_url, owner_row.owner_name, grant_row.privilege) == (
        "s://lake",
        "ann@x",
        "READ FILES",
    )

    versions_before = [table.version() for table in tables]
    lifecycle.rename_location(warehouse, "lake", "sea")
    lifecycle.rename_location(warehouse, "sea", "core")
    lifecycle.create_location(warehouse, "core", "s://other/", "key")
    lifecycle.drop_location(warehouse, COPY)
    assert [table.version() for table in tables] == versions_before
