from __future__ import annotations

import pytest

from tablewarden.access.catalogs import registry_table
from tablewarden.access.grants import grants_table
from tablewarden.locations import path_access, provisioning, storage
from tablewarden.names import PATH_REQUEST
from tests.helpers import assert_same_rows, at, make_event, make_df, make_grant, stopped

# Synthetic test data: name, type, credential and URL.
SECURABLES = [
    ("outer", "EXTERNAL LOCATION", "key", "s://a/data"),
    ("inner b", "EXTERNAL LOCATION", "key", "s://a/data/in/"),
    ("inner a", "EXTERNAL LOCATION", None, "s://a/data/in"),
    ("nowhere", "EXTERNAL LOCATION", "key", ""),
    ("table", "TABLE", None, "s://a/data/in/t"),
]
FILE_SIZES = {
    "s://a/data/in/t/1": 1,
    "s://a/data/in/2": None,
    "s://a/data/3": 4,
    "s://a/database": 8,
    "s://b/5": 16,
}


@pytest.fixture
def securables(spark):
    columns = ["securable", "securable_type", "parent_name", "storage_url"]
    return make_df(
        spark,
        "securables",
        [dict(zip(columns, values, strict=True)) for values in SECURABLES],
    )


@pytest.fixture
def listing(spark):
    entries = FILE_SIZES | {"s://c/folder/": 0, "/Users/note": 32}
    return make_df(
        spark,
        "storage_listing",
        [{"entry_path": path, "size_bytes": size} for path, size in entries.items()],
    )


def test_usage_counts_each_file_once_under_most_specific_location(listing, securables):
    assert_same_rows(
        storage.usage_per_location(listing, securables),
        [("inner a", 2, 1, 1, 0), ("outer", 1, 4, 1, 4), (None, 3, 56, 3, 56)],
    )


def test_path_access_requires_active_grant_on_most_specific_location(spark, securables):
    requests = [
        ("s://a/data/x", "READ", 5),
        ("s://a/data/x", "READ", 4),
        ("s://a/data/in/x", "READ", 5),
    ]
    requests += [("s://a/data/x", "READ_WRITE", 5), (None, "READ", 5)]
    events = [
        make_event(
            event_id,
            event_ms,
            action_name=PATH_REQUEST,
            request_params={"url": url, "operation": operation},
        )
        for event_id, (url, operation, event_ms) in enumerate(requests)
    ]
    result_df = path_access.check_path_requests(
        make_df(spark, "audit_events", events * 2),
        securables,
        make_df(
            spark,
            "grant_log",
            [make_grant(1, "outer", "team", "read files", issued_at=at(5))],
        ),
        make_df(spark, "group_members", [("a@x", "team", "account")]),
    )
    assert_same_rows(
        result_df.select("event_id", "location_name", "is_granted"),
        [
            (0, "outer", True),
            (1, "outer", False),
            (2, "inner a", False),
            (3, "outer", False),
            (4, None, False),
        ],
    )


def test_provisioning_creates_one_location_per_uncovered_bucket_after_interruption(
    warehouse, listing, securables
):
    registry = registry_table(warehouse).create_as(securables)
    with stopped(registry.name):
        provisioning.provision_locations(warehouse, listing, "team")
    provisioned_df = provisioning.provision_locations(warehouse, listing, "team")
    assert_same_rows(
        provisioned_df.drop("location_name"),
        [("s://a/", "key", 1, 8), ("s://b/", None, 1, 16)],
    )
    assert provisioning.provision_locations(warehouse, listing, "team").isEmpty()

    location_names = [row.location_name for row in provisioned_df.collect()]
    assert_same_rows(
        registry.read().filter("first_owner = 'team'").select("securable"),
        zip(location_names),
    )
    assert_same_rows(
        grants_table(warehouse).read(),
        [
            ("EXTERNAL LOCATION", name, "team", f"{action} FILES")
            for name in location_names
            for action in ("READ", "WRITE")
        ],
    )
