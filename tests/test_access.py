"""Tests for views, permissions and grants. All personal data in this module is synthetic."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tablewarden import Warehouse
from tablewarden.access import (
    catalogs,
    compliance,
    grants,
    groups,
    jobs,
    nesting,
    owners,
    permissions,
    views,
)
from tablewarden.access.governed import read_view, run_sql_as
from tablewarden.access.rollout import CUSTOMER_TABLE_GRANTS
from tablewarden.job_index import expected_sql
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    make_df,
    make_grant,
    get_query_plan,
    run_sql,
    stopped,
)

PERMISSIONS = [
    ("clear", "FR", 0),
    ("masked", "USA", 1),
    ("unset", "FR", None),
    ("twice", "FR", 1),
    ("twice", "FR", 0),
    ("twice", "FR", 0),
    ("o'null", None, 0),
]
MASKED_VIEW_GRANT = ("VIEW", "core.acl.customers_masked", "account users", "SELECT")


def sha1_hex(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def names(df):
    return df.select("id", "customer_firstname")


@pytest.fixture
def customers(spark):
    rows = [
        (1, "FR", "Ada"),
        (2, "FR", None),
        (3, "USA", ""),
        (4, "fr", "Di"),
        (5, None, "Ed"),
    ]
    columns = ["id", "country", "customer_firstname"]
    return make_df(
        spark, "customers", [dict(zip(columns, row, strict=True)) for row in rows]
    )


def test_masked_view_applies_per_user_permissions(spark, warehouse, customers):
    permissions_df = make_df(spark, "analyst_permissions", PERMISSIONS)
    view = views.define_masked_view(warehouse, customers, permissions_df)
    unmasked = [(1, "Ada"), (2, None)]
    masked = [(1, sha1_hex("Ada")), (2, None)]
    expected_by_user = {
        "clear": (unmasked, unmasked),
        "masked": ([(3, sha1_hex(""))], [(3, sha1_hex(""))]),
        "unset": (unmasked, masked),
        "twice": (2 * unmasked + masked, masked),
        "o'null": ([], []),
        "stranger": ([], []),
    }
    for user, (expected_lenient, expected_strict) in expected_by_user.items():
        result = read_view(warehouse, view, user)
        assert "address" not in result.columns
        assert_same_rows(names(result), expected_lenient)
        assert_same_rows(
            result, views.masked_customers(customers, permissions_df, user)
        )
        assert_same_rows(
            names(views.strictly_masked_customers(customers, permissions_df, user)),
            expected_strict,
        )

    views.define_masked_view(warehouse, customers, permissions_df)
    assert_same_rows(grants.grants_table(warehouse).read(), [MASKED_VIEW_GRANT])


def test_view_defaults_to_session_user_and_reflects_permission_updates(
    spark, warehouse, customers
):
    current_user = spark.range(1).select(F.current_user()).first()[0]
    table = permissions.set_up_permissions(
        warehouse, make_df(spark, "analyst_permissions", PERMISSIONS), current_user
    )
    view = views.define_masked_view(warehouse, customers, table)
    read_view(warehouse, view, "masked")

    with stopped(table.name):
        permissions.update_permission(table, current_user, "USA", 1)
    assert_same_rows(names(read_view(warehouse, view)), [(1, "Ada"), (2, None)])
    permissions.update_permission(
        permissions.permissions_table(Warehouse(spark, warehouse.root)),
        current_user,
        "USA",
        1,
    )
    assert_same_rows(names(read_view(warehouse, view)), [(3, sha1_hex(""))])


def test_new_session_reads_original_view_definition_by_securable_name(
    spark, warehouse, customers
):
    for flag in (1, 0):
        views.define_masked_view(
            warehouse,
            customers,
            make_df(spark, "analyst_permissions", [("me", "FR", flag)]),
        )
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    view_name = grants.grants_table(reopened_warehouse).read().first().securable
    assert_same_rows(
        names(read_view(reopened_warehouse, view_name, "me")),
        [(1, sha1_hex("Ada")), (2, None)],
    )
    with pytest.raises(LookupError, match="no view named"):
        read_view(reopened_warehouse, "../other", "me")


def test_concurrent_reads_are_isolated_per_user(spark, warehouse, customers):
    permissions_df = make_df(
        spark, "analyst_permissions", [("clear", "FR", 0), ("masked", "FR", 1)]
    )
    members = make_df(
        spark,
        "group_members",
        [("clear", "ANALYST_FR", "account"), ("masked", "ANALYST_FR", "workspace")],
    )
    view_names = [
        views.define_masked_view(warehouse, customers, permissions_df),
        views.define_policy_view(
            warehouse, "policy", views.MEMBERSHIP_POLICY, customers, members
        ),
    ]
    read_args = [
        (view, user) for view in view_names for user in 6 * ["clear", "masked"]
    ]
    with ThreadPoolExecutor(8) as pool:
        results = list(
            pool.map(
                lambda args: names(read_view(warehouse, *args))
                .filter("id = 1")
                .collect(),
                read_args,
            )
        )
    assert results == [
        [(1, "Ada" if user == "clear" else sha1_hex("Ada"))] for _, user in read_args
    ]


def test_views_are_isolated_between_warehouses_with_same_directory_name(
    spark, warehouse, customers
):
    unmasked_warehouse, masked_warehouse = (
        Warehouse(spark, f"{warehouse.root}/{flag}/same") for flag in (0, 1)
    )
    for flag, target_warehouse in enumerate((unmasked_warehouse, masked_warehouse)):
        views.define_masked_view(
            target_warehouse,
            customers,
            make_df(spark, "analyst_permissions", [("me", "FR", flag)]),
        )
    assert_same_rows(
        names(read_view(unmasked_warehouse, views.MASKED_VIEW, "me")),
        [(1, "Ada"), (2, None)],
    )
    assert_same_rows(
        names(read_view(masked_warehouse, views.MASKED_VIEW, "me")),
        [(1, sha1_hex("Ada")), (2, None)],
    )


def test_permissions_broadcast_is_reevaluated_on_each_read(
    spark, warehouse, customers, request
):
    view = views.define_masked_view(
        warehouse, customers, make_df(spark, "analyst_permissions", PERMISSIONS)
    )
    assert "Broadcast" in get_query_plan(read_view(warehouse, view, "clear"))
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in get_query_plan(read_view(warehouse, view, "clear"))


def test_group_view_requires_direct_account_membership(spark, warehouse, customers):
    memberships = [
        ("in", "ANALYST_FR", "account"),
        ("in", "ANALYST_FR", "account"),
        ("local", "ANALYST_FR", "workspace"),
        ("nested", "in", "account"),
        ("cased", "analyst_FR", "account"),
    ]
    view = views.define_group_view(
        warehouse, customers, make_df(spark, "group_members", memberships)
    )
    assert_same_rows(
        read_view(warehouse, view, "in"), customers.filter("country = 'FR'")
    )
    for user in ("local", "nested", "cased"):
        result = read_view(warehouse, view, user)
        assert (result.columns, result.count()) == (customers.columns, 0)


def test_sql_supports_group_membership_functions(spark, warehouse, customers):
    memberships = [("me", "ANALYST_FR", "account")] * 2 + [
        ("me", "ANALYST_USA", "workspace"),
        ("me", None, "account"),
    ]
    sources = {
        "people": customers,
        "group_members": make_df(spark, "group_members", memberships),
    }
    query = """
        SELECT id, is_member('ANALYST_' || country) AS is_local FROM people
        WHERE NOT is_account_group_member('ANALYST_' || country) AND :reader RLIKE '.{2}' -- a steward's note"""
    result = run_sql_as(spark, "me", query, sources)
    assert_same_rows(result, [(3, True), (4, False), (5, False)])
    assert "NestedLoop" not in get_query_plan(result)
    assert run_sql_as(spark, "stranger", query, sources).count() == customers.count()


def test_membership_policy_shows_masks_or_filters_rows(spark, warehouse, customers):
    memberships = [
        ("me", "ANALYST_FR", scope) for scope in ("account", "workspace")
    ] + [("me", "ANALYST_USA", "workspace")]
    memberships += [
        ("admin", "ADMIN", "account"),
        ("local admin", "ADMIN", "workspace"),
    ]
    members = make_df(spark, "group_members", memberships)
    view = views.define_policy_view(
        warehouse, views.POLICY_VIEW, views.MEMBERSHIP_POLICY, customers, members
    )
    assert_same_rows(
        names(read_view(warehouse, view, "me")),
        [(1, "Ada"), (2, None), (3, sha1_hex(""))],
    )
    assert_same_rows(names(read_view(warehouse, view, "admin")), names(customers))
    assert read_view(warehouse, view, "local admin").isEmpty()


def test_rerunning_permissions_setup_inserts_only_rows_with_null_email(
    spark, warehouse
):
    source_rows = [("new", "DE", 1), ("new", "UK", 0), (None, "JP", 0)]
    for _ in range(2):
        table = permissions.set_up_permissions(
            warehouse, make_df(spark, "analyst_permissions", source_rows), "me"
        )
    assert_same_rows(table.read(), [*source_rows, (None, "JP", 0), ("me", "FR", 0)])
    assert_same_rows(
        owners.owners_table(warehouse)
        .read()
        .select("securable", "owner_name", "changes"),
        [("core.acl.analyst_permissions", "account users", 2)],
    )


def test_rollout_resumes_after_interruption(spark, warehouse, test_data):
    data_dir = str(test_data / "sf0.001")
    job = jobs.access_control_end_to_end
    with stopped("grants"):
        job(spark, data_dir, warehouse.root)
    assert_matches_sql(
        job(spark, data_dir, warehouse.root), data_dir, expected_sql(job)
    )
    assert_same_rows(
        grants.grants_table(warehouse).read(),
        [*CUSTOMER_TABLE_GRANTS, MASKED_VIEW_GRANT],
    )


def test_generated_permissions_are_complete_uniform_and_deterministic(
    spark, warehouse, test_data
):
    data_dir = test_data / "sf0.1"
    generated = jobs.permissions_generate(spark, str(data_dir), warehouse.root)
    emails_sql = """SELECT lower(left(entry_name, -1)) FROM storage_listing
               WHERE starts_with(entry_path, '/Users/') AND contains(entry_name, '@corp')"""
    emails = run_sql(data_dir, emails_sql).fetchall()
    assert_same_rows(generated.select("analyst_email"), emails)
    assert len(generated.inputFiles()) == 3

    counts = generated.groupBy("country_filter", "gdpr_filter").count().collect()
    proportions = {
        (country, flag): count / len(emails) for country, flag, count in counts
    }
    uniform = {
        (country, flag): 1 / 6 for country in ("FR", "USA", "SPAIN") for flag in (0, 1)
    }
    assert proportions == pytest.approx(uniform, abs=0.03)
    listing = spark.read.parquet(str(data_dir / "storage_listing.parquet")).repartition(
        5
    )
    assert_same_rows(permissions.generate_permissions(listing), generated)


def test_permissions_are_generated_only_for_company_home_directories(spark):
    paths = [
        "/Users/ÉVA@corp/",
        "/Users/éva@corp/",
        "/Users/ b@corp",
        "/Users/c@CORP/",
        "/users/d@corp/",
    ]
    listing = [
        {"entry_path": path, "entry_name": path[len("/Users/") :]} for path in paths
    ]
    generated = permissions.generate_permissions(
        make_df(spark, "storage_listing", listing)
    )
    assert_same_rows(
        generated.dropna().select("analyst_email"),
        zip(["éva@corp", "éva@corp", " b@cor"]),
    )


def test_catalog_provisioning_is_idempotent_after_interruption(spark, warehouse):
    existing = [("demos_old", "CATALOG"), ("demos_taken", "EXTERNAL LOCATION")]
    registry = catalogs.registry_table(warehouse).create_as(
        make_df(
            spark,
            "securables",
            [
                {"securable": name, "securable_type": securable_type}
                for name, securable_type in existing
            ],
        )
    )
    home_dirs = ["A.B@x/", "a.b@x/", "a-b@y/", "old@x/", "taken/"]
    listing = make_df(
        spark,
        "storage_listing",
        [{"entry_path": f"/Users/{name}", "entry_name": name} for name in home_dirs],
    )
    with stopped(registry.name):
        catalogs.provision_user_catalogs(warehouse, listing)
    assert_same_rows(
        catalogs.provision_user_catalogs(warehouse, listing),
        [
            ("a.b@x", "demos_a_b", False, 2),
            ("a-b@y", "demos_a_b", False, 2),
            ("old@x", "demos_old", True, 1),
            ("taken", "demos_taken", False, 1),
        ],
    )
    catalogs.provision_user_catalogs(Warehouse(spark, warehouse.root), listing)

    created = [
        ("demos_a_b", "CATALOG"),
        ("demos_a_b.acl", "DATABASE"),
        ("demos_old.acl", "DATABASE"),
    ]
    assert_same_rows(
        registry.read().select("securable", "securable_type"), existing + created
    )
    assert_same_rows(
        registry.read()
        .filter("securable_type = 'DATABASE'")
        .select("parent_name", "first_owner"),
        [("demos_a_b", "account users"), ("demos_old", "account users")],
    )
    assert_same_rows(
        grants.grants_table(warehouse).read(),
        [
            (securable_type, name, "account users", privilege)
            for name, securable_type in created
            for privilege in ("CREATE", "USAGE")
        ],
    )


NESTED_MEMBERSHIPS = [
    ("a@x", "squad"),
    ("squad", "team"),
    ("team", "squad"),
    ("b@x", "team"),
    ("gone@x", "old"),
    ("old", "old"),
]


def test_objects_without_direct_or_transitive_staff_owner_are_orphaned(spark):
    members = make_df(
        spark,
        "group_members",
        [
            (*membership, "account")
            for membership in [*NESTED_MEMBERSHIPS, ("a@x", "account users")]
        ],
    )
    owner_by_table = {"t1": "team", "t2": "a@x", "t3": "old", "t4": None, "t5": "a@x"}
    securables = make_df(
        spark,
        "securables",
        [
            {"securable": name, "first_owner": owner_by_table[name]}
            for name in owner_by_table
        ],
    )
    grant_log = make_df(
        spark, "grant_log", [make_grant(1, "t5", "gone@x", None, verb="OWNER")]
    )
    assert_same_rows(
        owners.find_orphaned_objects(securables, grant_log, members).select(
            "securable", "reason"
        ),
        [
            ("t3", "group without staff"),
            ("t4", "no owner"),
            ("t5", "owner not on the staff"),
        ],
    )


def test_privilege_resolves_to_shortest_access_path(spark):
    members = make_df(
        spark,
        "group_members",
        [(*membership, "account") for membership in NESTED_MEMBERSHIPS],
    )
    grant_rows = [("team", "SELECT"), ("b@x", "SELECT"), ("squad", "MODIFY")]
    assert_same_rows(
        nesting.resolve_access_paths(
            make_df(spark, "principal string, privilege string", grant_rows), members
        ),
        [
            ("a@x", "SELECT", "team", 2, 1),
            ("b@x", "SELECT", "b@x", 0, 2),
            ("a@x", "MODIFY", "squad", 1, 1),
            ("b@x", "MODIFY", "squad", 2, 1),
        ],
    )


def test_privilege_lists_are_normalized(spark):
    grant_log = [
        make_grant(1, "t", "p", " select ,, Read  Files,SELECT, "),
        make_grant(2, "t", "p", None),
    ]
    grant_log.append(make_grant(3, "t", None, "SELECT"))
    summary = grants.summarize_grants(make_df(spark, "grant_log", grant_log))
    assert_same_rows(
        summary.select("privilege", "statements"), [("SELECT", 1), ("READ  FILES", 1)]
    )


def test_grant_takes_effect_at_issue_time_with_microsecond_precision(spark):
    grant_log = [
        make_grant(1, "t", "team", "ALL PRIVILEGES", issued_at=at(1_000.001)),
        make_grant(2, "u", "a@x", "SELECT", issued_at=at(5)),
    ]
    events = [
        make_event(1, 1_000),
        make_event(1, 1_000),
        make_event(2, 1_001),
        make_event(3, 5, table="u"),
    ]
    events.append(make_event(4, 9, table="u", operation="READ_WRITE"))
    unauthorized = compliance.find_unauthorized_access(
        make_df(spark, "audit_events", events),
        make_df(spark, "grant_log", grant_log),
        make_df(spark, "group_members", [("a@x", "team", "account")]),
    )
    assert_same_rows(
        unauthorized,
        [("a@x", "t", "SELECT", 1, 1_000, 1_000), ("a@x", "u", "MODIFY", 1, 9, 9)],
    )


@pytest.mark.parametrize(
    "job", [jobs.access_without_grant, jobs.unused_grants, jobs.grants_missing_usage]
)
def test_results_match_reference_sql_for_users_in_many_groups(
    spark, test_data, monkeypatch, job
):
    monkeypatch.setattr(groups, "MANY_GROUPS", 2)
    data_dir = str(test_data / "sf0.001")
    assert_matches_sql(job(spark, data_dir), data_dir, expected_sql(job))
