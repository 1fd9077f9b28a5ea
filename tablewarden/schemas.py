"""Declared schemas of the input tables. All `timestamp_ntz` columns are in UTC."""

AUDIT_EVENTS = (
    "event_id bigint, workspace_id bigint, event_ms bigint, received_at timestamp_ntz, "
    "service_name string, action_name string, user_identity struct<email: string, subject_kind: string>, "
    "session_id string, source_ip string, user_agent string, request_params map<string, string>, "
    "response struct<status_code: int, error_message: string>"
)
LANDING_LINES = "file_path string, line_no bigint, feed string, delivered_at timestamp_ntz, line_text string"
CUSTOMERS = (
    "id bigint, creation_date string, customer_firstname string, customer_lastname string, "
    "country string, customer_email string, address string, gender double, age_group double"
)
ANALYST_PERMISSIONS = "analyst_email string, country_filter string, gdpr_filter bigint"
PERMISSION_FEED = f"change_id bigint, changed_at timestamp_ntz, {ANALYST_PERMISSIONS}"
GROUP_MEMBERS = "member_name string, group_name string, group_scope string"
SECURABLES = (
    "securable string, securable_type string, parent_name string, first_owner string, "
    "created_at timestamp_ntz, storage_url string, pii_columns array<string>"
)
GRANT_LOG = (
    "statement_id bigint, issued_at timestamp_ntz, issued_by string, verb string, "
    "securable_type string, securable string, principal string, privilege_list string"
)
LINEAGE_LOG = (
    "run_id bigint, run_at timestamp_ntz, run_by string, source_table string, source_column string, "
    "target_table string, target_column string, transform_kind string"
)
STORAGE_LISTING = (
    "entry_path string, entry_name string, size_bytes bigint, modified_at timestamp_ntz"
)
MENU = "recipe_id bigint, app string, main string, desert string"
RECIPE_PRICES = "recipe_id bigint, price double"

INPUT_TABLES = {
    "analyst_permissions": ANALYST_PERMISSIONS,
    "audit_events": AUDIT_EVENTS,
    "customers": CUSTOMERS,
    "grant_log": GRANT_LOG,
    "group_members": GROUP_MEMBERS,
    "landing_lines": LANDING_LINES,
    "lineage_log": LINEAGE_LOG,
    "menu": MENU,
    "permission_feed": PERMISSION_FEED,
    "recipe_prices": RECIPE_PRICES,
    "securables": SECURABLES,
    "storage_listing": STORAGE_LISTING,
}
