"""End-to-end access-control rollout, from file ingestion to a governed view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.governed import read_view
from tablewarden.access.grants import Grant, record_grants
from tablewarden.access.permissions import update_permission, set_up_permissions
from tablewarden.access.views import define_masked_view
from tablewarden.customers.loading import load_customers
from tablewarden.names import ALL_STAFF, CUSTOMER_TABLE, DATA_ENGINEERS
from tablewarden.sources.warehouse import Warehouse

CUSTOMER_TABLE_GRANTS = [
    Grant("TABLE", CUSTOMER_TABLE, ALL_STAFF, "SELECT"),
    Grant("TABLE", CUSTOMER_TABLE, DATA_ENGINEERS, "SELECT"),
    Grant("TABLE", CUSTOMER_TABLE, DATA_ENGINEERS, "MODIFY"),
]


def roll_out_access_control(
    warehouse: Warehouse,
    customer_lines: DataFrame,
    permission_feed: DataFrame,
    reader: str,
    unmasked_country: str = "FR",
    masked_country: str = "USA",
) -> DataFrame:
    """Load customers, set up permissions and grants, and show that the masked view reflects a permission change.

    Returns the rows visible to the reader at each `stage`: 'before' (unmasked access to `unmasked_country`) and
    'after' (masked access to `masked_country`). Rerunning after an interruption does not load any file twice.
    """
    customers = load_customers(warehouse, customer_lines)
    permissions = set_up_permissions(
        warehouse, permission_feed, reader, unmasked_country, gdpr_filter=0
    )
    record_grants(warehouse, CUSTOMER_TABLE_GRANTS)
    view = define_masked_view(warehouse, customers, permissions)

    before = read_view(warehouse, view, reader)
    update_permission(permissions, reader, masked_country, gdpr_filter=1)
    after = read_view(warehouse, view, reader)
    return before.select(F.lit("before").alias("stage"), "*").union(
        after.select(F.lit("after"), "*")
    )
