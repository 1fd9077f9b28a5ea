"""Check storage path requests against the file grants on their external location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.access.compliance import (
    REQUIREMENT_KEY,
    find_earliest_grants,
    is_granted,
    required_privilege,
)
from tablewarden.audit.events import deduplicate_events, flatten
from tablewarden.functions.text import parent_folder
from tablewarden.locations.storage import with_location
from tablewarden.names import PATH_REQUEST
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize

# Privilege required for each path operation.
FILE_PRIVILEGES = {"READ": "READ FILES", "READ_WRITE": "WRITE FILES"}


def check_path_requests(
    audit_events: DataFrame,
    securables: DataFrame,
    grant_log: DataFrame,
    group_members: DataFrame,
) -> DataFrame:
    """Resolve each path request to its innermost location and check whether a grant there allowed it at the time."""
    events = flatten(audit_events).filter(F.col("action_name") == PATH_REQUEST)
    url = F.col("request_params.url").alias("url")
    privilege = required_privilege(FILE_PRIVILEGES).alias("privilege")
    requests = materialize(
        deduplicate_events(events, "email", url, privilege, "event_ms")
    )
    requests = requests.withColumn("directory", parent_folder(F.col("url")))
    resolved_requests = materialize(
        with_location(requests, securables).drop("directory")
    )
    resolved_requests = resolved_requests.withColumnRenamed(
        "location_name", "securable"
    )
    earliest_grants = find_earliest_grants(
        resolved_requests.select(REQUIREMENT_KEY).dropna().distinct(),
        FILE_PRIVILEGES.values(),
        grant_log,
        group_members,
    )
    return skew_join(
        resolved_requests, earliest_grants, REQUIREMENT_KEY, "left"
    ).select(
        "event_id",
        "email",
        "url",
        F.col("securable").alias("location_name"),
        is_granted().alias("is_granted"),
    )
