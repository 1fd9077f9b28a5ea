"""A stream-stream interval join between grants and the table requests that closely follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.audit.events import table_requests
from tablewarden.functions.times import HOUR_MS, epoch_micros, first_ms_from, floor_div
from tablewarden.operators.joins import skew_join
from tablewarden.operators.mutations import find_unmatched_rows
from tablewarden.scratch import materialize, make_broadcastable
from tablewarden.sources.stored_table import Batch, StoredTable
from tablewarden.sources.warehouse import Warehouse
from tablewarden.streaming.deduplication import WEEK_COLUMN, to_week_partition
from tablewarden.streaming.runner import run_batches

_JOIN_KEYS = ["email", "table_name", "slot"]
_MATCHES_SCHEMA = "statement_id bigint, event_id bigint, email string, table_name string, delay_ms bigint, self_granted boolean"


def match_grants_with_use(
    warehouse: Warehouse,
    grant_log: DataFrame,
    audit_events: DataFrame,
    within_ms: int = HOUR_MS,
) -> DataFrame:
    """Append each request made within `within_ms` after a grant for the same user and table, and return all matches.

    Either side may arrive late, so both are persisted, and a match is emitted by the batch that completes the pair.
    The join key includes a time slot as well as the user and table. This spreads hot keys across tasks, such as a
    service account that requests one table all day, and compares each grant only with requests close in time.
    """
    combined_stream = (
        _prepare_grants(grant_log, within_ms)
        .unionByName(
            _prepare_requests(audit_events, within_ms), allowMissingColumns=True
        )
        .select("*", to_week_partition(F.col("slot") * within_ms))
    )
    is_grant = F.col("statement_id").isNotNull()
    combined_stream = combined_stream.withColumn("shelf", _get_side_partition(is_grant))
    history = warehouse.table("grants_and_requests", partition_by="shelf").create(
        combined_stream.schema
    )
    matches = warehouse.table("grants_used", partition_by=WEEK_COLUMN).create(
        f"{_MATCHES_SCHEMA}, {WEEK_COLUMN} date"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_first_batch = history.is_blank()
        appended_df = history.append(batch_df, batch, rebalance=False).read_back()
        if is_first_batch:
            pairs = _join_grants_to_requests(appended_df, appended_df).distinct()
        else:
            grants = appended_df.filter(is_grant)
            requests = appended_df.filter(~is_grant)
            pairs = _join_grants_to_requests(
                grants, _find_join_candidates(history, grants)
            ).union(
                _join_grants_to_requests(
                    _find_join_candidates(history, requests), requests
                )
            )
            pairs = materialize(pairs.distinct())
            pairs = find_unmatched_rows(
                pairs,
                matches.read(matches.partitions_of(pairs)),
                ["statement_id", "event_id"],
            )
        matches.append(pairs, batch)

    run_batches(combined_stream, warehouse.checkpoint(matches.name), process_batch)
    return matches.read().drop(WEEK_COLUMN)


def _get_side_partition(is_grant: Column) -> Column:
    """Build a partition key from the join side and week, so that a batch without grants reads no earlier requests."""
    return F.concat_ws(
        "-", F.when(is_grant, "grants").otherwise("requests"), WEEK_COLUMN
    )


def _find_join_candidates(history: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Read the opposite join side within the slot range of `batch_df`. Files outside that range are skipped."""
    opposite_partitions = F.collect_set(
        _get_side_partition(F.col("statement_id").isNull())
    )
    partitions, min_slot, max_slot = batch_df.select(
        opposite_partitions, F.min("slot"), F.max("slot")
    ).first()
    return history.read(partitions).filter(F.col("slot").between(min_slot, max_slot))


def _prepare_grants(grant_log: DataFrame, within_ms: int) -> DataFrame:
    """Return each grant with its match interval, exploded into the two time slots that the interval can overlap."""
    issued_ms = floor_div(epoch_micros(F.col("issued_at")), 1000)
    slot = floor_div(issued_ms, within_ms)
    grants = grant_log.filter(
        (F.col("verb") == "GRANT") & F.col("principal").isNotNull()
    )
    return grants.select(
        F.col("principal").alias("email"),
        F.col("securable").alias("table_name"),
        F.explode(F.array(slot, slot + 1)).alias("slot"),
        "statement_id",
        first_ms_from(F.col("issued_at")).alias("from_ms"),
        (issued_ms + within_ms).alias("until_ms"),
        F.col("issued_by").eqNullSafe(F.col("principal")).alias("self_granted"),
    )


def _prepare_requests(audit_events: DataFrame, within_ms: int) -> DataFrame:
    slot = floor_div(F.col("event_ms"), within_ms).alias("slot")
    return (
        table_requests(audit_events)
        .select("email", "table_name", slot, "event_id", "event_ms")
        .dropna()
    )


def _join_grants_to_requests(
    grant_source: DataFrame, request_source: DataFrame
) -> DataFrame:
    """Join the grants in `grant_source` to the requests in `request_source`. Either input may contain both kinds."""
    grants = grant_source.select(
        *_JOIN_KEYS, "statement_id", "from_ms", "until_ms", "self_granted"
    )
    requests = request_source.select(*_JOIN_KEYS, "event_id", "event_ms", WEEK_COLUMN)
    delay_ms = F.col("event_ms") - F.col("from_ms")
    return (
        skew_join(
            requests.dropna(subset="event_id"),
            make_broadcastable(grants.dropna(subset="statement_id")),
            _JOIN_KEYS,
        )
        .filter(F.col("event_ms").between(F.col("from_ms"), F.col("until_ms")))
        .select(
            "statement_id",
            "event_id",
            "email",
            "table_name",
            delay_ms.alias("delay_ms"),
            "self_granted",
            WEEK_COLUMN,
        )
    )
