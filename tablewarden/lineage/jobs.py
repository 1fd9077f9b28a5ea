"""Lineage jobs that read a directory of input tables. Jobs that write tables take a warehouse `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.access.exposure import count_customers_per_analyst
from tablewarden.customers.masking import masked_columns
from tablewarden.functions.draws import DEFAULT_SEED
from tablewarden.lineage import dinners, edges, reach, structure, suggestions
from tablewarden.lineage.capture import capture_lineage
from tablewarden.names import CUSTOMER_TABLE
from tablewarden.sources.inputs import Inputs
from tablewarden.sources.warehouse import Warehouse


def prices_generate(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic placeholder price for every recipe on the menu."""
    table = Warehouse(spark, root).table("generated_prices")
    table.overwrite(dinners.generate_prices(Inputs(spark, data_dir).read("menu"), seed))
    return table.read()


def dinner_price_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload the menu, derive dinners from it, overwrite prices, and write dinners joined with their prices."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    menu = dinners.reload_menu(warehouse, inputs.read("menu"))
    return dinners.build_dinner_prices(
        warehouse, menu.read(), inputs.read("recipe_prices")
    ).read()


def dinner_lineage_record(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the dinner tables and return the captured column-level lineage."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    with capture_lineage(warehouse) as recorder:
        dinners.build_dinner_prices(
            warehouse, inputs.read("menu"), inputs.read("recipe_prices")
        )
    return recorder.edges().select(*edges.COLUMN_EDGE, "target_rows").dropna()


def lineage_capture_any_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the dinner, masking and exposure jobs and return their automatically captured lineage."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    customers = inputs.read("customers")
    permissions = inputs.read("analyst_permissions")
    with capture_lineage(warehouse) as recorder:
        dinners.build_dinner_prices(
            warehouse, inputs.read("menu"), inputs.read("recipe_prices")
        )
        warehouse.table("customers_masked").overwrite(
            customers.select(masked_columns())
        )
        warehouse.table("analyst_exposure").overwrite(
            count_customers_per_analyst(customers, permissions)
        )
    return recorder.edges().select(*edges.COLUMN_EDGE, "transform_kind", "target_rows")


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct dependencies between tables."""
    return edges.table_edges(_read_lineage_log(spark, data_dir))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct dependencies between columns and whether each is still current."""
    return edges.column_edges(_read_lineage_log(spark, data_dir))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived tables that weren't refreshed after one of their direct sources was written."""
    return edges.find_stale_tables(_read_lineage_log(spark, data_dir))


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's direct and transitive upstream tables, with their distance."""
    return reach.table_closure(_read_lineage_log(spark, data_dir))


def table_lineage_impact(
    spark: SparkSession, data_dir: str, table: str = CUSTOMER_TABLE
) -> DataFrame:
    """Return all tables upstream and downstream of `table`, with the number of users a change could affect."""
    inputs = Inputs(spark, data_dir)
    return reach.analyze_table_impact(
        inputs.read("lineage_log"), inputs.read("audit_events"), table
    )


def unread_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that jobs still write but no user reads, either directly or through a downstream table."""
    inputs = Inputs(spark, data_dir)
    return reach.find_unread_tables(
        inputs.read("lineage_log"), inputs.read("audit_events")
    )


def column_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each derived column back to its root source columns."""
    return reach.trace_column_origins(_read_lineage_log(spark, data_dir))


def pii_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all columns that may contain unmasked PII by propagating tags along column lineage."""
    inputs = Inputs(spark, data_dir)
    return reach.find_pii_columns(inputs.read("securables"), inputs.read("lineage_log"))


def pii_untagged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that receive PII in untagged columns, with the number of users who accessed them."""
    inputs = Inputs(spark, data_dir)
    return reach.find_untagged_pii(
        inputs.read("securables"),
        inputs.read("lineage_log"),
        inputs.read("audit_events"),
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables with circular dependencies."""
    return structure.find_cycles(_read_lineage_log(spark, data_dir))


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tables into topological levels, so that each is rebuilt after its dependencies."""
    return structure.compute_rebuild_levels(_read_lineage_log(spark, data_dir))


def table_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tables by their direct and transitive downstream dependents."""
    return structure.importance(_read_lineage_log(spark, data_dir))


def lineage_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dependencies from reads shortly before a write in the same session, flagging those already recorded."""
    inputs = Inputs(spark, data_dir)
    return suggestions.infer_edges_from_sessions(
        inputs.read("audit_events"), inputs.read("lineage_log")
    )


def _read_lineage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("lineage_log")
