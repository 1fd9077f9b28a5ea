"""Customer jobs that read a directory of input tables. Jobs that persist data take a warehouse `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.customers import loading, masking, quality, synthetic
from tablewarden.functions.draws import DEFAULT_SEED
from tablewarden.schemas import CUSTOMERS
from tablewarden.sources.inputs import Inputs
from tablewarden.sources.json_folder import read_json
from tablewarden.sources.warehouse import Warehouse


def customers_generate(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic customers matching the customer table's row count, write them as JSON and read them back."""
    output_dir = Warehouse(spark, root).folder("generated_customers")
    num_rows = Inputs(spark, data_dir).read("customers").count()
    synthetic.generate_customers(spark, num_rows, seed).write.mode("overwrite").json(
        output_dir
    )
    return read_json(spark, output_dir, CUSTOMERS)


def customers_load(
    spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally load the delivered customer files. Each run processes only new files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    for _ in range(runs):
        loading.load_customers(warehouse, inputs.feed("customers").whole_files())
    return loading.customers_table(warehouse).read()


def customers_append_new_ids(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the delivered customers with new unique IDs and return the ID assigned to each line."""
    inputs = Inputs(spark, data_dir)
    table = loading.customers_table(Warehouse(spark, root)).create_as(
        inputs.read("customers")
    )
    loading.append_with_new_ids(table, inputs.feed("customers").read_numbered())
    appended = table.read().filter(F.col("file_path").isNotNull())
    return appended.select(
        *loading.LINE_KEY, "id", "previous_max", "customer_email", "country"
    )


def customers_masked_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export all customers with PII hashed, partitioned by country, and read the export back."""
    export_dir = Warehouse(spark, root).folder("masked_customers")
    masking.write_masked_export(Inputs(spark, data_dir).read("customers"), export_dir)
    return masking.read_masked_export(spark, export_dir)


def customers_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting IDs, unparseable dates, invalid codes and rows that no analyst can access."""
    inputs = Inputs(spark, data_dir)
    return quality.quality_report(
        inputs.read("customers"), inputs.read("analyst_permissions")
    )


def masked_view_small_groups(
    spark: SparkSession, data_dir: str, min_size: int = 5
) -> DataFrame:
    """Find combinations of unmasked attributes rare enough to re-identify a customer in the masked view."""
    return quality.find_identifiable_groups(
        Inputs(spark, data_dir).read("customers"), min_size
    )
