"""Column masking rules for customer data, and the masked export for external use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import safe_partition_value, pseudonym
from tablewarden.schemas import CUSTOMERS
from tablewarden.sources.json_folder import read_json

# `address` is omitted from both lists because it is never exposed.
NON_PII_COLUMNS = ["id", "creation_date", "country", "gender", "age_group"]
PII_COLUMNS = ["customer_firstname", "customer_lastname", "customer_email"]


def masked_columns(condition: Column | None = None) -> list[Column]:
    """Return the exposed columns with PII hashed. If `condition` is given, only matching rows are masked."""

    def mask_column(name: str) -> Column:
        hashed = pseudonym(F.col(name))
        return (
            hashed
            if condition is None
            else F.when(condition, hashed).otherwise(F.col(name))
        )

    return [
        *map(F.col, NON_PII_COLUMNS),
        *(mask_column(name).alias(name) for name in PII_COLUMNS),
    ]


def write_masked_export(customers: DataFrame, export_dir: str) -> None:
    """Mask all customers and overwrite `export_dir` with JSON files partitioned by country."""
    masked = customers.select(
        *masked_columns(), safe_partition_value(F.col("country")).alias("country_key")
    )
    writer = masked.hint("rebalance", "country_key").write.partitionBy("country_key")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").json(export_dir)


def read_masked_export(
    spark: SparkSession, export_dir: str, country: str | None = None
) -> DataFrame:
    """Read the masked export. If `country` is given, scan only that country's partition."""
    df = read_json(spark, export_dir, f"{CUSTOMERS}, country_key string")
    if country is not None:
        df = df.filter(
            (F.col("country_key") == safe_partition_value(F.lit(country)))
            & (F.col("country") == country)
        )
    return df.select(NON_PII_COLUMNS + PII_COLUMNS)
