"""Build DataFrames from literal rows defined in a job, such as a single grant."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike with `createDataFrame`, Spark knows it is small and starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed_rows = F.from_json(
        F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
