"""Match paths to their ancestor folders with an equi-join instead of a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import skew_join


def join_covering_folders(
    df: DataFrame, path_column: str, folders: DataFrame
) -> DataFrame:
    """Join each row to every row of `folders` whose `folder` (with a trailing slash) is a prefix of its path.

    Each path is exploded into one candidate prefix per slash, so cost scales with path depth rather than with the
    number of folders.
    """
    slash_count = F.regexp_count(F.col(path_column), F.lit("/"))
    ancestor = F.concat(
        F.call_function(
            "substring_index", F.col(path_column), F.lit("/"), F.col("_depth")
        ),
        F.lit("/"),
    )
    candidates = (
        df.filter(F.col(path_column).contains("/"))
        .withColumn("_depth", F.explode(F.sequence(F.lit(1), slash_count)))
        .select(*df.columns, ancestor.alias("folder"))
    )
    return skew_join(candidates, folders, "folder")
