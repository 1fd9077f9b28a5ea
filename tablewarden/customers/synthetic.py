"""Synthetic customer data for testing access rules without using real PII."""

from __future__ import annotations

import calendar
import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.draws import DEFAULT_SEED, SeededRandom
from tablewarden.functions.times import DAY_MS, day_start_ms, utc_time
from tablewarden.sources.json_folder import DEFAULT_FILE_COUNT

DEFAULT_MONTH = dt.date(2025, 4, 1)

# Values for the categorical columns. Repeating a value increases its sampling weight.
COUNTRIES = ["FR", "USA", "SPAIN"]
GENDERS = [0.0] * 3 + [1.0] * 7
AGE_GROUPS = [0.0, 10.0] + [float(group) for group in range(1, 10)] * 2

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]
_STREET_SUFFIXES = ["Street", "Road", "Avenue", "Lane", "Square"]
_ROWS_PER_FILE = 4_000_000


def generate_customers(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    month: dt.date = DEFAULT_MONTH,
    parts: int | None = None,
) -> DataFrame:
    """Generate `count` customers created in `month`, with IDs from 0. Rows are deterministic per ID and seed.

    The result has `parts` partitions, one per output file. The default is three, or more for very large counts.
    """
    rng = SeededRandom(F.col("id"), seed)

    def rand_word(label: str, num_syllables: int, title: bool = True) -> Column:
        first_syllables = (
            [syllable.capitalize() for syllable in _SYLLABLES] if title else _SYLLABLES
        )
        choices = [first_syllables] + [_SYLLABLES] * (num_syllables - 1)
        return F.concat(
            *(
                rng.choice(f"{label} {index}", options)
                for index, options in enumerate(choices)
            )
        )

    def rand_number(label: str, min_value: int, max_value: int) -> Column:
        return (rng.below(label, max_value - min_value + 1) + min_value).cast("string")

    month_ms = calendar.monthrange(month.year, month.month)[1] * DAY_MS
    created_at = utc_time(
        day_start_ms(month.replace(day=1)) + rng.below("created", month_ms)
    )
    username = F.concat_ws(
        ".",
        rand_word("first name", 2, title=False),
        rand_word("last name", 3, title=False),
    )
    street = F.concat_ws(
        " ",
        rand_number("house", 1, 999),
        rand_word("street", 3),
        rng.choice("street kind", _STREET_SUFFIXES),
    )
    town = F.concat_ws(
        " ", rand_number("postcode", 10_000, 99_999), rand_word("town", 3)
    )
    parts = parts or max(DEFAULT_FILE_COUNT, math.ceil(count / _ROWS_PER_FILE))
    return spark.range(count, numPartitions=parts).select(
        "id",
        F.date_format(created_at, "MM-dd-yyyy HH:mm:ss").alias("creation_date"),
        rand_word("first name", 2).alias("customer_firstname"),
        rand_word("last name", 3).alias("customer_lastname"),
        rng.choice("country", COUNTRIES).alias("country"),
        F.concat(
            username,
            F.lit("@"),
            rand_word("company", 3, title=False),
            F.lit(".example"),
        ).alias("customer_email"),
        F.concat_ws("\n", street, town).alias("address"),
        rng.choice("gender", GENDERS).alias("gender"),
        rng.choice("age group", AGE_GROUPS).alias("age_group"),
    )
