"""Access to the JVM objects that make up a query plan."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def analyzed_plan(query: DataFrame) -> JavaObject:
    return query._jdf.queryExecution().analyzed()


def items(sequence: JavaObject) -> list:
    """Convert a Scala sequence to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]
