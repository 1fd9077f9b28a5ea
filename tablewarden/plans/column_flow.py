"""Column-level lineage extracted from Spark's analyzed logical plan."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tablewarden.plans.tree import analyzed_plan, items
from tablewarden.sources.stored_table import WRITE_FOLDER

# Transformation kinds, ordered from most to least revealing. A chain of transformations takes its least revealing kind.
COPY, EXPR, AGG, HASH = KINDS = ("COPY", "EXPR", "AGG", "HASH")

_KIND_OF_EXPRESSION = {
    "Alias": COPY,
    "Cast": COPY,
    "AggregateExpression": AGG,
    "Md5": HASH,
    "Sha1": HASH,
    "Sha2": HASH,
}


class Origin(NamedTuple):
    table: str
    column: str
    kind: str


class QueryLineage(NamedTuple):
    """The source tables of a query and the origins of each output column, by position."""

    tables: set[str]
    columns: list[set[Origin]]


class WriteLineage(NamedTuple):
    """The target table of a write, its ordered column names, and the lineage of the source query."""

    table: str
    columns: list[str]
    flow: QueryLineage


class ColumnTracer:
    """Traces column lineage through projections, joins, aggregates, windows, generators, unions and subqueries.

    Columns used only in filter or join conditions are not origins, but their tables still count as sources.
    """

    def __init__(self) -> None:
        self._intermediates: dict[str, QueryLineage] = {}

    def trace(self, query: DataFrame) -> QueryLineage:
        return self._flow(analyzed_plan(query))

    def trace_statement(self, result_df: DataFrame) -> WriteLineage | None:
        """Trace a `spark.sql` result. Return None unless it is a CTAS or INSERT targeting a file-based table."""
        command = analyzed_plan(result_df)
        match command.nodeName():
            case "CreateDataSourceTableAsSelectCommand":
                table = command.table()
            case (
                "InsertIntoHadoopFsRelationCommand"
            ) if command.catalogTable().isDefined():
                table = command.catalogTable().get()
            case _:
                return None
        return WriteLineage(
            table.qualifiedName(),
            items(command.outputColumnNames()),
            self._flow(command.query()),
        )

    def see_through(self, query: DataFrame, materialized_df: DataFrame) -> None:
        """Register `materialized_df` as an intermediate copy of `query`, preserving the lineage its plan has lost."""
        (name,) = _source_names(analyzed_plan(materialized_df))
        self._intermediates[name] = self.trace(query)

    def _flow(self, node: JavaObject) -> QueryLineage:
        inputs = [(child, self._flow(child)) for child in items(node.children())]
        if not inputs:
            return self._source_flow(node)
        lineages = [lineage for _, lineage in inputs] + [
            self._flow(subquery) for subquery in items(node.subqueries())
        ]
        lineage = QueryLineage(
            set().union(*(lineage.tables for lineage in lineages)),
            self._columns(node, inputs),
        )
        if node.nodeName() == "CTERelationDef":
            self._intermediates[f"#cte {node.id()}"] = lineage
        return lineage

    def _source_flow(self, leaf: JavaObject) -> QueryLineage:
        columns = [attribute.name() for attribute in items(leaf.output())]
        lineages = [self._table_flow(name, columns) for name in _source_names(leaf)]
        return QueryLineage(
            set().union(*(lineage.tables for lineage in lineages)),
            _union_by_position(lineage.columns for lineage in lineages),
        )

    def _table_flow(self, name: str, columns: list[str]) -> QueryLineage:
        if name in self._intermediates:
            return self._intermediates[name]
        if name.startswith("#"):
            return QueryLineage(set(), [set() for _ in columns])
        return QueryLineage(
            {name}, [{Origin(name, column, COPY)} for column in columns]
        )

    def _columns(
        self, node: JavaObject, inputs: list[tuple[JavaObject, QueryLineage]]
    ) -> list[set[Origin]]:
        operator = node.nodeName()
        if operator in ("Union", "Intersect"):
            return _union_by_position(lineage.columns for _, lineage in inputs)
        scope = {
            _expr_id(attribute): origins
            for child, lineage in inputs
            for attribute, origins in zip(
                items(child.output()), lineage.columns, strict=True
            )
        }
        if operator == "Expand":
            projections = items(node.projections())
            return _union_by_position(
                [self._origins(expr, scope) for expr in items(projection)]
                for projection in projections
            )
        if operator == "Generate":
            fallback_origins = self._origins(node.generator(), scope)
        else:
            # Python and Scala functions are opaque, so assume their output depends on every input column.
            fallback_origins = _derive_origins(set().union(*scope.values()), EXPR)
        aliases = (
            expr for expr in items(node.expressions()) if expr.nodeName() == "Alias"
        )
        origins_by_id = scope | {
            _expr_id(alias): self._origins(alias, scope) for alias in aliases
        }
        return [
            origins_by_id.get(_expr_id(attribute), fallback_origins)
            for attribute in items(node.output())
        ]

    def _origins(
        self, expression: JavaObject, scope: dict[int, set[Origin]]
    ) -> set[Origin]:
        name = expression.nodeName()
        if name == "AttributeReference":
            return scope.get(_expr_id(expression), set())
        if name == "ScalarSubquery":
            return self._flow(expression.plan()).columns[0]
        child_origins = (
            self._origins(child, scope) for child in items(expression.children())
        )
        return _derive_origins(
            set().union(*child_origins), _KIND_OF_EXPRESSION.get(name, EXPR)
        )


def _expr_id(attribute: JavaObject) -> int:
    return attribute.exprId().id()


def _derive_origins(origins: set[Origin], kind: str) -> set[Origin]:
    return {
        origin._replace(kind=max(origin.kind, kind, key=KINDS.index))
        for origin in origins
    }


def _union_by_position(branches: Iterable[list[set[Origin]]]) -> list[set[Origin]]:
    return [set().union(*column) for column in zip(*branches, strict=True)]


def _source_names(leaf: JavaObject) -> set[str]:
    """Return the names of the tables a leaf node reads. Non-table sources are prefixed with `#`."""
    match leaf.nodeName():
        case "LogicalRelation" if leaf.catalogTable().isDefined():
            return {leaf.catalogTable().get().qualifiedName()}
        case "LogicalRelation" if (
            leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            return set(
                map(
                    table_at,
                    leaf.relation().location().rootPaths().mkString("\0").split("\0"),
                )
            )
        case "StreamingRelation" if leaf.dataSource().options().contains("path"):
            return {table_at(leaf.dataSource().options().apply("path"))}
        case "HiveTableRelation":
            return {leaf.tableMeta().qualifiedName()}
        case "DataSourceV2Relation":
            return {leaf.name()}
        case "CTERelationRef":
            return {f"#cte {leaf.cteId()}"}
        case "LogicalRDD":
            return {f"#checkpoint {leaf.rdd().id()}"}
        case other:
            return {f"#{other}"}


def table_at(path: str) -> str:
    """Extract the table name from `path`. Streaming source paths end in a single-name glob."""
    name = path.partition(f"/{WRITE_FOLDER}")[0].rstrip("/").rpartition("/")[2]
    return name.strip("{}").removesuffix(".parquet")
