from __future__ import annotations

import statistics

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, DataFrameWriterV2, SparkSession
from pyspark.sql import functions as F

from tablewarden.lineage import dinners, edges, jobs, reach, suggestions
from tablewarden.lineage.capture import capture_lineage
from tablewarden.plans.column_flow import ColumnTracer
from tablewarden.scratch import materialize
from tablewarden.sources.inputs import Inputs
from tablewarden.streaming.monitors import maintain_request_totals
from tests.helpers import assert_same_rows, make_event, make_df, run_sql, stopped

EXPECTED_LINEAGE = {
    "SELECT app AS x, 1 AS y, cast(recipe_id AS int) FROM m WHERE main > ''": [
        "app COPY",
        "",
        "recipe_id COPY",
    ],
    "SELECT upper(h), if(app > '', h, main) FROM (SELECT *, sha1(main) AS h FROM m)": [
        "main HASH",
        "app EXPR, main EXPR, main HASH",
    ],
    "SELECT a.app, b.main FROM m a JOIN m b ON a.desert = b.app": [
        "app COPY",
        "main COPY",
    ],
    "SELECT app, max(main), count(*) FROM m GROUP BY ROLLUP (app)": [
        "app COPY",
        "main AGG",
        "",
    ],
    "SELECT lag(app) OVER (ORDER BY main) FROM m": ["app EXPR, main EXPR"],
    "SELECT desert, explode(split(app, ' ')) FROM m": ["desert COPY", "app EXPR"],
    "SELECT app FROM m UNION SELECT main FROM m EXCEPT SELECT desert FROM m": [
        "app COPY, main COPY"
    ],
    "WITH c AS (SELECT app || main AS t FROM m) SELECT x.t, y.t FROM c x JOIN c y USING (t)": [
        "app EXPR, main EXPR",
        "app EXPR, main EXPR",
    ],
    "SELECT (SELECT max(price) FROM p WHERE p.recipe_id = m.recipe_id) FROM m": [
        "price AGG"
    ],
}


@pytest.fixture
def inputs(spark, test_data) -> Inputs:
    inputs = Inputs(spark, str(test_data / "sf0.001"))
    inputs.read("menu").createOrReplaceTempView("m")
    inputs.read("recipe_prices").createOrReplaceTempView("p")
    return inputs


def get_column_origins(df) -> list[str]:
    columns = ColumnTracer().trace(df).columns
    return [
        ", ".join(sorted(f"{origin.column} {origin.kind}" for origin in column))
        for column in columns
    ]


@pytest.mark.parametrize("sql", EXPECTED_LINEAGE)
def test_traces_column_lineage_through_sql(spark, inputs, sql):
    assert get_column_origins(spark.sql(sql)) == EXPECTED_LINEAGE[sql]


def test_python_udf_outputs_depend_on_all_input_columns(inputs):
    df = inputs.read("recipe_prices").mapInArrow(
        lambda batches: batches, "a bigint, b double"
    )
    assert get_column_origins(df) == ["price EXPR, recipe_id EXPR"] * 2


def test_filter_only_table_appears_in_table_but_not_column_lineage(spark, inputs):
    lineage = ColumnTracer().trace(
        spark.sql("SELECT app FROM m WHERE recipe_id IN (SELECT recipe_id FROM p)")
    )
    assert lineage.tables == {"menu", "recipe_prices"}
    assert {origin.table for origin in lineage.columns[0]} == {"menu"}


def test_captured_lineage_survives_materialization_and_populates_reports(
    spark, warehouse, inputs
):
    first_table = warehouse.table("first")
    second_table = warehouse.table("second", partition_by="size")
    with capture_lineage(warehouse) as recorder:
        first_table.overwrite(inputs.read("menu").select(F.col("main").alias("course")))
        first_table.overwrite(
            materialize(inputs.read("menu").select(F.col("app").alias("course")))
        )
        second_table.overwrite(
            first_table.read().withColumn("size", F.least(F.length("course"), F.lit(2)))
        )
        second_table.read().select("size").write.saveAsTable("traced_sizes")
        with stopped("failed"):
            warehouse.table("failed").overwrite(first_table.read())
    warehouse.table("unwatched").overwrite(first_table.read())

    log_df = recorder.edges()
    assert_same_rows(
        edges.column_edges(log_df).drop("runs"),
        [
            ("menu", "main", "first", "course", False),
            ("menu", "app", "first", "course", True),
            ("first", "course", "second", "course", True),
            ("first", "course", "second", "size", True),
            ("second", "size", "spark_catalog.default.traced_sizes", "size", True),
        ],
    )
    assert reach.table_closure(log_df).count() == 6
    assert ColumnTracer().trace(spark.table("traced_sizes")).tables == {
        "spark_catalog.default.traced_sizes"
    }


def test_captures_sql_statement_lineage(spark, warehouse, inputs):
    with capture_lineage(warehouse) as recorder:
        spark.sql(
            "CREATE TABLE meals USING parquet AS SELECT recipe_id, app || main AS courses FROM m"
        )
        spark.sql(
            "INSERT INTO meals (courses) WITH q AS (SELECT * FROM p) SELECT sha1(string(price)) FROM q"
        )
        assert spark.sql("SELECT * FROM meals").columns == ["recipe_id", "courses"]
    meals_table = "spark_catalog.default.meals"
    assert_same_rows(
        recorder.edges().select(*edges.COLUMN_EDGE, "transform_kind").dropna(),
        [
            ("menu", "recipe_id", meals_table, "recipe_id", "COPY"),
            ("menu", "app", meals_table, "courses", "EXPR"),
            ("menu", "main", meals_table, "courses", "EXPR"),
            ("recipe_prices", "price", meals_table, "courses", "HASH"),
        ],
    )


def test_captures_dataframe_writes_and_restores_patched_methods(
    spark, warehouse, inputs, tmp_path
):
    original_methods = SparkSession.sql, DataFrameWriter.saveAsTable
    paths = [str(tmp_path / name) for name in ("starters", "mains")]
    with capture_lineage(warehouse) as recorder:
        assert recorder.edges().isEmpty()
        inputs.read("menu").selectExpr("app AS dish").write.parquet(paths[0])
        inputs.read("menu").selectExpr("main AS dish").write.format("parquet").save(
            path=paths[1]
        )
        spark.sql("CREATE TABLE dishes (name STRING) USING parquet")
        spark.read.parquet(*paths).write.insertInto("dishes")
    dishes_table = "spark_catalog.default.dishes"
    assert_same_rows(
        recorder.edges().select(edges.COLUMN_EDGE).dropna(),
        [
            ("menu", "app", "starters", "dish"),
            ("menu", "main", "mains", "dish"),
            ("starters", "dish", dishes_table, "name"),
            ("mains", "dish", dishes_table, "name"),
        ],
    )
    assert (SparkSession.sql, DataFrameWriter.saveAsTable) == original_methods


def test_captures_write_to_only_on_success(warehouse, inputs):
    original_methods = DataFrameWriterV2.__init__, DataFrameWriterV2.create
    with capture_lineage(warehouse) as recorder:
        inputs.read("menu").selectExpr("sha1(main) AS dish").writeTo(
            "secret_dishes"
        ).using("parquet").create()
        with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
            inputs.read("menu").selectExpr("app AS dish").writeTo(
                "secret_dishes"
            ).using("parquet").create()
    assert_same_rows(
        recorder.edges()
        .select(*edges.COLUMN_EDGE, "transform_kind", "target_rows")
        .dropna(),
        [
            (
                "menu",
                "main",
                "spark_catalog.default.secret_dishes",
                "dish",
                "HASH",
                inputs.read("menu").count(),
            )
        ],
    )
    assert (DataFrameWriterV2.__init__, DataFrameWriterV2.create) == original_methods


def test_captures_streaming_lineage(warehouse, inputs):
    with capture_lineage(warehouse) as recorder:
        maintain_request_totals(warehouse, inputs.stream("audit_events"))
    denied_edges_df = (
        recorder.edges()
        .filter("target_column = 'denied'")
        .select(*edges.COLUMN_EDGE, "transform_kind")
    )
    assert_same_rows(
        denied_edges_df,
        [("audit_events", "response", "table_request_totals", "denied", "AGG")],
    )


def test_lineage_is_unchanged_on_large_data_code_paths(spark, test_data, request):
    data_dir = str(test_data / "sf0.001")
    captured_edges = (
        jobs.lineage_capture_any_job(spark, data_dir).drop("target_rows").collect()
    )
    assert (
        "customers",
        "customer_email",
        "customers_masked",
        "customer_email",
        "HASH",
    ) in captured_edges
    assert (
        "analyst_permissions",
        "gdpr_filter",
        "analyst_exposure",
        "masked_customers",
        "AGG",
    ) in captured_edges
    assert ("customers", None, "analyst_exposure", None, None) in captured_edges
    assert "address" not in {row.source_column for row in captured_edges}

    request.getfixturevalue("nothing_is_small")
    assert_same_rows(
        jobs.lineage_capture_any_job(spark, data_dir).drop("target_rows"),
        captured_edges,
    )


def test_dinner_rerun_does_not_duplicate_edges(spark, warehouse, test_data):
    results = [
        jobs.dinner_lineage_record(spark, str(test_data / "sf0.001"), warehouse.root)
        for _ in range(2)
    ]
    assert results[1].count() == 9
    assert_same_rows(*results)


def test_dinner_rerun_refreshes_menu_and_prices_but_not_dinners(spark, warehouse):
    def run_pipeline(main: str, price: float):
        source_df = make_df(
            spark,
            "desert string, main string, app string, recipe_id int",
            [("Pie", main, "Soup", 1)],
        )
        menu_df = dinners.reload_menu(warehouse, source_df).read()
        prices_df = make_df(spark, "recipe_prices", [(0, 9.0), (1, price)])
        return (
            menu_df,
            dinners.build_dinner_prices(warehouse, menu_df, prices_df).read(),
        )

    run_pipeline("Stew", 1.5)
    menu_df, dinner_prices_df = run_pipeline("Roast", 2.5)
    assert_same_rows(menu_df, [(1, "Soup", "Roast", "Pie")])
    assert_same_rows(dinner_prices_df, [(1, "Soup + Stew + Pie", 2.5)])


def test_generated_prices(spark, test_data):
    data_dir = test_data / "sf0.01"
    generated_df = jobs.prices_generate(spark, str(data_dir))
    recipe_ids = run_sql(
        data_dir, "SELECT DISTINCT recipe_id FROM menu WHERE recipe_id NOTNULL"
    ).fetchall()
    assert_same_rows(generated_df.select("recipe_id"), recipe_ids)
    prices = [row.price for row in generated_df.collect()]
    assert all(0 <= price <= 10 and price == round(price, 2) for price in prices)
    assert statistics.quantiles(prices) == pytest.approx([2.5, 5, 7.5], abs=0.4)
    assert_same_rows(
        dinners.generate_prices(
            Inputs(spark, str(data_dir)).read("menu").repartition(5)
        ),
        generated_df,
    )


def test_generates_one_seed_dependent_price_per_recipe(spark):
    menu_df = make_df(
        spark,
        "menu",
        [{"recipe_id": recipe_id} for recipe_id in (1, 1, None, -(2**63))],
    )
    first_rows, second_rows = (
        sorted(dinners.generate_prices(menu_df, seed).collect()) for seed in (1, 2)
    )
    assert (
        [row.recipe_id for row in first_rows]
        == [row.recipe_id for row in second_rows]
        == [-(2**63), 1]
    )
    assert first_rows != second_rows


def test_only_non_service_reads_mark_upstream_tables_as_used(spark):
    pairs = [
        ("raw", "clean"),
        ("clean", "report"),
        ("clean", "loop a"),
        ("loop a", "loop b"),
        ("loop b", "loop a"),
    ]
    log_rows = [
        {"run_id": 1, "source_table": src, "target_table": dst}
        for src, dst in [(None, "raw"), *pairs]
    ]
    events = [
        make_event(1, 0, table="report", user_identity=None),
        make_event(
            2,
            0,
            table="loop a",
            user_identity={"email": "job@x", "subject_kind": "service"},
        ),
        make_event(3, 0, table="loop b", status=403),
    ]
    unread_df = reach.find_unread_tables(
        make_df(spark, "lineage_log", log_rows), make_df(spark, "audit_events", events)
    )
    assert_same_rows(
        unread_df.select("table_name", "runs"), [("loop a", 1), ("loop b", 1)]
    )


def test_infers_read_to_write_edges_within_inclusive_ten_minute_window(spark):
    read_times = {
        "same time": 900_000,
        "limit": 300_000,
        "too early": 299_999,
        "too late": 900_001,
        "target": 899_999,
    }
    events = [
        make_event(n, ms, table=name, session_id="s")
        for n, (name, ms) in enumerate(read_times.items())
    ]
    events += [
        make_event(9, 900_000, table="target", operation="READ_WRITE", session_id="s")
    ] * 2
    inferred_df = suggestions.infer_edges_from_sessions(
        make_df(spark, "audit_events", events), make_df(spark, "lineage_log", [])
    )
    assert_same_rows(
        inferred_df,
        [("same time", "target", 1, 1, False), ("limit", "target", 1, 1, False)],
    )
