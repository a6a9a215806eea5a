"""Joins that make many more rows than they read are shared by all partitions, and intermediate rows stay small."""

from datetime import date

from idlescope.operators import columns, forecast, lineage

CATALOG = ["'p' AS table_catalog", "CONCAT('d', id) AS table_schema", "'orders' AS table_name", "CONCAT('c', id % 40) AS column_name"]
USED = ["'p' AS project_id", "CONCAT('d', id) AS dataset_id", "'orders' AS table_id", "CONCAT('c', id % 40) AS column_name",
        "DATE '2024-01-01' AS last_run_date"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def paired(spark):
    return columns.columns_with_last_use(spark.range(400).selectExpr(*CATALOG), spark.range(400).selectExpr(*USED))


def test_pairs_of_columns_and_usages_are_shared_by_all_partitions(spark):
    pairs = paired(spark)
    assert pairs.count() == 4000
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_matches_are_reduced_before_they_are_sorted(spark):
    latest = columns.latest_stale_column(columns.classify_columns(paired(spark), date(2024, 7, 1)))
    assert latest.count() == 400
    plan = plan_of(latest)
    assert "Aggregate" in plan[plan.index("Window"):plan.index("Join")]


def test_catalog_columns_are_dealt_out_before_they_are_compared(spark):
    catalog = spark.range(400).selectExpr(*CATALOG)
    distinct = columns.distinct_columns(catalog.unionByName(catalog))
    assert distinct.count() == 400
    assert "Aggregate" not in plan_of(distinct).split("RepartitionByExpression")[1]


def test_days_of_use_are_dealt_out_before_they_are_compared(spark):
    catalog = spark.range(3).selectExpr("'p' AS project_id", "'d' AS dataset_id", "CONCAT('t_', id) AS table_id")
    log = spark.range(5).selectExpr("'SELECT 1' AS query", "TIMESTAMP_SECONDS(id * 86400) AS start_time",
                                    "ARRAY(NAMED_STRUCT('project_id', 'p', 'dataset_id', 'd', 'table_id', IF(id = 4, 't_1', 't_*'))) AS referenced_tables")
    days = forecast._use_days(log, catalog, date(2024, 1, 1))
    assert {(r.table_id, r.n) for r in days.groupBy("table_id").agg({"day": "count"}).toDF("table_id", "n").collect()} == {
        ("t_0", 4), ("t_1", 5), ("t_2", 4), ("t_*", 4)}
    plan = plan_of(days)
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression") < plan.index("Union")


def test_lineage_rounds_keep_numbers_instead_of_names(spark):
    table = "named_struct('project_id', 'p', 'dataset_id', 'd', 'table_id', CONCAT('t', {}))"
    log = spark.range(4).selectExpr("'DONE' AS state", "CAST(NULL AS STRING) AS error_reason", f"ARRAY({table.format('id')}) AS referenced_tables",
                                    f"{table.format('id + 1')} AS destination_table")
    closure = lineage.lineage_closure(log)
    found = {(r.table_id, r.up_table_id): r.hops for r in closure.collect()}
    assert found == {(f"t{down}", f"t{up}"): down - up for down in range(5) for up in range(down)}
    assert "Join" in plan_of(closure)  # the names come back once, after the last round
