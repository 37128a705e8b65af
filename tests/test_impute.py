"""Mode imputation: null counts as a value, ties go to the smallest value."""

from pyspark.sql import functions as F

from shopfuse.operators.impute import impute_mode, value_counts


def _fill(spark, values):
    df = spark.createDataFrame([(i, "d", v) for i, v in enumerate(values)], "id int, g string, c string")
    out = impute_mode(df, ["c"], ["g"]).orderBy("id")
    return [r.c for r in out.collect()]


def test_fill_with_top_value(spark):
    assert _fill(spark, ["a", "a", "b", None]) == ["a", "a", "b", "a"]


def test_null_is_the_mode(spark):
    assert _fill(spark, ["a", None, None]) == ["a", None, None]


def test_null_ties_with_top_value(spark):
    assert _fill(spark, ["a", None]) == ["a", None]


def test_ties_take_smallest_value(spark):
    assert _fill(spark, ["b", "b", "a", "a", None]) == ["b", "b", "a", "a", "a"]


def test_all_null_column(spark):
    assert _fill(spark, [None, None]) == [None, None]


def test_value_counts_keep_null(spark):
    df = spark.createDataFrame([("x",), (None,), (None,)], "c string")
    got = {(r.value, r.rows) for r in value_counts(df, ["c"]).collect()}
    assert got == {("x", 1), (None, 2)}


def test_constant_fill_domains_and_preview(spark):
    from shopfuse.operators.impute import distinct_values, impute_constant, preview
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.0), (3, "a", 3.0)], "id int, s string, x double")
    assert [r.s for r in impute_constant(df, "unknown").orderBy("id").collect()] == ["a", "unknown", "a"]
    got = {(r.column_name, r.value) for r in distinct_values(df, ["s", "x"]).collect()}
    assert got == {("s", "a"), ("s", None), ("x", None), ("x", "3.0")}
    assert [r.id for r in preview(df, 2, ["id"]).collect()] == [1, 2]


def test_merge_statement_is_null_safe():
    from shopfuse.sources.jdbc import merge_statement
    sql = merge_statement("served", "served_staging", ["name", "cpu"], ["price"], ["color"])
    assert '(t."name" = s."name" OR (t."name" IS NULL AND s."name" IS NULL))' in sql
    assert 'UPDATE SET "price" = s."price"' in sql and '"color"' in sql.split("INSERT")[1]
