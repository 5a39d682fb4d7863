"""Compare the schemas of uploaded files. `files` has one row per file, with its `columns`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from parqline.functions.sql import aliased_columns
from parqline.operators.skew import lookup_join


def schema_drift(files: DataFrame) -> DataFrame:
    """Report, per `input_key`, the columns found only in other uploads and how many uploads share its column names.

    Only the list of all column names is sent to every task. It is no larger than the largest possible
    result row, and does not grow with the number of files.
    """
    column_names = files.selectExpr("input_key", "explode_outer(columns.name) AS name")
    uploads = column_names.groupBy("input_key").agg(
        *aliased_columns(names="sort_array(collect_set(name))")
    )
    schema_groups = (
        uploads.groupBy("names")
        .agg(*aliased_columns(same_schema_uploads="count(1)"))
        .withColumn("all_names", column_names.agg(collect_set("name")).scalar())
        .selectExpr(
            "names",
            "array_join(sort_array(array_except(all_names, names)), ',') AS missing_columns",
            "same_schema_uploads",
        )
    )
    return lookup_join(uploads, schema_groups, ["names"]).selectExpr(
        "input_key",
        "size(names) AS column_count",
        "missing_columns",
        "same_schema_uploads",
    )


def type_conflicts(files: DataFrame) -> DataFrame:
    """For columns whose type differs across files, return each type with its file count and an example path."""
    column_types = (
        files.selectExpr("path", "inline(columns) AS (column_name, column_type)")
        .groupBy("column_name", "column_type")
        .agg(*aliased_columns(files="count(1)", example_path="min(path)"))
    )
    return (
        column_types.selectExpr(
            "*", "count(1) OVER (PARTITION BY column_name) AS types"
        )
        .filter("types > 1")
        .drop("types")
    )
