"""Audit and aggregate the object listings of the input and output stores."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from parqline.functions.keys import ancestor_folders, is_parquet_name, last_segment
from parqline.functions.sql import exact_sum, instant, aliased_columns
from parqline.functions.times import add_seconds
from parqline.model import IS_COMPLETED, UPLOAD_URL_TTL_SECONDS
from parqline.operators.outputs import join_output_objects
from parqline.operators.skew import lookup_join, materialize_if_large

# A Parquet file ends with these four magic bytes.
IS_READABLE = "(magic <=> 'PAR1')"


def file_manifest(objects: DataFrame) -> DataFrame:
    """Return each listed file's `path`, `file_name` and `file_size`, and whether its name is `accepted`."""
    files = objects.selectExpr(
        "object_key AS path",
        f"{last_segment('object_key')} AS file_name",
        "size_bytes AS file_size",
    )
    return files.selectExpr("*", f"{is_parquet_name('file_name')} AS accepted")


def accepted_files(files: DataFrame) -> DataFrame:
    """Return the rows whose `file_name` is valid for registration."""
    return files.filter(is_parquet_name("file_name"))


def count_records(input_objects: DataFrame, *record_tables: DataFrame) -> DataFrame:
    """Return the exact record count of each readable upload, with 0 for empty uploads."""
    keys = reduce(
        DataFrame.union, (records.select("input_key") for records in record_tables)
    )
    counts = keys.groupBy("input_key").agg(*aliased_columns(record_count="count(1)"))
    readable = input_objects.filter(IS_READABLE).select("input_key", "size_bytes")
    return readable.join(counts, "input_key", "left").fillna(0, ["record_count"])


def audit_uploads(
    jobs: DataFrame, input_objects: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Report the first `finding` that blocks conversion, or `ok`, for each job that is not COMPLETED."""
    is_upload_url_valid = (
        f"{add_seconds('created_at', UPLOAD_URL_TTL_SECONDS)} > {instant(now)}"
    )
    finding_expr = f"""CASE
        WHEN input_key IS NULL THEN 'no_input_key'
        WHEN size_bytes IS NULL AND {is_upload_url_valid} THEN 'awaiting_upload'
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN size_bytes = 0 THEN 'zero_bytes'
        WHEN size_bytes != file_size THEN 'size_mismatch'
        WHEN NOT {IS_READABLE} THEN 'not_parquet'
        ELSE 'ok' END"""
    unfinished = jobs.filter(f"NOT {IS_COMPLETED}").select(
        "job_id", "status", "input_key", "file_size", "created_at"
    )
    materialized = materialize_if_large(unfinished, "unfinished")
    uploads = lookup_join(
        materialized, input_objects, ["input_key"], "left", spread_by="job_id"
    )
    return uploads.selectExpr(
        "job_id",
        "status",
        "input_key",
        "file_size",
        "size_bytes",
        f"{finding_expr} AS finding",
    )


def duplicate_uploads(input_objects: DataFrame) -> DataFrame:
    """Find duplicate files by checksum and size, marking the earliest in each group as the original."""
    content_keys = ["checksum", "size_bytes"]
    files = input_objects.filter("size_bytes > 0 AND checksum != ''")
    groups = files.groupBy(*content_keys).agg(
        *aliased_columns(
            original_key="min(struct(modified_at, input_key)).input_key",
            copies="count(1)",
        )
    )
    return lookup_join(
        files.select("input_key", *content_keys),
        groups.filter("copies > 1"),
        content_keys,
    ).selectExpr(
        "input_key",
        "size_bytes",
        "original_key",
        "copies",
        "input_key = original_key AS is_original",
    )


def orphan_objects(
    jobs: DataFrame, input_objects: DataFrame, output_objects: DataFrame
) -> DataFrame:
    """Return the objects in either store that no job of any status references. Nothing is deleted."""
    referenced_outputs = join_output_objects(
        jobs.select("output_key").distinct(), output_objects.select("object_key")
    )
    return union_store_listings(
        input_objects.join(
            jobs.select("input_key").distinct(), "input_key", "left_anti"
        ),
        output_objects.join(referenced_outputs, "object_key", "left_anti"),
    )


def union_store_listings(
    input_objects: DataFrame, output_objects: DataFrame
) -> DataFrame:
    """Union the input and output listings, tagging each row with its `store`."""
    inputs = input_objects.selectExpr(
        "'input' AS store", "input_key AS object_key", "size_bytes", "modified_at"
    )
    return inputs.union(
        output_objects.selectExpr(
            "'output' AS store", "object_key", "size_bytes", "modified_at"
        )
    )


def folder_usage(objects: DataFrame) -> DataFrame:
    """Return recursive object and byte totals for every folder in each `store`. The root is the empty string."""
    folders_expr = f"array_prepend(transform({ancestor_folders('object_key')}, above -> concat(above, '/')), '')"
    return (
        objects.selectExpr(
            "store", f"explode({folders_expr}) AS folder", "size_bytes", "modified_at"
        )
        .groupBy("store", "folder")
        .agg(
            *aliased_columns(
                object_count="count(1)",
                total_bytes=exact_sum("size_bytes"),
                newest_at="max(modified_at)",
            )
        )
    )
