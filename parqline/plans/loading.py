"""Load JSON text into typed Parquet tables, quarantining invalid records.

The text is parsed once: a single write puts valid records in the `quarantined=false` partition and
invalid records in `quarantined=true`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parqline.operators.job_items import parse_job_items
from parqline.operators.json_checks import parse_records
from parqline.sources.parquet import write_table


class LoadResult(NamedTuple):
    """The persisted valid and quarantined rows, which together account for every input row."""

    table: DataFrame
    quarantine: DataFrame


def import_job_items(items: DataFrame, folder: str) -> LoadResult:
    """Load a job store export as job records, quarantining malformed items with their raw text."""
    stored = write_table(
        parse_job_items(items).withColumnRenamed("malformed", "quarantined"),
        folder,
        "quarantined",
    )
    return LoadResult(
        table=stored.filter("NOT quarantined").drop("raw_item", "quarantined"),
        quarantine=stored.filter("quarantined").select("job_id", "raw_item"),
    )


def load_json_lines(lines: DataFrame, schema: StructType, folder: str) -> LoadResult:
    """Load lines that match `schema` as records, quarantining the rest with their source location and raw text."""
    stored = write_table(parse_records(lines, schema), folder, "quarantined")
    return LoadResult(
        table=stored.filter("NOT quarantined").drop("raw_line", "quarantined"),
        quarantine=stored.filter("quarantined").select(
            "object_key", "line_no", "raw_line"
        ),
    )
