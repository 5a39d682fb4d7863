"""Parse and serialize key-value job store exports, whose items look like `{"fileSize":{"N":"4711"}}`."""

from pyspark.sql import DataFrame

from parqline.functions.display import format_iso_time
from parqline.functions.json_parsing import (
    as_string,
    get_nested_member,
    get_member,
    parse_members,
)
from parqline.functions.sql import pushdown_barrier
from parqline.functions.times import parse_utc
from parqline.model import JOB_ATTRIBUTES

# Maps each job attribute to its name in an exported item.
ITEM_ATTRIBUTE_NAMES = {
    "file_name": "fileName",
    "status": "status",
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "input_key": "inputS3Key",
    "file_size": "fileSize",
    "run_id": "glueJobRunId",
    "output_key": "outputS3Key",
    "error_message": "errorMessage",
    "record_count": "recordCount",
}


def parse_job_items(items: DataFrame) -> DataFrame:
    """Parse each `(job_id, item)` row into a job record.

    An item that is not a JSON object is flagged as `malformed` and preserved in `raw_item`. A missing,
    mistyped or invalid attribute becomes null without affecting the others. Timestamps are treated
    as UTC, with or without an explicit time zone.
    """
    parsed = items.selectExpr(
        "job_id",
        "item",
        pushdown_barrier(
            parse_members("item", ITEM_ATTRIBUTE_NAMES.values()), "members"
        ),
    )
    raw_attributes = parsed.selectExpr(
        "job_id",
        *(
            f"{get_nested_member(get_member('members', ITEM_ATTRIBUTE_NAMES[name]), _type_tag(data_type))} AS {name}"
            for name, data_type in JOB_ATTRIBUTES.items()
        ),
        "members IS NULL AS malformed",
        "CASE WHEN members IS NULL THEN item END AS raw_item",
    )
    value_exprs = (
        f"{_parse_attribute_value(as_string(name), data_type)} AS {name}"
        for name, data_type in JOB_ATTRIBUTES.items()
    )
    return raw_attributes.selectExpr("job_id", *value_exprs, "malformed", "raw_item")


def format_job_items(jobs: DataFrame) -> DataFrame:
    """Serialize each job as `(job_id, item)`, omitting null attributes. Round-trips through `parse_job_items`."""
    members = ["struct(job_id AS S) AS jobId"]
    for name, data_type in JOB_ATTRIBUTES.items():
        value = (
            format_iso_time(name, fraction_digits=6)
            if data_type == "timestamp"
            else f"string({name})"
        )
        members.append(
            f"if({name} IS NULL, NULL, struct({value} AS {_type_tag(data_type)})) AS {ITEM_ATTRIBUTE_NAMES[name]}"
        )
    return jobs.selectExpr(
        "job_id",
        f"to_json(struct({', '.join(members)}), map('ignoreNullFields', 'true')) AS item",
    )


def _type_tag(data_type: str) -> str:
    return "N" if data_type == "bigint" else "S"


def _parse_attribute_value(value: str, data_type: str) -> str:
    if data_type == "bigint":
        return rf"CASE WHEN {value} RLIKE r'^-?[0-9]+\z' THEN try_cast({value} AS BIGINT) END"
    return parse_utc(value) if data_type == "timestamp" else value
