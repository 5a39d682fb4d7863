"""The vocabulary of the conversion service: statuses, limits and the shape of a job."""

PENDING = "PENDING"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

IS_PENDING = f"status = '{PENDING}'"
IS_RUNNING = f"status = '{RUNNING}'"
IS_COMPLETED = f"status = '{COMPLETED}'"
IS_FAILED = f"status = '{FAILED}'"
IS_OUTCOME = f"status IN ('{COMPLETED}', '{FAILED}')"
HAS_OUTPUT_KEY = "output_key != ''"
HAS_COMPLETED_OUTPUT = f"{IS_COMPLETED} AND {HAS_OUTPUT_KEY}"

RUN_TIMEOUT_SECONDS = 3600
UPLOAD_URL_TTL_SECONDS = 3600

# What a write can set on a job, with the type of each attribute.
JOB_ATTRIBUTES = {
    "file_name": "string",
    "status": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "input_key": "string",
    "file_size": "bigint",
    "run_id": "string",
    "output_key": "string",
    "error_message": "string",
    "record_count": "bigint",
}

# One write to the job store. `seq` orders a job's writes; a null attribute is one it left alone.
EVENT_COLUMNS = {
    "job_id": "string",
    "seq": "bigint",
    "event_at": "timestamp",
    **JOB_ATTRIBUTES,
}

# The columns that say where a record lies. All others are its payload.
RECORD_POSITION_COLUMNS = ("input_key", "row_no")


def payload_columns(columns: list[str]) -> list[str]:
    """The columns of a table of records that came from the uploaded files."""
    return [name for name in columns if name not in RECORD_POSITION_COLUMNS]
