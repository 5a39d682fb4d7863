"""UTC date and time expressions. Unlike Spark's built-in functions, these ignore the session time zone."""

from parqline.functions.sql import options

_ISO_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)


def _floor_seconds(timestamp: str, interval_seconds: int) -> str:
    return f"(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {interval_seconds}))"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate `timestamp` to the start of its UTC hour."""
    return f"timestamp_seconds({_floor_seconds(timestamp, 3600)})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({_floor_seconds(timestamp, 86400)} DIV 86400 AS INT))"


def format_utc(timestamp: str, pattern: str) -> str:
    """Format `timestamp` in UTC. Uses `to_json` because `date_format` has no time zone argument."""
    as_json = f"to_json(array({timestamp}), {options({'timestampFormat': pattern, 'timeZone': 'UTC'})})"
    return f"""CASE WHEN {timestamp} IS NOT NULL THEN btrim({as_json}, '["]') END"""


def seconds_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def add_seconds(timestamp: str, seconds: str | int) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * 1000000L)"


def parse_timestamp_ntz(value: str) -> str:
    """Parse an ISO 8601 string without a time zone as TIMESTAMP_NTZ. Return null for invalid input."""
    return rf"CASE WHEN {value} RLIKE r'^{_ISO_TIME}\z' THEN try_cast({value} AS TIMESTAMP_NTZ) END"


def parse_utc(value: str) -> str:
    """Parse an ISO 8601 string with an optional `Z` suffix as a UTC timestamp. Return null for invalid input."""
    utc_string = f"concat(replace({value}, 'Z'), 'Z')"
    return rf"CASE WHEN {value} RLIKE r'^{_ISO_TIME}Z?\z' THEN try_cast({utc_string} AS TIMESTAMP_LTZ) END"
