"""Format job fields for the dashboard and the status service."""

from parqline.functions.times import format_utc
from parqline.model import COMPLETED, FAILED, PENDING, RUNNING

# Dashboard color for each status, with a default for unknown statuses.
STATUS_COLORS = {
    PENDING: "#ffa500",
    RUNNING: "#007bff",
    COMPLETED: "#28a745",
    FAILED: "#dc3545",
}
DEFAULT_STATUS_COLOR = "#6c757d"


def status_color(status: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN '{color}'" for name, color in STATUS_COLORS.items()
    )
    return f"CASE {status} {cases} ELSE '{DEFAULT_STATUS_COLOR}' END"


def format_megabytes(size_bytes: str) -> str:
    """Convert bytes to MB with two decimal places, rounding half away from zero."""
    return f"CAST(CAST({size_bytes} AS DECIMAL(19,0)) / 1048576 AS DECIMAL(18,2))"


def format_display_time(timestamp: str) -> str:
    """Like `3/7/2025, 1:05:09 PM`, in UTC."""
    return format_utc(timestamp, "M/d/yyyy, h:mm:ss a")


def format_iso_time(timestamp: str, fraction_digits: int = 3) -> str:
    """Like `2025-03-07T13:05:09.120Z`."""
    return format_utc(timestamp, f"yyyy-MM-dd'T'HH:mm:ss.{'S' * fraction_digits}'Z'")


def preview_text(lines: str, record_count: str, max_lines: int) -> str:
    """Join the preview lines and append a footer. Previews shorter than `max_lines` keep their trailing newline."""
    body = rf"array_join(if(size({lines}) < {max_lines}, array_append({lines}, ''), {lines}), '\n')"
    total = f"coalesce(string({record_count}), 'undefined')"
    return rf"concat({body}, '\n\n... (showing first {max_lines} records out of ', {total}, ' total records)')"
