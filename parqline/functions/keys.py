"""SQL expressions for file names and object storage keys."""

from parqline.functions.sql import text

_MAX_NAME_BYTES = 255


def upload_key(job_id: str, file_name: str) -> str:
    """Build the storage key for a job's upload."""
    return f"concat('uploads/', {job_id}, '/', {file_name})"


def output_key(job_id: str) -> str:
    """Build the key of the folder containing a job's JSON Lines part files."""
    return f"concat('output/', {job_id}, '/output.json')"


def is_parquet_name(file_name: str) -> str:
    """Check for the `.parquet` extension required for uploads. Case-sensitive; null names are rejected."""
    return f"coalesce(endswith({file_name}, '.parquet'), false)"


def download_name(file_name: str) -> str:
    """Derive the download name by replacing the first `.parquet` in the input file name with `.json`."""
    return rf"regexp_replace({file_name}, r'(?s)\A(.*?)\.parquet', '$1.json')"


def last_segment(key: str) -> str:
    return f"substring_index({key}, '/', -1)"


def parent_folder(key: str) -> str:
    """Return `key` up to and including its last slash, or an empty string if it has none."""
    return f"left({key}, length({key}) - length({last_segment(key)}))"


def ancestor_folders(key: str) -> str:
    """Return all ancestor folders of `key` without trailing slashes, e.g. `[a, a/b]` for `a/b/c`.

    Exploding the result turns a folder prefix match into an equi-join.
    """
    depth = f"octet_length({key}) - octet_length(replace({key}, '/'))"
    return f"transform(array_repeat(0, {depth}), (unused, level) -> substring_index({key}, '/', level + 1))"


def is_visible(key: str) -> str:
    """Return false for folder markers and hidden files such as `_SUCCESS` and `.part.crc`."""
    return f"left({last_segment(key)}, 1) NOT IN ('', '_', '.')"


def storage_path(root: str, key: str) -> str:
    """Build the full path for the SQL expression `key` under the literal folder `root`."""
    return f"concat({text(root + '/')}, {relative_path(key)})"


def relative_path(key: str) -> str:
    """Convert `key` to a path relative to the storage root.

    Segments that are invalid on a file system or would allow path traversal are replaced with their
    hash. All other segments are used verbatim.
    """
    is_unsafe = f"part IN ('', '.', '..') OR contains(part, char(0)) OR octet_length(part) > {_MAX_NAME_BYTES}"
    segments = f"transform(split({key}, '/'), part -> if({is_unsafe}, concat('%', sha2(part, 256)), part))"
    return f"array_join({segments}, '/')"


def encode_path_segment(name: str) -> str:
    """Encode a string as a single non-hidden path segment. Distinct inputs produce distinct segments.

    Safe names are unchanged and all others are percent-encoded. Encoded names that exceed the length
    limit are shortened to a hash followed by their suffix.
    """
    is_safe = rf"{name} RLIKE r'^(?![._])[^/\\%:\p{{Cntrl}}]+\z' AND octet_length({name}) <= {_MAX_NAME_BYTES}"
    encoded = f"""CASE left({name}, 1)
        WHEN '' THEN '%'
        WHEN '.' THEN concat('%2E', url_encode(substr({name}, 2)))
        WHEN '_' THEN concat('%5F', url_encode(substr({name}, 2)))
        ELSE url_encode({name}) END"""
    return f"""CASE
        WHEN {is_safe} THEN {name}
        WHEN length({encoded}) <= {_MAX_NAME_BYTES} THEN {encoded}
        ELSE concat('%-', sha2({name}, 256), '-', right({encoded}, 100)) END"""
