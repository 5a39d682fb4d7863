"""File access by literal path, usable inside Spark tasks.

Spark's file sources treat ``[ ] { } *`` as glob characters, skip names that start with ``_`` or ``.``
and generate their own output file names. Uploads can have arbitrary names and exports need exact
ones, so these operations use PyArrow filesystems. Paths follow Spark's format:
an optional ``scheme://authority`` followed by a path that is not URL-encoded.
"""

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

URI_PREFIX_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*)|(?=/))"
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LOCAL = fs.LocalFileSystem()
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` to a PyArrow filesystem and a path within it."""
    uri_match = URI_PREFIX_PATTERN.match(path)
    bare_path = path[uri_match.end() :] if uri_match else path
    if not uri_match or uri_match["scheme"] == "file":
        return _LOCAL, bare_path
    uri = f"{_ARROW_SCHEMES.get(uri_match['scheme'], uri_match['scheme'])}://{uri_match['authority'] or ''}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
    filesystem, base_path = _filesystem_cache[uri]
    return filesystem, base_path.rstrip("/") + bare_path


def get_file_info(path: str) -> fs.FileInfo:
    """Return the type, size and modification time of `path`."""
    filesystem, fs_path = locate(path)
    return filesystem.get_file_info(fs_path)


def list_folder(folder: str) -> list[fs.FileInfo]:
    """List the files and subdirectories of `folder`, non-recursively."""
    filesystem, fs_path = locate(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def create_folder(path: str) -> None:
    filesystem, fs_path = locate(path)
    filesystem.create_dir(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so failed or retried tasks never expose partial output."""
    filesystem, fs_path = locate(path)
    temp_path = f"{posixpath.dirname(fs_path)}/.{uuid.uuid4().hex}.tmp"
    try:
        with _open_output_stream(filesystem, temp_path) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def copy_file(source: str, target: str) -> int:
    """Copy a file, possibly across filesystems, and return its size in bytes."""
    with open_file(source) as source_file, create_file(target) as target_file:
        shutil.copyfileobj(source_file, target_file, 1 << 20)
        return source_file.size()


def move_file(source: str, target: str) -> None:
    """Move a file within one filesystem. Idempotent: repeating a completed move is a no-op."""
    filesystem, source_path = locate(source)
    _, target_path = locate(target)
    filesystem.create_dir(posixpath.dirname(target_path))
    try:
        filesystem.move(source_path, target_path)
    except OSError:
        if get_file_info(source).is_file or not get_file_info(target).is_file:
            raise


def _open_output_stream(filesystem: fs.FileSystem, fs_path: str) -> pa.NativeFile:
    """Open an output stream. The parent directory usually exists, so create it only if the first attempt fails."""
    try:
        return filesystem.open_output_stream(fs_path, compression=None)
    except OSError:
        filesystem.create_dir(posixpath.dirname(fs_path))
        return filesystem.open_output_stream(fs_path, compression=None)
