"""File access from Spark tasks, where Arrow is available but the Hadoop API is not."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs

from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    path = re.sub(r"^file:(//)?", "", uri)
    return (
        fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
        if "://" in path
        else (fs.LocalFileSystem(), path)
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def list_entries(folder: str) -> list[fs.FileInfo]:
    """What lies directly in a folder; nothing if it does not exist."""
    file_system, path = resolve_file_system(folder)
    return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
