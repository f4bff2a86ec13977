"""Resolve Hadoop URIs to PyArrow file systems for use inside Spark tasks."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
