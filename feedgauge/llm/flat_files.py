"""Atomic writes and memory-mapped reads of files that tasks access directly on shared storage."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed or retried task leaves no partial output."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir, name = posixpath.split(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def mapped(location: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if the path is local and downloaded from remote storage otherwise."""
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        return file.read_buffer()


def is_local_path(location: str) -> bool:
    """Return whether a location is on a local or mounted filesystem, where files can be memory-mapped."""
    return urlsplit(location).scheme in ("", "file")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if not is_local_path(location):
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    path = location.removeprefix("file://").removeprefix("file:")
    return fs.LocalFileSystem(use_mmap=True), os.path.abspath(path)
