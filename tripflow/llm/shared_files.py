"""Binary files that tasks write to, and read from, the shared work folder."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs


def place(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared location such as ``hdfs://``, ``s3://`` or ``file:``."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """Location of, and stream into, a file that no other task attempt writes.

    A task that is run again after a lost executor writes another file; only
    the names that successful tasks return are ever read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = place(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """Random access to a file written by :func:`new_file`."""
    system, path = place(uri)
    return system.open_input_file(path)
