"""Executor-side file I/O on shared storage, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

BUFFER_BYTES = 1 << 20


def get_part_file_name(extension: str) -> str:
    """Return the part file name for the current task. The name is stable across task retries."""
    return f"part-{TaskContext.get().partitionId():06d}{extension}"


@contextmanager
def creating(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    file_system, path = _resolve_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop omits percent-encoding and uses ``s3a`` for S3."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
