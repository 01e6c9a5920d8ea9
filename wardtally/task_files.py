"""Access shared storage from Python tasks, where the Hadoop FileSystem API is unavailable.

Paths must be fully qualified, as returned by ``files.qualify_path``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem for ``path`` and the path within that filesystem."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def creating(path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file unique to this attempt and rename it to ``path`` on success.

    If another attempt of the same task has already committed the file, the existing file is kept.
    """
    fs, fs_path = resolve_filesystem(path)
    temp_path = f"{dirname(fs_path)}/.{uuid4().hex}.tmp"
    output_stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with output_stream:
            yield output_stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    if fs.get_file_info(fs_path).type == FileType.NotFound:
        fs.move(temp_path, fs_path)
    else:
        fs.delete_file(temp_path)
