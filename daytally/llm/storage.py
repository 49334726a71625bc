"""Files that tasks write and read themselves, on any shared file system that Arrow can reach."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """The name and the stream of a new file in a folder.

    Every attempt of a task draws a name of its own. Only attempts that succeed report theirs, so a
    reader who follows the reported names never sees a partial or a repeated file.
    """
    files, folder = fs.FileSystem.from_uri(folder_uri)
    files.create_dir(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    with files.open_output_stream(f"{folder}/{name}", compression=None) as stream:
        yield name, stream


def open_file(uri: str) -> pa.NativeFile:
    files, path = fs.FileSystem.from_uri(uri)
    return files.open_input_file(path)


def map_file(uri: str) -> pa.Buffer:
    """A file's bytes: memory-mapped from a mounted file system, fetched from any other."""
    files, path = fs.FileSystem.from_uri(uri)
    is_mounted = isinstance(files, fs.LocalFileSystem)
    with pa.memory_map(path) if is_mounted else files.open_input_file(path) as file:
        return file.read_buffer()
