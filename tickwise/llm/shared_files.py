"""Files that tasks write to and read from the folder shared by all executors.

Every attempt of a task writes a file under a name of its own and returns the
path as a row, so only the files of attempts that Spark accepted are ever
listed, and a repeated or lost attempt cannot damage another's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_new_file(folder: str, name: str, parts: Iterable[bytes]) -> str:
    """Write the parts to a new file whose name starts with ``name``; returns its path."""
    system, place = _file_system(folder)
    system.create_dir(place, recursive=True)
    file = f"{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(f"{place}/{file}") as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{file}"


def open_file(path: str) -> pa.NativeFile:
    """A file open for reads at any place; memory-mapped where the store is a file system."""
    system, place = _file_system(path)
    return pa.memory_map(place) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place)


def read_all(path: str) -> pa.Buffer:
    with open_file(path) as file:
        return file.read_buffer()


def read_parquet(folder: str) -> pa.Table:
    """A small table that Spark wrote to a folder."""
    system, place = _file_system(folder)
    files = [one for one in system.get_file_info(fs.FileSelector(place)) if one.path.endswith(".parquet")]
    return pa.concat_tables([pq.ParquetFile(system.open_input_file(one.path)).read() for one in files])


def remove_file(path: str) -> None:
    """Delete a file that ``write_new_file`` made for the calling task alone."""
    system, place = _file_system(path)
    system.delete_file(place)
