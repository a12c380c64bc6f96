"""Files that tasks write and read themselves, on any store that Arrow reaches."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

#: Files that one task reads, about.
FILES_PER_TASK = 2


def write_new(folder: str, name: str, content: list[bytes]) -> str:
    """Write a file under a name that no other attempt of the task uses; its location.

    A repeated task leaves its first file behind unread, so readers go by the
    list of locations that the finished job returns, not by the folder.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    file = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{file}") as out:
        for part in content:
            out.write(part)
    return f"{folder}/{file}"


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(location)
    return store.open_input_file(path)


def spread_files(files: DataFrame) -> DataFrame:
    """A short list of large files, dealt out so that no task gets more than a few.

    Without a fixed number of tasks Spark would merge so small a table into one."""
    return files.repartition(max(1, -(-files.count() // FILES_PER_TASK)))
