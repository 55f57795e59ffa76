"""Binary files in shared storage, written and read by tasks."""

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def open_new(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file below ``folder`` with a name that no other attempt of a task uses.

    A file counts once the task's result names it. Files of lost or repeated
    attempts are never read.
    """
    part = TaskContext.get().partitionId()
    path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(inner, compression=None)


def open_existing(path: str):
    """A stored file, opened for reading at any position."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def task_per_file(files: DataFrame) -> DataFrame:
    """Deal rows with distinct ``path`` to a task each.

    The number of tasks is explicit, because Spark joins partitions by their
    size, and rows that name large files are small.
    """
    return files.repartitionByRange(max(1, files.count()), "path")
