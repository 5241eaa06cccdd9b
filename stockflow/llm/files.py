"""Files that tasks write and read themselves, in any store that PyArrow reaches."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def one_task_each(files: DataFrame) -> DataFrame:
    """A table of paths with one task for each: the paths are small, but not what they name."""
    return files.repartitionByRange(max(1, files.count()), "path")


def write_stream(uri: str):
    store, path = located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def read_file(uri: str):
    store, path = located(uri)
    return store.open_input_file(path)


def read_stream(uri: str):
    store, path = located(uri)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)


def publish(temporary: str, final: str) -> None:
    """Give a finished file its name. Safe to repeat after a lost task."""
    store, source = located(temporary)
    target = located(final)[1]
    if store.get_file_info(source).type == fs.FileType.File:
        store.create_dir(target.rpartition("/")[0], recursive=True)
        store.move(source, target)
    elif store.get_file_info(target).type != fs.FileType.File:
        raise FileNotFoundError(temporary)
