"""Utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively list data files as ``path`` and ``file_path`` (a URI), without opening them."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "_metadata.file_path")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_replaceable(spark: SparkSession, folder: str, prefix: str) -> None:
    """Raise if ``folder`` contains data other than previous output, whose names start with ``prefix``.

    Spark's overwrite deletes the folder's contents, so this guards against a mistyped output path.
    """
    unexpected = [
        name
        for name in list_child_names(spark, folder)
        if not name.startswith((prefix, "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"not overwriting {folder}: it holds other data, such as {unexpected[0]}"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.exists(hadoop_path.getParent()):
        fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def _create_unique_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder in ``parent`` that is deleted on success and retained on failure."""
    folder = _create_unique_folder(spark, parent)
    yield folder
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the Spark application exits."""
    folder = _create_unique_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder
