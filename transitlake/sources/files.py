"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_system(spark: SparkSession, folder: str):
    """A function that gives Hadoop paths in ``folder``, and the file system it lies in."""
    root, fs = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return lambda name=None: path(root, name) if name else root, fs


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files in ``folder``; none if it is missing."""
    path_of, fs = file_system(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(path_of())] if fs.exists(path_of()) else []


def put_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file, replacing one of that name."""
    path_of, fs = file_system(spark, folder)
    out = fs.create(path_of(name), True)
    out.write(text.encode())
    out.close()


def get_text(spark: SparkSession, folder: str, name: str) -> str:
    """The text of a small file; empty if it is missing."""
    path_of, fs = file_system(spark, folder)
    if not fs.exists(path_of(name)):
        return ""
    stream = fs.open(path_of(name))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """A file stream over a Parquet table given as a folder or as a single file.

    A single file is streamed from its folder with a glob filter on its name.
    """
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def set_modification_times(spark: SparkSession, files: list[str], start_ms: int, step_ms: int = 1000) -> None:
    """Give files increasing modification times in list order.

    A file stream source takes new files oldest first, so this fixes the order
    in which a replay delivers them.
    """
    for i, f in enumerate(files):
        p, fs = _fs(spark, f)
        fs.setTimes(p, start_ms + i * step_ms, -1)

