"""File-system metadata operations on the cluster's storage (HDFS, object stores, local).

PySpark has no public Python file-system API, so these go through the Hadoop
``FileSystem`` of the running context, the same one Spark's readers and writers use.
Only metadata is touched here: existence, listings, markers, and removal of folders a
job created itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.isFile(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the entries directly inside ``folder`` (empty when absent)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def set_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Set a file's modification time."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, milliseconds, -1)


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all."""
    fs, p = _fs(spark, path)
    draft = p.suffix(".draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def remove_tree(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(files, total length, newest modification time) of a file, or of all files below a
    folder, to notice when any of them is replaced."""
    fs, p = _fs(spark, path)
    found, length, newest = fs.listFiles(p, True), 0, 0
    count = 0
    while found.hasNext():
        status = found.next()
        count, length = count + 1, length + int(status.getLen())
        newest = max(newest, int(status.getModificationTime()))
    return count, length, newest


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    _, p = _fs(spark, path)
    return p.getParent().toString(), p.getName()
