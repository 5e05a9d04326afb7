"""Small file-system helpers over Hadoop's FileSystem API, so that paths work the
same on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible data file."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and status.getLen() > 0:
            return True
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def partition_values(spark: SparkSession, path: str, column: str) -> list:
    """Values of ``column=value`` folders directly under ``path`` (None for the
    NULL folder), from a directory listing only."""
    fs, jpath = _fs(spark, path)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            value = name.split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return out


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file (creating its folder) through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet, creating the folders above it."""
    fs, jsource = _fs(spark, source)
    _, jtarget = _fs(spark, target)
    fs.mkdirs(jtarget.getParent())
    if fs.exists(jtarget) or not fs.rename(jsource, jtarget):
        raise OSError(f"cannot move {source} to {target}")


def siblings(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders beside ``path`` whose names start with ``prefix``, oldest first."""
    fs, jpath = _fs(spark, path)
    parent = jpath.getParent()
    if not fs.exists(parent):
        return []
    found = [s for s in fs.listStatus(parent) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return [s.getPath().toString() for s in sorted(found, key=lambda s: s.getModificationTime())]
