"""Small file-system queries through Hadoop's FileSystem (any URI scheme).

Only metadata is touched here -- existence and folder listings -- never data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries directly under a folder ([] if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath))


def size_and_mtime(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Qualified path, total size in bytes and modification time of a path."""
    fs, hpath = _fs_and_path(spark, path)
    status = fs.getFileStatus(hpath)
    size = fs.getContentSummary(hpath).getLength()
    return str(fs.makeQualified(hpath).toString()), int(size), int(status.getModificationTime())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``: written to a hidden temporary name, then
    renamed, so readers see the whole file or nothing.  Fails if it exists."""
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), "." + target.getName() + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
