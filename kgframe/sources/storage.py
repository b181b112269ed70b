"""Committed snapshots on any Hadoop-compatible file system.

A table that must be replaced on rerun, or a model checkpoint that must never
be read half-written, is written into a new folder and then marked complete by
a small commit record written last.  Readers take the newest committed folder
and ignore anything without a record, so an interrupted write is never seen
and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_FILE = "_COMMITTED.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file through the Hadoop file system API."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def commit(spark: SparkSession, folder: str, meta: dict) -> None:
    """Mark ``folder`` complete.  Call only after all of its data is written."""
    write_text_file(spark, f"{folder.rstrip('/')}/{COMMIT_FILE}", json.dumps(meta, sort_keys=True))


def committed_meta(spark: SparkSession, folder: str) -> dict | None:
    text = read_text_file(spark, f"{folder.rstrip('/')}/{COMMIT_FILE}")
    return json.loads(text) if text else None


def new_snapshot_name() -> str:
    """Folder name that sorts by creation time and never collides."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"snapshot={time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet",
                   meta: dict | None = None) -> str:
    """Write ``df`` as a new snapshot under ``root`` and commit it; returns the snapshot folder."""
    folder = f"{root.rstrip('/')}/{new_snapshot_name()}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    commit(df.sparkSession, folder, dict(meta or {}, written_at=time.time()))
    return folder


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest committed snapshot folder under ``root``, or None."""
    names = sorted((n for n in list_dirs(spark, root) if n.startswith("snapshot=")), reverse=True)
    for name in names:
        folder = f"{root.rstrip('/')}/{name}"
        if committed_meta(spark, folder) is not None:
            return folder
    return None


def read_latest_snapshot(spark: SparkSession, root: str, schema: StructType | None = None,
                         fmt: str = "parquet") -> DataFrame | None:
    folder = latest_snapshot(spark, root)
    if folder is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)
