"""Writing tables, archives and rejects on a shared file system.

Paths may be any Hadoop file-system URI.  Directory operations go through
the Hadoop ``FileSystem`` of the session, so they behave the same on a
cluster store as on a local disk.

* ``publish`` writes a complete new version of a table, then switches a
  small pointer file to it: readers see the old version or the new one,
  never a half-written table.
* ``write_batch`` writes one micro-batch's rows as a new folder under
  its batch id; readers take the last write per key, so a replayed batch
  changes nothing.
* ``replace_batches`` puts one compacted folder in the place of many batch
  folders; readers take it and the batches written since.
* ``append_avro`` adds new Avro container files to an archive; earlier
  files are never touched.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

#: Avro schema of archived trades: the wire trade record (c, p, s, t, v)
#: followed by where the trade came from (frame sequence and position).
TRADE_ARCHIVE_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Trade",
        "fields": [
            {"name": "c", "type": [{"type": "array", "items": ["null", "string"]}, "null"]},
            {"name": "p", "type": "double"},
            {"name": "s", "type": "string"},
            {"name": "t", "type": "long"},
            {"name": "v", "type": "double"},
            {"name": "frame_seq", "type": "long"},
            {"name": "pos", "type": "int"},
        ],
    }
)

POINTER_PREFIX = "_VERSION-"
COMPACTED_PREFIX = "_COMPACTED-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def append_avro(df: DataFrame, path: str, schema: str = TRADE_ARCHIVE_SCHEMA) -> None:
    """Append ``df`` to the Avro archive at ``path`` as new container files."""
    df.write.mode("append").format(AVRO_FORMAT).option("avroSchema", schema).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro container-file folder."""
    return spark.read.format(AVRO_FORMAT).load(path)


def publish(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``root`` and make it current.

    The version is written completely first; then a new pointer file naming
    it is created under a temporary name and renamed into place (a rename
    to a fresh name is atomic).  Readers follow the newest pointer, so
    they see the old version or the new one, never a half-written table.
    Nothing is deleted; old versions stay for readers still using them.
    """
    spark = df.sparkSession
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    version = f"v-{stamp}"
    base = root.rstrip("/")
    df.write.mode("errorifexists").format(fmt).save(f"{base}/{version}")
    _write_whole(spark, base, f"{POINTER_PREFIX}{stamp}", version)
    return f"{base}/{version}"


def _write_whole(spark: SparkSession, base: str, name: str, text: str) -> None:
    """A small file that appears under its name only when it is complete."""
    fs, _ = _fs(spark, base)
    tmp = _path(spark, f"{base}/._tmp-{name}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, _path(spark, f"{base}/{name}")):
        raise OSError(f"could not write {name} under {base}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published version under ``root``."""
    base = root.rstrip("/")
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    pointers = sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith(POINTER_PREFIX)
    )
    if not pointers:
        return None
    return f"{base}/v-{pointers[-1][len(POINTER_PREFIX):]}"


def read_published(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest published version of the table under ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published table under {root}")
    return spark.read.format(fmt).load(path)


def write_batch(
    df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", order: list[str] | None = None
) -> str:
    """Write one micro-batch as a new folder ``root/batch=<id>-<attempt>``.

    A retried batch writes another complete folder with the same rows;
    readers take each key's last write, so the repeat changes nothing.
    Folders of failed attempts have no success marker and are not read.
    ``order`` sorts rows within each file (key, then time), so readers'
    range filters skip row groups by their min/max statistics.
    """
    target = f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    out = df.sortWithinPartitions(*order) if order else df
    out.write.mode("errorifexists").format(fmt).save(target)
    return target


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Batch folders under ``root`` whose write completed."""
    base = root.rstrip("/")
    fs, _ = _fs(spark, base)
    done = fs.globStatus(_path(spark, f"{base}/batch=*/_SUCCESS")) or []
    return sorted(f"{base}/{found.getPath().getParent().getName()}" for found in done)


@dataclass(frozen=True)
class Files:
    """The folders that make up a table written in batches, at one moment.

    ``compacted`` stands for all batches up to the last compaction, whose names
    are ``merged``; ``batches`` were written since.
    """

    compacted: str | None
    merged: frozenset[str]
    batches: list[str]

    @property
    def paths(self) -> list[str]:
        return [*([self.compacted] if self.compacted else []), *self.batches]


def table_files(spark: SparkSession, root: str) -> Files:
    """What a reader of the table under ``root`` has to read now."""
    base = root.rstrip("/")
    batches = committed_batches(spark, base)
    fs, _ = _fs(spark, base)
    found = fs.globStatus(_path(spark, f"{base}/{COMPACTED_PREFIX}*")) or []
    if not len(found):
        return Files(None, frozenset(), batches)
    stream = fs.open(max((f.getPath() for f in found), key=lambda p: p.getName()))
    try:
        known = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    merged = frozenset(known["merged"])
    return Files(f"{base}/{known['folder']}", merged, [b for b in batches if b.rsplit("/", 1)[1] not in merged])


def replace_batches(df: DataFrame, root: str, read: Files, fmt: str = "parquet") -> str:
    """Let ``df`` stand for the folders ``read`` that it was made from.

    The rows are written first; then a small file names them and the batches
    they replace.  Readers see all of the old folders or the new one.
    """
    base = root.rstrip("/")
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(f"{base}/compacted-{stamp}")
    # Batches merged earlier are named again for as long as their folders are there.
    there = {b.rsplit("/", 1)[1] for b in committed_batches(df.sparkSession, base)}
    merged = there & (read.merged | {b.rsplit("/", 1)[1] for b in read.batches})
    _write_whole(df.sparkSession, base, f"{COMPACTED_PREFIX}{stamp}", json.dumps({"folder": f"compacted-{stamp}", "merged": sorted(merged)}))
    return f"{base}/compacted-{stamp}"


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling run has written itself."""
    fs, path = _fs(spark, folder)
    fs.delete(path, True)


def read_batches(spark: SparkSession, root: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All committed batches under ``root``, compacted or not, as one DataFrame (may be empty)."""
    paths = table_files(spark, root).paths
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(paths)


def append_once(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as the folder ``root/name``, unless an earlier attempt has done so.

    The folder gets its name only when it is complete, so whoever lists the
    folders of ``root``, a stream among them, finds each batch once and whole.
    """
    spark, base = df.sparkSession, root.rstrip("/")
    fs, final = _fs(spark, f"{base}/{name}")
    if not fs.exists(final):
        attempt = f"{base}/_attempt-{uuid.uuid4().hex}"
        df.write.format(fmt).options(**options).save(attempt)
        if not fs.rename(_path(spark, attempt), final) and not fs.exists(final):
            raise OSError(f"could not name {attempt} {name}")
    return f"{base}/{name}"


def folders_before(spark: SparkSession, root: str, name: str | None = None) -> list[str]:
    """Folders of ``root`` written by ``append_once``, in order, up to but without ``name``."""
    fs, _ = _fs(spark, root)
    found = fs.globStatus(_path(spark, f"{root.rstrip('/')}/batch=*")) or []
    names = sorted(f.getPath().getName() for f in found)
    return [f"{root.rstrip('/')}/{n}" for n in names if name is None or n < name]


def write_rejects(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Append rejected rows to a rejects folder for later inspection."""
    df.write.mode("append").format(fmt).save(root)
    return root
