"""Streaming sources, sinks and the run helper shared by the streaming jobs.

A table's folder is read as a file stream: every new Parquet file whose name
matches the table is a new slice of rows.  Sinks are written from
``foreachBatch`` into one committed folder per micro-batch, so a batch replayed
after a restart finds its folder and writes nothing twice.  Updatable results
(running totals, current statuses) are upserted merge-on-read: each batch
appends the new values of the keys it changed, and readers keep the newest
value per key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.schemas import TABLES
from ..sources.sinks import committed_attempt, input_fingerprint, is_folder, path_exists, write_and_read, write_once
from ..sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder`` with its declared schema.

    A table stored as the folder ``<name>.parquet`` is streamed whole, whatever
    its files are called. Otherwise the files ``<name>.parquet`` and
    ``<name>-<number>.parquet`` are taken, or those that match ``pattern``.
    """
    r = spark.readStream.schema(TABLES[name].schema)
    if pattern is None and is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    else:
        r = r.option("pathGlobFilter", pattern or f"{name}{{,-[0-9]*}}.parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def stream_folder(spark: SparkSession, job: str, root: str) -> str:
    """The output and checkpoint folder of a job over the tables in ``root``: the same for every run, so that a rerun resumes."""
    return f"{work_dir(spark)}/{job}/stream={hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def stored_side(df: DataFrame, out: str, root: str, name: str) -> DataFrame:
    """What a stream joins with every micro-batch, derived once from table ``name`` and read back.

    Otherwise each micro-batch would derive it anew. A later run derives it again if the table has changed.
    """
    return write_and_read(df, f"{out}/_stored/{name}-{input_fingerprint(df.sparkSession, [table_path(root, name)])}")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id:012d}"


def batch_sink(folder: str, transform=None):
    """A ``foreachBatch`` function writing each micro-batch once to ``folder/batch=<id>``.

    ``transform(df, batch_id)`` may derive the rows to write; they are stored
    with their ``batch_id`` so readers can order updates.  A batch replayed after
    a stop may be written already; it is then computed without writing, because
    the stream's state has to reach the same version again.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        target = batch_folder(folder, batch_id)
        if committed_attempt(df.sparkSession, target) is not None:
            df.write.format("noop").mode("overwrite").save()
            return
        rows = transform(df, batch_id) if transform else df
        write_once(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), target)

    return write


def committed_batches(spark: SparkSession, folder: str) -> list[str]:
    """Committed attempt folders of every micro-batch output under ``folder``."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(root):
        if st.getPath().getName().startswith("batch="):
            done = committed_attempt(spark, st.getPath().toString())
            if done is not None:
                found.append(done)
    return sorted(found)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All committed micro-batch outputs under ``folder`` in one read, with ``batch_id``."""
    full = schema + ", batch_id bigint"
    paths = committed_batches(spark, folder)
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def _snapshots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Committed compaction snapshots under ``folder`` as ``(last batch id, path)``, oldest first."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("snapshot="):
            done = committed_attempt(spark, st.getPath().toString())
            if done is not None:
                found.append((int(name.split("=", 1)[1]), done))
    return sorted(found)


def read_updates(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest value per key of an update log, starting from its latest compaction snapshot."""
    full = schema + ", batch_id bigint"
    snaps = _snapshots(spark, folder)
    since = snaps[-1][0] if snaps else -1
    paths = [p for p in committed_batches(spark, folder)
             if int(p.rsplit("batch=", 1)[1].split("/", 1)[0]) > since]
    if snaps:
        paths.append(snaps[-1][1])
    if not paths:
        return spark.createDataFrame([], full)
    return newest_per_key(spark.read.schema(full).parquet(*paths), keys, "batch_id")


def compact_updates(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> int | None:
    """Fold an update log into one snapshot of the newest value per key; returns its last batch id.

    Readers then scan the snapshot plus the batches after it instead of every
    batch ever written.  Batch folders are left in place.
    """
    batches = committed_batches(spark, folder)
    if not batches:
        return None
    last = max(int(p.rsplit("batch=", 1)[1].split("/", 1)[0]) for p in batches)
    write_once(read_updates(spark, folder, schema, keys), f"{folder}/snapshot={last:012d}")
    return last


# Fold an update log into a snapshot once this many batches follow the last one.
COMPACT_EVERY = 50


def maybe_compact(spark: SparkSession, folder: str, schema: str, keys: list[str], every: int = COMPACT_EVERY) -> None:
    """Compact an update log when enough batches have piled up since its last snapshot."""
    snaps = _snapshots(spark, folder)
    since = snaps[-1][0] if snaps else -1
    pending = [p for p in committed_batches(spark, folder) if int(p.rsplit("batch=", 1)[1].split("/", 1)[0]) > since]
    if len(pending) >= every:
        compact_updates(spark, folder, schema, keys)


def newest_per_key(updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The newest row per key of a merge-on-read update log (largest ``order``).

    A grouped ``max_by`` is partially aggregated, so a key updated in every
    batch is no hot partition.
    """
    values = [c for c in updates.columns if c not in keys and c != order]
    newest = updates.groupBy(*keys).agg(F.max(F.struct(F.col(order).alias("_order"), *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
