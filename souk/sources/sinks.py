"""Writing job outputs so that a stopped job can simply be run again.

A job never rewrites its inputs.  Each output table goes to its own folder under
the job's output folder, as one committed attempt: ``<out>/<table>/attempt=<token>``
with Spark's ``_SUCCESS`` marker.  A rerun finds the committed attempt and skips
the write, so no row is written twice; an attempt left half-written by a stop has
no marker and is ignored by readers.  Outputs are deterministic functions of the
inputs, so any committed attempt is the answer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Spark jobs that one program submits at the same time.
JOBS_AT_ONCE = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder of an output, or None when it was never finished."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(st.getPath().toString())
    return sorted(found)[0] if found else None


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None,
               fmt: str = "parquet") -> str:
    """Write ``df`` as the output at ``path`` unless a committed attempt exists.

    Returns the folder holding the committed rows.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, path)
    if done is not None:
        return done
    target = f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)
    return target


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the committed attempt of an output written by ``write_once``."""
    done = committed_attempt(spark, path)
    if done is None:
        raise FileNotFoundError(f"no committed output at {path}")
    return spark.read.format(fmt).load(done)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` once in the shared folder and continue from the written rows.

    This cuts the lineage of multi-output jobs, so every output is derived from
    one computed copy and a lost executor costs a re-read, not a recompute.
    """
    where = write_once(df, path, partition_by)
    return df.sparkSession.read.parquet(where)


def side_by_side(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run Spark jobs that do not need each other at the same time; their results in order.

    While one job waits for its last tasks, another uses the free executors.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def write_all(spark: SparkSession, out: str, outputs: Mapping[str, DataFrame]) -> None:
    """``write_once`` for outputs that do not need each other, each in the folder ``out``/name."""
    side_by_side(spark, [lambda name=name, df=df: write_once(df, f"{out}/{name}") for name, df in outputs.items()])


def all_committed(spark: SparkSession, out: str, names: Iterable[str]) -> bool:
    return all(committed_attempt(spark, f"{out}/{name}") is not None for name in names)


def _newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest committed version of a replaceable table, 0 without any."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    numbers = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
    return next((n for n in numbers if committed_attempt(spark, f"{path}/version={n}") is not None), 0)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and read it back.

    ``current_table`` shows the old version until the new one is committed, then
    the new one, never a mixture. Old versions stay for those still reading them.
    """
    return write_and_read(df, f"{path}/version={_newest_version(df.sparkSession, path) + 1}")


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by ``replace_table``."""
    return read_output(spark, f"{path}/version={_newest_version(spark, path)}")


def append_query(df: DataFrame, root: str, name: str) -> None:
    """Append a query's rows to the stored table ``name`` under ``root``, cast to its declared types.

    The table must be stored as a folder; new rows arrive as new files, existing
    files are not touched.
    """
    from .schemas import TABLES
    from .tables import table_path

    spec = TABLES[name]
    cols = [F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in spec.columns]
    df.select(*cols).write.mode("append").parquet(table_path(root, name))


def _code_digest() -> str:
    """A digest of this package's source, so outputs of other code are never reused."""
    import hashlib
    import pathlib

    h = hashlib.sha256()
    root = pathlib.Path(__file__).resolve().parent.parent
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()


CODE_DIGEST = _code_digest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of every input file's path, size and modification time, and of the code.

    Runs of the same code over unchanged inputs share it, so a rerun finds the
    outputs an earlier, stopped run already committed; changed inputs or code
    get a fresh output folder.
    """
    import hashlib

    h = hashlib.sha256(CODE_DIGEST.encode())
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            files = fs.listFiles(p, True)
            found = []
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]
