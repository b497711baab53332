"""Session helpers: shared scratch location and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and kept tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  On a
    local master with neither set, a fresh local folder is registered, since
    there every task shares the one machine; on a cluster an unset location is
    an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    current = None
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        current = tempfile.mkdtemp(prefix="triplewise-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def kept_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and read it back.

    Cuts lineage at a durable copy, so retried or lost tasks never repeat the
    work (or side effects such as web requests) that produced it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def complete_batches(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of ``state_dir`` whose write finished; none if it does not exist."""
    fs, jpath = _hadoop_fs(spark, state_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        if st.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def publish_folder(spark: SparkSession, staged: str, target: str, replaced: str) -> None:
    """Move the finished folder ``staged`` to ``target``; what stood there before is moved to ``replaced``.

    Entries that others put into the earlier folder are moved on into the new one, unless it has its own of
    that name.  Which entries were published is noted by empty files in ``_<name>.published`` beside the target.
    """
    fs, source = _hadoop_fs(spark, staged)
    path = spark._jvm.org.apache.hadoop.fs.Path
    names = lambda folder: sorted(entry.getPath().getName() for entry in fs.listStatus(folder))
    notes = path(path(target).getParent(), f"_{path(target).getName()}.published")
    fs.mkdirs(notes)
    earlier, new = names(notes), names(source)
    published = names(path(notes, earlier[-1])) if earlier else []
    before = fs.exists(path(target))
    if before and not fs.rename(path(target), path(replaced)):
        raise OSError(f"cannot move {target} to {replaced}")
    if not fs.rename(source, path(target)):
        raise OSError(f"cannot move {staged} to {target}")
    for entry in fs.listStatus(path(replaced)) if before else []:
        own = path(path(target), entry.getPath().getName())
        if own.getName() not in published and not fs.exists(own) and not fs.rename(entry.getPath(), own):
            raise OSError(f"cannot move {entry.getPath()} back to {target}")
    note = path(notes, f"{len(earlier) + 1:010d}")
    fs.mkdirs(note)
    for name in new:
        fs.createNewFile(path(note, name))


def add_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the current one of ``folder``, by a new empty file ``<number>.<version>``.

    Creating a file either happens or doesn't, in any store, so readers find the earlier version or this one.
    """
    fs, jpath = _hadoop_fs(spark, folder)
    fs.mkdirs(jpath)
    newest = max((int(entry.getPath().getName().partition(".")[0]) for entry in fs.listStatus(jpath)), default=0)
    mark = f"{newest + 1:010d}.{version}"
    if not fs.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(jpath, mark)):
        raise OSError(f"cannot create {folder}/{mark}")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The version that was last made current, or None."""
    fs, jpath = _hadoop_fs(spark, folder)
    marks = [entry.getPath().getName() for entry in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return max(marks).partition(".")[2] if marks else None
