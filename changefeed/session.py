"""Session helpers: the shared work folder and file-system moves.

Jobs that write (tables, exports, stream checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``, a shared file
system that every executor and the driver can reach.  Nothing here invents a
folder when that setting is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/changefeed/{job}/{run or uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Moves ``src`` to ``dst`` on the cluster file system; fails if it cannot."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Files directly under ``folder`` whose names end with ``suffix``, sorted."""
    fs, p = _fs(spark, folder)
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(p)
                  if st.isFile() and str(st.getPath().getName()).endswith(suffix))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly under ``folder``, sorted."""
    fs, p = _fs(spark, folder)
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file, replacing one of the same name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Deletes a path this job created itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def recommended_settings(total_cores: int, executor_memory_gb: float = 16.0) -> dict[str, str]:
    """Session settings for a cluster of ``total_cores`` task slots.

    Shuffle partitions at three per core keep each reduce task small enough
    to fit in memory at any input size (adaptive execution then merges
    small ones); input splits of 128 MiB keep scan tasks even.  Skew handling
    splits oversized shuffle partitions at run time.  Aggregate pushdown lets
    the newest-batch lookups (``max(batch_written_at)``) read Parquet footers
    instead of rows.  Use these when building the session; the jobs
    themselves never change them.
    """
    cores = max(1, int(total_cores))
    split_mb = 128 if executor_memory_gb >= 8 else 64
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{split_mb}m",
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }
