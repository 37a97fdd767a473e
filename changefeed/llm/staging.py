"""Written intermediate tables in the cluster's shared folder.

A stage that several later steps read is written once as Parquet, so a lost
executor costs a reread and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.session import delete_own, work_dir


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a fresh folder under ``spark.checkpoint.dir``."""
    path = work_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged tables of one job, each removed once the steps that read it are written."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.paths = spark, work_dir(spark, f"llm/{job}"), {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as read back from a folder of this job."""
        self.paths[name] = f"{self.root}/{name}"
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def drop(self, *names: str) -> None:
        """Removes the tables of these names."""
        for name in names:
            delete_own(self.spark, self.paths.pop(name))


def staged_by(spark: SparkSession, df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``staged``, and known to be dealt by ``key``: grouping or joining by it moves none of these rows.

    Tables of this kind are registered with the session's catalog, which holds no data of theirs.
    """
    path = work_dir(spark, f"llm/{name}")
    table = f"{name.replace('-', '_')}_{path.rsplit('/', 1)[-1]}"
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table)
