"""Cutting lineage in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for durable job state: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    directory = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not directory:
        raise ValueError("set spark.checkpoint.dir to a shared folder (or call SparkContext.setCheckpointDir)")
    return directory


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at ``spark.checkpoint.dir`` if it has no checkpoint folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_checkpoint_dir(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint folder, its lineage cut (survives lost executors).

    The shuffle files of the step are freed once the result is stored, since
    nothing reads them again; long jobs would otherwise hold them to their end.
    """
    ensure_checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
