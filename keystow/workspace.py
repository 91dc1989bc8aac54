"""Working folders on shared storage that all executors can access and that survives their loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keystow.functions.names import columns

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used for intermediate data.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keystow-"))
    return sc.getCheckpointDir()


def generate_unique_name(label: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path under the shared folder."""
    path = f"{get_shared_folder(spark)}/{generate_unique_name(label)}"
    log.info("using %s", path)
    return path


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics.
    """
    spark = frame.sparkSession
    path = new_folder_path(spark, label)
    frame.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return (
        materialized_df.select(*columns(frame.columns))
        if partition_by
        else materialized_df
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, preserving its partitioning.

    Scanning a materialized table may combine several files into one task. Use this instead of
    ``materialize`` before operations whose memory use grows with the number of rows per task.
    """
    spark = frame.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()
