"""Scratch space on the cluster's shared storage, where data survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from starsift.session import is_local
from starsift.sources import files
from starsift.sources.tables import store_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"starsift-{files.unique_name()}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch folder on shared storage."""
    return files.join(
        get_checkpoint_folder(spark), _PROCESS_FOLDER, f"{label}-{files.unique_name()}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table on shared storage, truncating its lineage.

    Unlike a checkpoint, a table supports column pruning and has a known size, so Spark's decision
    to broadcast it never relies on an estimate.
    """
    return store_table(df, new_work_folder(df.sparkSession, label))


def clear_work_folders(spark: SparkSession) -> None:
    """Delete only this process's scratch folder, which holds its ``new_work_folder`` paths.

    DataFrames backed by those paths become unreadable, so call this last.
    """
    fs, scratch_path = files.resolve_hadoop_path(
        spark, files.join(get_checkpoint_folder(spark), _PROCESS_FOLDER)
    )
    fs.delete(scratch_path, True)
