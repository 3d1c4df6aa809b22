"""Intermediate results, materialized on the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendloom.primitives.folders import Folder, OwnFolder
from spendloom.primitives.session_settings import session_setting

# The marker file that Spark adds to an output folder after a successful write.
SUCCESS_MARKER = "_SUCCESS"

# Shuffle files are not read again once the result is written, but by default Spark retains them for a long time.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_NAME = f"spendloom-{uuid.uuid4().hex}"

_block_folder: ContextVar[OwnFolder | None] = ContextVar("block_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def _get_run_folder(spark: SparkSession) -> OwnFolder:
    return OwnFolder(
        spark, (Folder(spark, _get_checkpoint_dir(spark)) / _RUN_NAME).path
    )


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Name a new folder inside this run's own folder under `spark.checkpoint.dir`."""
    return (_block_folder.get() or _get_run_folder(spark)).new_child(purpose)


def stage(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and return a DataFrame that reads the written files.

    Use this for expensive results that are read more than once. It truncates the lineage, allows downstream column
    pruning, and gives the planner an accurate size for choosing between broadcast and shuffle joins.
    Pass `folder` for data that must outlive the run; `SUCCESS_MARKER` is written there on completion.
    """
    spark = rows.sparkSession
    path = (folder or allocate_scratch_folder(spark, "stage")).path
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", folder is not None
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in a long-running loop."""
    folder = allocate_scratch_folder(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def clean_up_scratch(spark: SparkSession) -> None:
    """Delete all intermediate results of this run. Results of earlier jobs can no longer be read."""
    _get_run_folder(spark).remove()
