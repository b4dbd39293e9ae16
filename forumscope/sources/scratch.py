"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from forumscope.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if sc.master.startswith("local"):
        return checkpoint_dir or f"file://{tempfile.gettempdir()}"
    if not checkpoint_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    if checkpoint_dir.startswith("file:"):
        log.warning(
            "%s must be the same mounted folder on all machines.", checkpoint_dir
        )
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a per-application temporary directory that is deleted on exit."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        app_dir = files.join(
            get_checkpoint_dir(spark), f"forumscope-{uuid.uuid4().hex}"
        )
        _application_folders[sc] = files.make_temporary_folder(spark, app_dir)
    return files.join(_application_folders[sc], f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Later reads also benefit from column pruning,
    and the planner sees the actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
