"""Scratch directories, and checkpoints of intermediate results that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Checkpoint paths written by ``materialize`` inside the current ``short_lived_steps`` block.
_owned_checkpoints: ContextVar[list[str]] = ContextVar("own_steps")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedclean-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/feedclean-{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    path = new_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path, mode="errorifexists")
    _owned_checkpoints.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``materialize`` wrote inside the block.

    Without this, a streaming query would grow the checkpoint directory without bound.
    """
    checkpoint_paths: list[str] = []
    token = _owned_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _owned_checkpoints.reset(token)
        for path in checkpoint_paths:
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
