"""Session-level helpers: where shared intermediate data may live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedDirUnset(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Executors can be lost at any time, so lineage is cut with reliable
    ``checkpoint()`` or tables written here, never with a machine-local
    folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise SharedDirUnset(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/thermolog/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Cut the lineage of a small result with a reliable checkpoint.

    Used for results whose size is bounded by the number of years, so that a
    later emptiness check and write do not re-scan the raw input, and a lost
    executor does not force a recomputation from the raw feed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
