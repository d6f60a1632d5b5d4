"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def materialize(frame: DataFrame) -> DataFrame:
    """Computes a frame once and keeps it in the session's checkpoint folder, so that a lost executor costs nothing.

    The folder is `spark.checkpoint.dir`. Where none is set, a local session gets a temporary one; on a
    cluster that is an error, because executors can't read each other's disks.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return frame.checkpoint(eager=True)
