"""Lineage cuts that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tempora.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later stages read the files instead of computing their input again, also
    after an executor is lost. Spark removes the files once the result is no
    longer referenced, if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
