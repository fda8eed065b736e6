"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weatherlens.session import scratch_dir

_BATCH_SETTING, _USUAL_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session now sends rows to Python in batches of 4 MB.

    Spark's own 64 MB exist several times in each task, once for every side that writes or reads them.
    A limit that the user has set stays. No result depends on it.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING) == _USUAL_BATCH:
        conf.set(_BATCH_SETTING, "4m")
    return df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor,
    read the files instead of computing the rows again.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
