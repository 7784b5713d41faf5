"""Sinks for streaming results that must be read as whole tables.

* ``EpochSnapshots``: each micro-batch writes the full, small result (for
  example one row per city) to its own ``epoch=<n>`` folder; readers take the
  newest epoch.  Rewriting an epoch on replay replaces it, so retries are
  harmless.
* ``ChangeLog``: each micro-batch appends only the keys it changed, tagged
  with the epoch; readers take the newest version of every key.  Used for
  keyed state that grows with the data (hourly windows that never close), so
  a trigger writes what changed, not the whole state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The sink's folder as a table, or None before the first micro-batch wrote it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class EpochSnapshots:
    def __init__(self, path: str, finish=None, schema: str | None = None):
        self.path = path
        self.finish = finish
        self.schema = schema

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        out = self.finish(batch) if self.finish else batch
        out.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        all_epochs = _written(spark, self.path)
        if all_epochs is None:
            if self.schema is None:
                raise ValueError(f"nothing has been written to {self.path} yet")
            return spark.createDataFrame([], self.schema)
        newest = all_epochs.select(F.max("epoch")).scalar()
        return all_epochs.where(F.col("epoch") == newest).drop("epoch")


class ChangeLog:
    def __init__(self, path: str, keys: Sequence[str], schema: str | None = None):
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        log = _written(spark, self.path)
        if log is None:
            if self.schema is None:
                raise ValueError(f"nothing has been written to {self.path} yet")
            return spark.createDataFrame([], self.schema)
        values = [c for c in log.columns if c not in self.keys and c != "epoch"]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        return newest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
