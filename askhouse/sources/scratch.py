"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and tells the optimizer its true size.
"""

from __future__ import annotations

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.session import is_single_machine
from askhouse.sources import files

_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_shared_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_machine(spark):
        raise RuntimeError(f"Set {_SETTING} to a folder that all executors share.")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askhouse-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique scratch directory for intermediate tables.

    As a context manager it deletes the directory on exit, so DataFrames that read from it must not
    be used outside the ``with`` block. Otherwise the directory is kept for later reads.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._folder = new_scratch_path(spark, label)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and return a scan of the written table."""
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return an aggregate metric observed during the write."""
        observation = Observation()
        saved = self.save(df.observe(observation, metric.alias("measure")))
        return saved, observation.get["measure"]

    def save_and_count(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the count of all rows, or of those matching ``where``."""
        return self.save_and_measure(
            df, F.count("*") if where is None else F.count_if(where)
        )

    def saved_rows(self, schema: StructType) -> DataFrame:
        """Read all tables saved so far in a single scan. They must all have the given schema."""
        return self.spark.read.schema(schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = files.locate(self.spark, self._folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as a table that is kept as long as the shared directory exists."""
    return Scratch(df.sparkSession, label).save(df)
