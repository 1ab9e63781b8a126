"""A staging directory of named Parquet datasets, laid out as ``<root>/<name>.parquet``."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from askhouse.definitions import TableDefinition
from askhouse.session import run_concurrently
from askhouse.sources import files
from askhouse.sources.scratch import new_scratch_path

_ORIGIN_FILE = "_ORIGIN"


class StagingArea:
    """Datasets that are not published yet. A write overwrites any dataset with the same name."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def new(cls, spark: SparkSession) -> Self:
        """Create an empty staging area in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "staging"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, table: TableDefinition | str) -> DataFrame:
        """Read a dataset with its declared schema, or infer the schema if given only a name."""
        if isinstance(table, str):
            return self.spark.read.parquet(self.path(table))
        return self.spark.read.schema(table.schema).parquet(self.path(table.name))

    def write(self, name: str, df: DataFrame, origin: str | None = None) -> DataFrame:
        """Overwrite a dataset and return a DataFrame that reads it back.

        ``origin`` identifies the input. It is written last, so it also acts as a success marker.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        if origin is not None:
            files.create_text(self.spark, f"{self.path(name)}/{_ORIGIN_FILE}", origin)
        return self.read(TableDefinition(name, df.schema))

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite several datasets concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, *table) for table in tables.items()]
        )

    def origin(self, name: str) -> str | None:
        """Return the origin recorded by the dataset's last successful write, if any."""
        path = f"{self.path(name)}/{_ORIGIN_FILE}"
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def register_views(
        self, *tables: TableDefinition | str, prefix: str = "staged_"
    ) -> None:
        """Register datasets as temporary SQL views, such as ``staged_posts``."""
        for table in tables:
            name = table if isinstance(table, str) else table.name
            self.read(table).createOrReplaceTempView(prefix + name)
