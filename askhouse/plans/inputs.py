"""Resolve the input tables for jobs."""

from pyspark.sql import DataFrame, SparkSession

from askhouse.definitions import TableDefinition
from askhouse.sources.staging import StagingArea
from askhouse.warehouse import Warehouse


def read_table(
    spark: SparkSession, data_dir: str, table: TableDefinition | str
) -> DataFrame:
    """Read a table from ``data_dir``, which is either a warehouse or a staging area."""
    name = table if isinstance(table, str) else table.name
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(name):
        return warehouse.table(name)
    return StagingArea(spark, data_dir).read(table)


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, table: TableDefinition
) -> Warehouse:
    """Return the warehouse at ``data_dir``, or create one with the staged table attached."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists(table.name):
        warehouse = Warehouse.new(spark)
        warehouse.attach(table, StagingArea(spark, data_dir).path(table.name))
    return warehouse
