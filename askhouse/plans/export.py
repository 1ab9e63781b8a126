"""Export a validated site to an external SQL warehouse."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.definitions import TableDefinition
from askhouse.model import SITE_TABLES
from askhouse.operators.joins import union_all
from askhouse.plans.ingest import restored_dump
from askhouse.plans.integrity import missing_parents
from askhouse.plans.loading import CHECK_RESULTS, load_dump, published_tables
from askhouse.plans.suites import DEFAULT_MINIMUM_ROWS, MinimumRows
from askhouse.session import is_single_machine
from askhouse.sources import files
from askhouse.sources.jdbc import Database
from askhouse.sources.scratch import new_scratch_path
from askhouse.sources.staging import StagingArea
from askhouse.warehouse import Warehouse

URL_SETTING = "spark.askhouse.jdbc.url"


def export_site(warehouse: Warehouse, database: Database) -> list[TableDefinition]:
    """Replace the database's check report and site tables, and return the exported definitions.

    NOT NULL and unique constraints are always declared. Violated foreign keys are omitted, because
    dumps contain answers to deleted questions and rows are never dropped to satisfy a constraint.
    """
    dataframes = published_tables(warehouse)
    tables = [table for table in SITE_TABLES if table.name in dataframes]
    if tables:
        violated_keys = (
            missing_parents(dataframes).agg(F.collect_set("foreign_key")).first()[0]
        )
        tables = [
            table.without_foreign_keys(
                [key.removeprefix(f"{table.name}.") for key in violated_keys]
            )
            for table in tables
        ]
    tables.append(warehouse.definition(CHECK_RESULTS))
    database.publish([(table, warehouse.table(table.name)) for table in tables])
    return tables


def publish_to_external_database(
    spark: SparkSession, data_dir: str, minimum_rows: MinimumRows = DEFAULT_MINIMUM_ROWS
) -> DataFrame:
    """Validate and export the archived dump, and return each exported table's row count and keys.

    If the dump fails its checks, only the report is exported. The target database is set by the
    session config ``spark.askhouse.jdbc.url``.
    """
    database = Database(
        spark, spark.conf.get(URL_SETTING, None) or embedded_database_url(spark)
    )
    warehouse = Warehouse.new(spark)
    staging = StagingArea.new(spark)
    with restored_dump(spark, data_dir) as dump_dir:
        load_dump(dump_dir, staging, warehouse, minimum_rows)
    return union_all(
        database.query(f"SELECT COUNT(*) AS row_count FROM {table.name}")
        .toDF("row_count")
        .select(
            F.lit(table.name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("published_rows"),
            F.lit(" ".join(f"({','.join(key)})" for key in table.keys)).alias(
                "unique_keys"
            ),
            F.lit(",".join(key.column for key in table.foreign_keys)).alias(
                "foreign_keys"
            ),
        )
        for table in export_site(warehouse, database)
    )


def embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database, for trying exports on one machine."""
    path = files.mounted_path(spark, new_scratch_path(spark, "database"))
    if path is None or not is_single_machine(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    os.makedirs(path)
    # Derby would otherwise put its log in the working directory.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
    return f"jdbc:derby:{path}/site;create=true"
