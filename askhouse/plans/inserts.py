"""Load a warehouse with SQL inserts, rejecting any statement that violates a key constraint."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.definitions import TableDefinition
from askhouse.model import POST_UPDATES, POSTS, POSTS_TAGS, SITE_TABLES, TAGS
from askhouse.operators.joins import union_all
from askhouse.operators.keys import KeyViolationError, count_invalid_rows
from askhouse.plans.inputs import read_table
from askhouse.plans.reports import register_site_views
from askhouse.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def _not_null_predicate(table: TableDefinition) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in table.required)


_LATEST_UPDATES = f"""
SELECT {", ".join(POSTS.columns)} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_id DESC) AS place
    FROM staged_post_updates WHERE NOT is_deleted AND {_not_null_predicate(POSTS)}
) WHERE place = 1"""
_TAGS_DEDUPLICATED_BY_NAME = f"""
SELECT * EXCEPT (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY tag_name ORDER BY id) AS place
    FROM staged_tags WHERE {_not_null_predicate(TAGS)}
) WHERE place = 1"""

# Each source is tried as is first, then again without the rows that violate a constraint.
INSERT_ATTEMPTS = (
    (POSTS, "SELECT DISTINCT * FROM staged_posts"),
    (POSTS, f"SELECT DISTINCT * FROM staged_posts WHERE {_not_null_predicate(POSTS)}"),
    (POSTS, _LATEST_UPDATES),
    (POSTS, f"SELECT * FROM ({_LATEST_UPDATES}) ANTI JOIN posts USING (id)"),
    (TAGS, f"SELECT DISTINCT * FROM staged_tags WHERE {_not_null_predicate(TAGS)}"),
    (TAGS, _TAGS_DEDUPLICATED_BY_NAME),
    (POSTS_TAGS, "SELECT * FROM staged_posts_tags"),
    (POSTS_TAGS, "SELECT DISTINCT * FROM staged_posts_tags"),
)


def try_insert(warehouse: Warehouse, table_name: str, query: str) -> DataFrame:
    """Try to insert a query's rows, and return a one-row summary of the counts and outcome."""
    table = warehouse.definition(table_name)
    violation_counts = count_invalid_rows(
        table, warehouse.query(query), warehouse.table(table_name)
    )
    try:
        warehouse.execute(f"INSERT INTO {table_name} {query}")
        accepted = True
    except KeyViolationError as error:
        _LOG.info("%s", error)
        accepted = False
    rows_after = F.lit(warehouse.table(table_name).count()).cast("bigint")
    return violation_counts.withColumns(
        {"accepted": F.lit(accepted), "rows_after": rows_after}
    )


def sql_insert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``INSERT_ATTEMPTS`` on an empty warehouse, and return one result row per statement."""
    register_site_views(spark, data_dir)
    read_table(spark, data_dir, POST_UPDATES).createOrReplaceTempView(
        "staged_post_updates"
    )
    warehouse = Warehouse.new(spark)
    warehouse.recreate(*SITE_TABLES)
    return union_all(
        try_insert(warehouse, table.name, query).select(
            F.lit(statement_no).alias("statement_no"), "*"
        )
        for statement_no, (table, query) in enumerate(INSERT_ATTEMPTS, 1)
    )
