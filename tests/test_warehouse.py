import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.model import POSTS_TAGS, SITE_TABLES, TAGS, with_dump_names
from askhouse.operators.keys import KeyViolationError
from askhouse.warehouse import RangedTable, TableExists, TableNotFound, Warehouse
from tests.support import create_df, get_physical_plan, collect_sorted_rows, tag

PAIRS_TABLE = TableDefinition(
    "pairs", StructType().add("id", "long").add("text", "string")
)


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "a long")


def list_parquet_files(warehouse):
    return {
        path for path in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    }


def test_append_matches_by_name_and_rejects_unknown_columns(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 1L AS a, 'x' AS b, 2L AS c"))
    warehouse.append("t", spark.sql("SELECT 4 AS c, 3 AS a"))
    with pytest.raises(ValueError, match="no column d"):
        warehouse.append("t", spark.sql("SELECT 5 AS a, 6 AS d"))
    assert (
        collect_sorted_rows(warehouse.table("t"))
        == collect_sorted_rows(warehouse.query("FROM t"))
        == [
            (1, "x", 2),
            (3, None, 4),
        ]
    )


def test_replace_overwrites_schema_and_create_rejects_existing_table(spark, warehouse):
    warehouse.create("t", numbers(spark, 1))
    snapshot_df = warehouse.query("SELECT * FROM t")
    warehouse.replace("t", warehouse.table("t").selectExpr("string(a + 1) AS b"))
    with pytest.raises(TableExists):
        warehouse.create("t", numbers(spark, 9))
    assert warehouse.query("SELECT * FROM t").first().asDict() == {"b": "2"}
    assert collect_sorted_rows(snapshot_df) == [(1,)]
    assert len(warehouse.unused_folders()) == 1


def test_recreated_tables_are_empty_and_preserve_key_constraints(spark, warehouse):
    warehouse.create("tags", numbers(spark, 1))
    warehouse.recreate(*SITE_TABLES)
    reopened = Warehouse(spark, warehouse.root)
    for table in SITE_TABLES:
        assert reopened.definition(table.name) == table
        assert reopened.query(f"SELECT * FROM {table.name}").schema == table.schema
        assert reopened.table(table.name).isEmpty()


@pytest.mark.parametrize(
    "batch, violations",
    [
        ([tag(1, "b")], {"unique(id)": 1}),
        ([tag(2, "a")], {"unique(tag_name)": 1}),
        ([tag(2, "b"), tag(2, "c")], {"unique(id)": 2}),
        ([tag(None, "b"), tag(3, None)], {"not_null(id)": 1, "not_null(tag_name)": 1}),
    ],
)
def test_append_with_key_violation_writes_nothing(spark, warehouse, batch, violations):
    warehouse.create(TAGS, create_df(spark, TAGS, [tag(1, "a")]))
    files_before = list_parquet_files(warehouse)
    with pytest.raises(KeyViolationError) as exc_info:
        warehouse.append("tags", create_df(spark, TAGS, batch))
    assert exc_info.value.violations == violations
    assert list_parquet_files(warehouse) == files_before


def test_composite_key_uniqueness_uses_all_key_columns(spark, warehouse):
    warehouse.recreate(POSTS_TAGS)
    links_df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")], POSTS_TAGS.schema
    )
    warehouse.append("posts_tags", links_df)
    with pytest.raises(KeyViolationError, match=r"unique\(post_id,tag_id\)"):
        warehouse.append("posts_tags", links_df.filter("tag_id = 2"))
    assert warehouse.table("posts_tags").count() == 3


def test_failed_transaction_commits_no_tables(spark, warehouse):
    warehouse.create("t", numbers(spark, 1))
    with pytest.raises(KeyViolationError), warehouse.transaction() as transaction:
        transaction.replace("t", numbers(spark, 2))
        assert collect_sorted_rows(warehouse.table("t")) == [(1,)]
        transaction.replace(TAGS, create_df(spark, TAGS, [tag(1, "a"), tag(1, "a")]))
    assert warehouse.names() == ["t"] and collect_sorted_rows(warehouse.table("t")) == [
        (1,)
    ]


def test_sql_tables_and_views_are_restored_from_files_alone(spark, warehouse, tmp_path):
    warehouse.create("t", numbers(spark, 1, 2))
    for statement in (
        "DROP TABLE IF EXISTS made",
        "CREATE TABLE IF NOT EXISTS made PARTITIONED BY (a) AS SELECT a * 10 AS b, a FROM t",
        "CREATE TABLE IF NOT EXISTS made AS SELECT 0 AS other",
        "INSERT INTO made VALUES (30, 3)",
        "CREATE VIEW total AS SELECT sum(b) AS b FROM made WHERE a > 1",
        "ALTER TABLE t ADD COLUMNS (note string)",
        "ALTER TABLE t RENAME TO renamed",
        "CREATE TABLE dropped AS SELECT 1 AS a",
        "DROP TABLE dropped",
    ):
        warehouse.execute(statement)
    [unused_dir] = warehouse.unused_folders()
    assert "/data/dropped-" in unused_dir

    # A copy at a different path has no catalog entries, which simulates a later session.
    warehouse_copy = Warehouse(
        spark.newSession(),
        str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")),
    )
    assert sorted(warehouse_copy.names()) == ["made", "renamed", "total"]
    assert collect_sorted_rows(warehouse_copy.table("total")) == [(50,)]
    assert collect_sorted_rows(
        warehouse_copy.query("SELECT * FROM renamed WHERE a = :a", a=2)
    ) == [(2, None)]
    assert all(
        "/copy/" in path for path in warehouse_copy.table("renamed").inputFiles()
    )
    warehouse_copy.execute("DROP TABLE made")
    warehouse_copy.execute("CREATE TABLE made AS SELECT 7 AS b, 7 AS a")
    assert collect_sorted_rows(warehouse_copy.table("total")) == [(7,)]


def test_failed_query_leaves_current_database_unchanged(spark, warehouse):
    with pytest.raises(AnalysisException):
        warehouse.query("SELECT * FROM missing")
    with pytest.raises(TableNotFound):
        warehouse.table("missing")
    assert spark.catalog.currentDatabase() == "default"


def test_allows_spaces_in_root_and_rejects_path_traversal_in_table_name(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "my warehouse"))
    warehouse.create("t", numbers(spark, 1))
    warehouse.execute("CREATE TABLE copied AS SELECT * FROM t")
    assert collect_sorted_rows(warehouse.table("copied")) == [(1,)]
    with pytest.raises(ValueError):
        warehouse.create("../t", numbers(spark, 1))


def test_attached_files_are_read_only(spark, warehouse, staging):
    staging.write("tags", create_df(spark, TAGS, [tag(1, "a")]))
    warehouse.attach(TAGS, staging.path("tags"))
    with pytest.raises(AnalysisException):
        warehouse.execute("INSERT OVERWRITE tags SELECT 2, 'b', 0, 0, 0")
    renamed_df = with_dump_names(warehouse.table("tags"))
    assert renamed_df.columns == [
        "Id",
        "TagName",
        "Count",
        "ExcerptPostId",
        "WikiPostId",
    ]
    warehouse.drop("tags")
    assert not warehouse.exists("tags") and collect_sorted_rows(
        staging.read(TAGS), "id"
    ) == [(1,)]


def apply_changes(table, changes):
    schema = "id long, text string, is_deleted boolean"
    with table.warehouse.transaction() as transaction:
        table.apply(transaction, table.warehouse.spark.createDataFrame(changes, schema))


def test_upsert_reads_and_rewrites_only_affected_key_ranges(spark, warehouse):
    ids_df = spark.range(20_000).union(spark.range(2**62, 2**62 + 1))
    warehouse.create(
        PAIRS_TABLE, ids_df.withColumn("text", F.md5(F.col("id").cast("string")))
    )
    table = RangedTable(warehouse, PAIRS_TABLE, ["id"], range_bytes=50_000)
    apply_changes(table, [(0, None, True), (1, "first", False), (-1, "new", False)])
    files_before = set(warehouse.table("pairs").inputFiles())
    affected_files = set(table.records(near=spark.range(1, 2)).inputFiles())

    apply_changes(table, [(1, None, False)])
    files_after = set(warehouse.query("FROM pairs").inputFiles())
    assert (
        files_before - files_after == affected_files
        and len(affected_files) == len(files_after - files_before) == 1
        and len(files_after) > 10
    )
    assert collect_sorted_rows(warehouse.query("SELECT * FROM pairs WHERE id < 2")) == [
        (-1, "new"),
        (1, None),
    ]
    assert (
        table.live_records().count() == 20_001 and len(warehouse.unused_folders()) == 2
    )


@pytest.mark.parametrize("keep_deletions", [False, True])
def test_ranged_table_supports_regular_table_operations(
    spark, warehouse, keep_deletions
):
    warehouse.recreate(replace(PAIRS_TABLE, primary_key=("id",)))
    table = RangedTable(warehouse, PAIRS_TABLE, ["id"], keep_deletions=keep_deletions)
    apply_changes(
        table, [(1, "a", False), (2, "b", False), (3, None, True), (4, None, True)]
    )
    assert warehouse.names() == ["pairs"] and "Join" not in get_physical_plan(
        warehouse.table("pairs")
    )

    warehouse.append("pairs", spark.range(3, 4))
    warehouse.execute("ALTER TABLE pairs ADD COLUMNS (note string)")
    warehouse.execute("INSERT INTO pairs VALUES (5, 'e', 'noted')")
    with pytest.raises(KeyViolationError):
        Warehouse(spark, warehouse.root).execute("INSERT INTO pairs (id) VALUES (2)")
    assert (
        collect_sorted_rows(table.records().filter("is_deleted"), "id")
        == [(4,)] * keep_deletions
    )

    apply_changes(table, [(1, None, True), (3, "c", False)])
    assert collect_sorted_rows(warehouse.table("pairs")) == [
        (2, "b", None),
        (3, "c", None),
        (5, "e", "noted"),
    ]
    warehouse.execute("DROP TABLE IF EXISTS pairs")
    assert warehouse.names() == [] and table.records().isEmpty()


def test_aborted_transaction_leaves_ranged_table_unchanged(spark, warehouse):
    table = RangedTable(warehouse, PAIRS_TABLE, ["id"])
    apply_changes(table, [(0, "old", False)])
    with pytest.raises(
        ValueError, match="already changed"
    ), warehouse.transaction() as transaction:
        table.apply(transaction, spark.range(1))
        table.apply(transaction, spark.range(2))
    assert collect_sorted_rows(warehouse.query("FROM pairs")) == [(0, "old")]


def test_key_constraints_are_enforced_for_all_insert_variants(spark, warehouse):
    warehouse.recreate(TAGS, POSTS_TAGS)
    warehouse.execute("INSERT INTO tags VALUES (1, 'INSERT INTO tags', 0, NULL, NULL)")
    invalid_inserts = {
        "/* again */ insert into table `Tags` SELECT * FROM tags": r"unique\(id\)",
        "INSERT INTO tags BY NAME SELECT 2 AS id, 'b' AS tag_name": r"not_null\(tag_count\)",
        "WITH t AS (FROM tags) INSERT OVERWRITE tags FROM t UNION ALL FROM t": "unique",
        "FROM tags INSERT INTO posts_tags SELECT 1, 1, 'a' INSERT INTO tags SELECT *": "unique",
    }
    for statement, error_pattern in invalid_inserts.items():
        with pytest.raises(KeyViolationError, match=error_pattern):
            warehouse.execute(statement)
    with pytest.raises(AnalysisException):
        warehouse.execute("INSERT INTO IDENTIFIER('ta' || 'gs') SELECT * FROM tags")
    warehouse.execute("EXPLAIN INSERT OVERWRITE tags SELECT * FROM tags")
    assert collect_sorted_rows(warehouse.table("tags"), "id", "tag_name") == [
        (1, "INSERT INTO tags")
    ]
    assert warehouse.query("FROM posts_tags").isEmpty()

    warehouse.execute("INSERT OVERWRITE tags SELECT id + 1, * EXCEPT (id) FROM tags")
    assert collect_sorted_rows(warehouse.query("SELECT id FROM tags")) == [(2,)]
    assert warehouse.definition("tags") == TAGS


def test_registers_staged_tables_as_prefixed_views(spark, staging):
    staging.write_all(
        {"tags": create_df(spark, TAGS, [tag(1, "a")]), "numbers": numbers(spark, 1, 1)}
    )
    staging.register_views(TAGS, "numbers", prefix="my_")
    assert spark.sql("SELECT * FROM my_tags JOIN my_numbers ON a = id").count() == 2
