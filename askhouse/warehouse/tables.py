"""Creating, replacing, appending to and querying published tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from pathlib import PurePosixPath
from typing import Any, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.definitions import TableDefinition
from askhouse.functions.sql import literal, quoted
from askhouse.operators.keys import enforce_keys
from askhouse.session import run_concurrently
from askhouse.sources import files
from askhouse.sources.scratch import new_scratch_path
from askhouse.warehouse.catalog import (
    MANAGED,
    SqlCatalog,
    is_plain_parquet_ddl,
    strip_location,
)
from askhouse.warehouse.manifest import Entry, Manifest, ManifestFolder


class TableNotFound(LookupError):
    """Raised when the warehouse has no table with the given name."""


class TableExists(Exception):
    """Raised when a create-only write targets an existing table."""


class Warehouse:
    """A set of tables stored under one root folder and persisted across sessions.

    Methods that write a DataFrame accept a table name in place of a definition. The name implies
    a table with the DataFrame's schema and no key constraints.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.manifests = ManifestFolder(spark, f"{self.root}/_manifests")
        self._catalog = SqlCatalog(spark, self.root)

    @classmethod
    def new(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def names(self) -> list[str]:
        return list(self.manifests.latest().entries)

    def exists(self, name: str) -> bool:
        return name in self.manifests.latest().entries

    def entry(self, name: str) -> Entry:
        entry = self.manifests.latest().entries.get(name)
        if entry is None:
            raise TableNotFound(f"There is no table {name} in {self.root}.")
        return entry

    def definition(self, name: str) -> TableDefinition:
        """Return a table's schema and keys as recorded in the manifest."""
        return self.entry(name).table

    def describe(self, *names: str) -> DataFrame:
        """Return one row per column of the given tables, with its position, type and constraints."""
        columns = [
            f"({literal(table.name)}, {literal(field.name)}, {position},"
            f" {literal(field.dataType.simpleString())},"
            f" {field.name in table.primary_key}, {field.name in table.required})"
            for table in map(self.definition, names)
            for position, field in enumerate(table.schema, 1)
        ]
        return self.spark.sql(f"VALUES {', '.join(columns)}").toDF(
            "table_name",
            "column_name",
            "column_position",
            "data_type",
            "is_primary_key",
            "is_required",
        )

    def table(self, name: str) -> DataFrame:
        """Return the table's current snapshot, which stays readable after the table is replaced."""
        return self.read(self.entry(name))

    def read(self, entry: Entry) -> DataFrame:
        if entry.ddl:
            return self.query(
                f"SELECT * FROM {self._catalog.qualified(entry.table.name)}"
            )
        paths = [f"{self.root}/{folder}" for folder in entry.folders]
        if not paths:
            return no_rows(self.spark, entry.table)
        return self.spark.read.schema(entry.table.schema).parquet(*paths)

    def transaction(self) -> Transaction:
        """Return a context manager that commits its changes atomically, or not at all on error."""
        return Transaction(self, self.manifests.latest())

    def create(self, table: TableDefinition | str, df: DataFrame) -> None:
        """Write a new table. Raises TableExists without making changes if it already exists."""
        with self.transaction() as transaction:
            table = _resolve_table_definition(table, df)
            if self.exists(table.name):
                raise TableExists(f"Table {table.name} already exists in {self.root}.")
            transaction.replace(table, df)

    def replace(self, table: TableDefinition | str, df: DataFrame) -> DataFrame:
        """Create or replace a table, including its schema and keys, and return the written data."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def append(self, table: TableDefinition | str, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it does not exist.

        Missing columns are filled with null. An unknown column raises ValueError and a key
        constraint violation raises KeyViolation, both before anything is written.
        """
        name = _resolve_table_definition(table, df).name
        if not self.exists(name):
            self.create(table, df)
            return
        with self.transaction() as transaction:
            entry = self.entry(name)
            batch_df = conform_to_schema(df, entry.table)
            enforce_keys(entry.table, batch_df, stored=self.read(entry))
            if entry.ddl:
                batch_df.write.insertInto(self._catalog.qualified(name))
            else:
                new_folders = transaction.write_folders(name, batch_df)
                transaction.put(replace(entry, folders=entry.folders + new_folders))

    def recreate(self, *tables: TableDefinition) -> None:
        """Drop the tables if they exist and create them empty, recording their key constraints."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.put(Entry(table))

    def drop(self, *names: str) -> None:
        with self.transaction() as transaction:
            for name in names:
                transaction.drop(name)

    def attach(self, table: TableDefinition, path: str) -> None:
        """Publish Parquet files in place as a read-only view, without copying or validating them."""
        columns = ", ".join(map(quoted, table.columns))
        location = quoted(files.qualified(self.spark, path))
        with self.transaction() as transaction:
            unkeyed_table = TableDefinition(table.name, table.schema)
            transaction.create_view(
                unkeyed_table, f"SELECT {columns} FROM parquet.{location}"
            )

    def query(self, sql: str, **parameters: Any) -> DataFrame:
        """Return the lazy result of a Spark SQL query, binding its ``:name`` parameter markers."""
        with self._catalog.showing(self.manifests.latest().entries):
            return self.spark.sql(sql, args=parameters or None)

    def execute(self, statement: str) -> DataFrame:
        """Run any Spark SQL statement, persisting the tables and views it creates across sessions.

        Inserted rows are staged in a new folder and committed only if they satisfy the table's key
        constraints. Otherwise KeyViolation lists the violated constraints and nothing changes.
        """
        base_manifest = self.manifests.latest()
        plain_entries = {
            name: entry
            for name, entry in base_manifest.entries.items()
            if not entry.ddl
        }
        staging_names = {name: f"{name}_{uuid4().hex}" for name in plain_entries}
        statement, is_append_by_table = self._catalog.redirect_writes(
            statement, staging_names
        )
        staging_entries = {
            name: self._stand_in(plain_entries[name].table, staging_names[name])
            for name in is_append_by_table
        }
        visible_entries = base_manifest.entries | {
            entry.table.name: entry for entry in staging_entries.values()
        }
        with Transaction(self, base_manifest) as transaction:
            with self._catalog.showing(visible_entries):
                ddl_before = self._catalog.declarations()
                result_df = self.spark.sql(statement)
                ddl_after = self._catalog.declarations()
                for name in ddl_before.keys() - ddl_after.keys():
                    transaction.drop(name)
                for name, ddl in ddl_after.items() - ddl_before.items():
                    transaction.put(self._adopt(name, ddl, base_manifest))
            # A statement that returns columns, such as EXPLAIN INSERT, has written nothing.
            for name, staging_entry in (
                () if result_df.columns else staging_entries.items()
            ):
                base_entry = (
                    plain_entries[name]
                    if is_append_by_table[name]
                    else Entry(plain_entries[name].table)
                )
                inserted_df = self.read(Entry(base_entry.table, staging_entry.folders))
                enforce_keys(base_entry.table, inserted_df, self.read(base_entry))
                transaction.put(
                    replace(
                        base_entry, folders=base_entry.folders + staging_entry.folders
                    )
                )
        return result_df

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced tables and ranges, or by incomplete or rejected writes.

        They are never deleted here, because running queries and loads may still need them.
        """
        entries = self.manifests.latest().entries.values()
        referenced = {
            folder for entry in entries for folder in entry.folders + entry.deletions
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }
        return sorted(
            f"{self.root}/{parent}/{name}"
            for parent in ancestors - {"."} | {"data"}
            for name in files.list_names(self.spark, f"{self.root}/{parent}")
            if f"{parent}/{name}" not in referenced | ancestors
            and not name.startswith(("_", "."))
        )

    def _stand_in(self, table: TableDefinition, name: str) -> Entry:
        """Return an entry for an empty staging table with the same schema, in a writable folder."""
        folder = _new_table_path(table.name)
        files.create_folder(self.spark, f"{self.root}/{folder}")
        ddl = f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet"
        return Entry(replace(table, name=name), (folder,), ddl)

    def _adopt(self, name: str, ddl: str, base_manifest: Manifest) -> Entry:
        """Build the manifest entry for a table or view created, altered or renamed through SQL."""
        table = TableDefinition(
            name, self.spark.table(self._catalog.qualified(name)).schema
        )
        table_type, location = self._catalog.locate(name)
        if table_type == MANAGED:
            # Move the files out of the database folder so a later DROP cannot delete them.
            folder = _new_table_path(name)
            files.move(self.spark, location, f"{self.root}/{folder}")
            return Entry(table, (folder,), None if is_plain_parquet_ddl(ddl) else ddl)
        removed_names = (
            base_manifest.entries.keys() - self._catalog.declarations().keys()
        )
        for base_entry in map(
            base_manifest.entries.get,
            {name, *removed_names} & base_manifest.entries.keys(),
        ):
            if self._catalog.location_of(base_entry) in (location, unquote(location)):
                table = replace(base_entry.table, name=name, schema=table.schema)
                return replace(
                    base_entry, table=table, ddl=base_entry.ddl and strip_location(ddl)
                )
        return Entry(table, ddl=ddl)


class Transaction:
    """Writes tables to new folders and commits them atomically when its ``with`` block exits.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, base_manifest: Manifest) -> None:
        self.warehouse = warehouse
        self._seen = base_manifest
        self._changes: dict[str, Entry | None] = {}

    def replace(self, table: TableDefinition | str, df: DataFrame) -> DataFrame:
        """Write a table, matching columns by name, enforce its keys and return the written data."""
        return self.warehouse.read(self.write(table, df))

    def replace_all(
        self, tables: Sequence[tuple[TableDefinition | str, DataFrame]]
    ) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.warehouse.spark, *[partial(self.write, *table) for table in tables]
        )

    def write(self, table: TableDefinition | str, df: DataFrame) -> Entry:
        """Like ``replace``, but return the table's manifest entry."""
        table = _resolve_table_definition(table, df)
        entry = Entry(
            table, self.write_folders(table.name, conform_to_schema(df, table))
        )
        # Validating the written files avoids recomputing the input and rereads only key columns.
        enforce_keys(table, self.warehouse.read(entry))
        self.put(entry)
        return entry

    def write_folders(
        self, name: str, df: DataFrame, *partition_columns: str
    ) -> tuple[str, ...]:
        """Write table data to a new folder, optionally partitioned by the given columns.

        Returns the leaf folders, which stay unpublished until a manifest entry references them.
        """
        spark, root, folders = (
            self.warehouse.spark,
            self.warehouse.root,
            [_new_table_path(name)],
        )
        df.write.parquet(f"{root}/{folders[0]}", partitionBy=list(partition_columns))
        for column in partition_columns:
            folders = [
                f"{folder}/{subfolder}"
                for folder in folders
                for subfolder in files.list_names(spark, f"{root}/{folder}")
                if subfolder.startswith(f"{column}=")
            ]
        return tuple(folders)

    def declare(self, table: TableDefinition) -> None:
        """Record all keys of a newly written table, including those the caller has verified."""
        self.put(replace(self._changes[table.name], table=table))

    def create_view(self, table: TableDefinition, sql: str) -> None:
        self.put(Entry(table, ddl=f"CREATE VIEW {quoted(table.name)} AS {sql}"))

    def put(self, entry: Entry) -> None:
        self._changes[entry.table.name] = entry

    def drop(self, name: str) -> None:
        self._changes[name] = None

    def has_changed(self, name: str) -> bool:
        return name in self._changes

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None and self._changes:
            self.warehouse.manifests.commit(self._seen, self._changes)


def conform_to_schema(df: DataFrame, table: TableDefinition) -> DataFrame:
    """Reorder and cast columns to match the table schema, filling missing columns with null."""
    unknown_columns = [name for name in df.columns if name not in table.columns]
    if unknown_columns:
        raise ValueError(
            f"Table {table.name} has no column {', '.join(unknown_columns)}."
        )
    if df.schema.simpleString() == table.schema.simpleString():
        return df
    input_columns = {name: F.col(quoted(name)) for name in df.columns}
    return df.select(
        [
            input_columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema
        ]
    )


def no_rows(spark: SparkSession, table: TableDefinition) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).select(), table).filter(F.lit(False))


def folder_value(folder: str, column: str) -> str | None:
    """Parse a column's partition value from a ``Transaction.write_folders`` path, if present."""
    return dict(
        segment.split("=", 1) for segment in folder.split("/") if "=" in segment
    ).get(column)


def _resolve_table_definition(
    table: TableDefinition | str, df: DataFrame
) -> TableDefinition:
    return (
        TableDefinition(table, df.schema.toNullable())
        if isinstance(table, str)
        else table
    )


def _new_table_path(name: str) -> str:
    if not re.fullmatch("[a-z0-9_]+", name):
        raise ValueError(
            f"A table name is made of a to z, digits and underscores, not {name!r}."
        )
    return f"data/{name}-{uuid4().hex}"
