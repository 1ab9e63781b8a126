"""Exposes a warehouse to Spark SQL as a database of external tables and views."""

import hashlib
import json
import logging
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from askhouse.functions.sql import literal, quoted
from askhouse.sources import files
from askhouse.warehouse.manifest import Entry

_LOG = logging.getLogger(__name__)

# Catalog type of a managed table. Spark deletes its files when it is dropped.
MANAGED = "MANAGED"

_EMPTY_FOLDERS = ("_empty/a", "_empty/b")

# Match string literals, quoted identifiers and comments first, so their contents are skipped.
_WRITE_TARGET_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/
      | \b(?P<verb>INSERT\s+(?:(?P<into>INTO)|OVERWRITE)(?:\s+TABLE)?\b)
        \s*(?P<table>`?\w+`?(?:\.`?\w+`?)*)""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)

# The current database is session-wide state, so threads must hold this lock to change it.
_CURRENT_DATABASE_LOCK = threading.RLock()


class SqlCatalog:
    """A warehouse's SQL database. Its tables are external, so dropping one deletes no files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.database = "askhouse_" + hashlib.sha256(root.encode()).hexdigest()[:16]
        self._spark = spark
        self._root = root
        self._registered: dict[str, Entry] = {}

    @contextmanager
    def showing(self, entries: dict[str, Entry]) -> Iterator[None]:
        """Resolve unqualified SQL table names to ``entries`` for the duration of the block."""
        catalog = self._spark.catalog
        location = literal(f"{self._root}/_statements/{uuid4().hex}")
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
            )
            catalog.setCurrentDatabase(self.database)
            try:
                self._mirror(entries)
                yield
            finally:
                catalog.setCurrentDatabase(previous_database)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{quoted(name)}"

    def declarations(self) -> dict[str, str]:
        """Return the CREATE statement of each table and view, without the database qualifier."""
        qualifier = re.compile(rf"(spark_catalog\.)?{self.database}\.")
        return {
            name: qualifier.sub(
                "", self._answer(f"SHOW CREATE TABLE {self.qualified(name)}")
            )
            for name in self._names("TABLES")
        }

    def locate(self, name: str) -> tuple[str, str]:
        """Return a table's catalog type and location. The location is empty for a view."""
        details = json.loads(
            self._answer(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON")
        )
        return details["type"], details.get("location", "")

    def location_of(self, entry: Entry) -> str | None:
        """Return the location that Spark SQL reads a table from.

        A plain table's location is a glob of its folders plus two empty ones. Spark rejects writes
        to a table with multiple paths, so no statement can modify a published file.
        """
        if entry.ddl:
            return f"{self._root}/{entry.folders[0]}" if entry.folders else None
        for folder in _EMPTY_FOLDERS:
            files.create_folder(self._spark, f"{self._root}/{folder}")
        return f"{self._root}/{{{','.join(entry.folders + _EMPTY_FOLDERS)}}}"

    def redirect_writes(
        self, statement: str, staging_names: dict[str, str]
    ) -> tuple[str, dict]:
        """Rewrite the statement's INSERT targets to their staging tables.

        Returns the rewritten statement and a flag for each redirected table: True for an append
        (INSERT INTO) and False for an overwrite.
        """
        is_append_by_table = {}

        def rewrite_target(match: re.Match) -> str:
            *qualifiers, name = re.findall(r"\w+", (match["table"] or "_").lower())
            if name not in staging_names or qualifiers[-1:] not in (
                [],
                [self.database],
            ):
                return match[0]
            is_append_by_table[name] = bool(match["into"])
            return f"{match['verb']} {staging_names[name]}"

        return _WRITE_TARGET_PATTERN.sub(rewrite_target, statement), is_append_by_table

    def _mirror(self, entries: dict[str, Entry]) -> None:
        existing = self._names("TABLES")
        views = self._names("VIEWS")
        up_to_date = {
            n
            for n in existing
            if n in entries and self._registered.get(n) == entries[n]
        }
        for name in existing - up_to_date:
            if name in views:
                self._spark.sql(f"DROP VIEW {self.qualified(name)}")
            elif name in entries or self.locate(name)[0] != MANAGED:
                self._spark.sql(f"DROP TABLE {self.qualified(name)}")
        for name in up_to_date - views:
            self._spark.catalog.refreshTable(self.qualified(name))
        missing = [entry for name, entry in entries.items() if name not in up_to_date]
        for entry in sorted(missing, key=_is_view):
            self._register(entry)

    def _register(self, entry: Entry) -> None:
        name = entry.table.name
        columns = entry.table.schema.toDDL()
        ddl = entry.ddl or f"CREATE TABLE {quoted(name)} ({columns}) USING parquet"
        if location := self.location_of(entry):
            ddl += f" LOCATION {literal(location)}"
        try:
            self._spark.sql(ddl)
        except AnalysisException as error:
            if not _is_view(entry):
                raise
            _LOG.warning(
                "View %s is left out, as it no longer fits its tables: %s", name, error
            )
            return
        if "\nPARTITIONED BY" in ddl and not _is_view(entry):
            self._spark.catalog.recoverPartitions(self.qualified(name))
        self._registered[name] = entry

    def _names(self, object_type: str) -> set[str]:
        rows = self._spark.sql(f"SHOW {object_type} IN {self.database}").collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _answer(self, statement: str) -> str:
        return self._spark.sql(statement).collect()[0][0]


def is_plain_parquet_ddl(ddl: str) -> bool:
    """Check if DDL from ``SqlCatalog.declarations`` defines only Parquet columns and a location."""
    is_parquet = strip_location(ddl).rstrip().lower().endswith(")\nusing parquet")
    return is_parquet and not re.search(r" DEFAULT | (VAR)?CHAR\(", ddl)


def strip_location(ddl: str) -> str:
    """Remove LOCATION from ``SqlCatalog.declarations`` DDL so the warehouse can be relocated."""
    return re.sub(r"(?m)^LOCATION '.*'$", "", ddl)


def _is_view(entry: Entry) -> bool:
    return (entry.ddl or "").startswith("CREATE VIEW")
