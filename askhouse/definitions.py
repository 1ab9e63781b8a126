"""Definitions of table schemas, key constraints and source XML record layouts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql.types import StructType


class ForeignKey(NamedTuple):
    """A column whose non-null values reference rows in a parent table."""

    column: str
    parent_table: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, schema and constraints."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns, including the primary key columns."""
        return self.primary_key + self.not_null

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        """The primary key, if any, followed by the unique keys."""
        return ((self.primary_key,) if self.primary_key else ()) + self.unique

    def key_name(self, columns: tuple[str, ...]) -> str:
        """Format a key's name for reports, e.g. ``posts_tags(post_id,tag_id)``."""
        return f"{self.name}({','.join(columns)})"

    def without_foreign_keys(self, columns: Collection[str]) -> TableDefinition:
        """Return a copy of this definition without the foreign keys on the given columns."""
        remaining_keys = tuple(
            key for key in self.foreign_keys if key.column not in columns
        )
        return replace(self, foreign_keys=remaining_keys)


@dataclass(frozen=True)
class XmlField:
    """A mapping from an XML attribute or element to a column.

    The value is read from ``attribute`` on the record, or on its ``child`` element if one is set.
    If no attribute is set, the element's text is used. A ``repeated`` field is an array with one
    value per matching child. ``data_type`` is string, bigint, double, boolean or timestamp_ntz.
    """

    column: str
    data_type: str
    attribute: str | None = None
    child: str | None = None
    repeated: bool = False


@dataclass(frozen=True)
class XmlLayout:
    """The record elements of an XML file and the typed columns parsed from each.

    An empty value in a non-string field is an error, or null if ``empty_is_null`` is set.
    """

    fields: tuple[XmlField, ...] = ()
    row_tag: str = "row"
    root_tags: tuple[str, ...] = ()
    empty_is_null: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]
