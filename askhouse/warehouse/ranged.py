"""Upserts and deletes on a large table that rewrite only the affected id range partitions.

The table remains plain Parquet, with one folder per range. A merge writes new folders for the
affected ranges, and the warehouse publishes them together with the unchanged ones.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from askhouse.definitions import TableDefinition
from askhouse.functions.sql import quoted
from askhouse.sources import files
from askhouse.warehouse.manifest import Entry
from askhouse.warehouse.tables import (
    Transaction,
    Warehouse,
    conform_to_schema,
    folder_value,
)

DELETED_COLUMN = "is_deleted"

_RANGE, _KIND = "id_range", "row_kind"
# Ranges are split once they exceed this multiple of their target size.
_GROWTH_FACTOR = 4


class RangedTable:
    """A range-partitioned warehouse table with one row per key, updated incrementally.

    Ranges are based on the first key column, or on its hash if it isn't an integer, and hold
    about ``range_bytes`` each. Loaded or appended rows are assigned to ranges on the next merge.

    The table's *records* are its rows plus ``is_deleted`` and the ``hidden_schema`` columns, which
    are not visible in SQL. With ``keep_deletions``, a deleted record is stored alongside the table
    as a tombstone, so it can take precedence over a late-arriving older version.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: TableDefinition,
        key: Sequence[str],
        hidden_schema: StructType | None = None,
        keep_deletions: bool = False,
        range_bytes: int = 32 << 20,
    ) -> None:
        self.warehouse = warehouse
        self.range_bytes = range_bytes
        self._table = table
        self._key = list(key)
        self._hidden = list(hidden_schema or [])
        self._keep_deletions = keep_deletions

    def exists(self) -> bool:
        return self.warehouse.exists(self._table.name)

    def records(self, near: DataFrame | None = None) -> DataFrame:
        """Return the record for each key, including tombstones.

        If ``near`` is given, read only the ranges that its first key column falls into.
        """
        entry = self._entry()
        return self._read(entry, self._folders_near(entry, near))

    def live_records(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``records``, but exclude tombstones."""
        entry = self._entry()
        return self._read(
            entry, self._folders_near(entry, near) - {*entry.deletions}
        ).drop(DELETED_COLUMN)

    def reset(self, transaction: Transaction, records_df: DataFrame) -> DataFrame:
        """Overwrite the table with the given live records and return the written data."""
        unkeyed_table = TableDefinition(
            self._table.name, self._stored(self._table).schema
        )
        entry = transaction.write(unkeyed_table, records_df)
        transaction.put(replace(entry, table=self._table))
        return self.warehouse.read(entry)

    def apply(self, transaction: Transaction, changes_df: DataFrame) -> None:
        """Upsert the changed records by key.

        ``changes_df`` must have at most one record per key. It is read more than once, so
        materialize it if it is expensive to compute. A transaction can change a table only once.
        """
        if transaction.has_changed(self._table.name):
            raise ValueError(
                f"This transaction has already changed table {self._table.name}."
            )
        entry = self._entry()
        affected_folders = self._folders_near(entry, changes_df)
        if num_ranges := self._ranges_wanted(entry, affected_folders):
            affected_folders = {*entry.folders, *entry.deletions}
            entry = replace(
                entry,
                range_bits=self._bits_for(
                    self._read(entry, affected_folders), num_ranges
                ),
            )

        existing_df = self._read(entry, affected_folders)
        changes_df = conform_to_schema(
            changes_df, TableDefinition(self._table.name, existing_df.schema)
        )
        join_key = F.struct(*map(quoted, self._key))
        unchanged_df = existing_df.join(
            changes_df.select(join_key.alias("_key")), join_key == F.col("_key"), "anti"
        )
        merged_df = changes_df.unionByName(unchanged_df).withColumns(
            {
                _KIND: F.when(F.col(DELETED_COLUMN), "deleted").otherwise("live"),
                _RANGE: self._range(entry.range_bits),
            }
        )
        if not self._keep_deletions:
            merged_df = merged_df.filter(F.col(_KIND) == "live")
        if entry.range_bits is not None:
            merged_df = merged_df.hint("rebalance", _RANGE)
        written_folders = transaction.write_folders(
            self._table.name, merged_df.drop(DELETED_COLUMN), _KIND, _RANGE
        )

        def replace_affected(folders: Sequence[str], row_kind: str) -> tuple[str, ...]:
            new_folders = [
                folder
                for folder in written_folders
                if folder_value(folder, _KIND) == row_kind
            ]
            return (
                *(folder for folder in folders if folder not in affected_folders),
                *new_folders,
            )

        folders = replace_affected(entry.folders, "live")
        deletions = replace_affected(entry.deletions, "deleted")
        transaction.put(replace(entry, folders=folders, deletions=deletions))

    def _entry(self) -> Entry:
        entry = self.warehouse.manifests.latest().entries.get(
            self._table.name, Entry(self._table)
        )
        if entry.ddl:
            raise ValueError(
                f"{self._table.name} is no plain table. Replace it before a merge."
            )
        return entry

    def _stored(self, table: TableDefinition) -> TableDefinition:
        return replace(
            table, schema=StructType([*table.schema, *self._hidden]).toNullable()
        )

    def _read(self, entry: Entry, folders: Collection[str]) -> DataFrame:
        def read_selected(candidates: Sequence[str]) -> DataFrame:
            selected = tuple(folder for folder in candidates if folder in folders)
            return self.warehouse.read(Entry(self._stored(entry.table), selected))

        live_df = read_selected(entry.folders).withColumn(DELETED_COLUMN, F.lit(False))
        if not entry.deletions:
            return live_df
        tombstones_df = read_selected(entry.deletions).withColumn(
            DELETED_COLUMN, F.lit(True)
        )
        if appended := [
            folder for folder in entry.folders if not folder_value(folder, _RANGE)
        ]:
            tombstones_df = tombstones_df.join(
                read_selected(appended), self._key, "anti"
            )
        return live_df.unionByName(tombstones_df)

    def _range(self, bits: int | None) -> Column:
        """Return the range id for ranges ``2**bits`` wide. A small table has a single range."""
        if bits is None:
            return F.lit(0)
        first_key = F.col(quoted(self._key[0]))
        is_integer = isinstance(self._table.schema[self._key[0]].dataType, IntegralType)
        numeric_key = (
            F.coalesce(first_key.cast("bigint"), F.lit(0))
            if is_integer
            else F.xxhash64(first_key)
        )
        return F.shiftright(numeric_key, bits)

    def _folders_near(self, entry: Entry, keys_df: DataFrame | None) -> set[str]:
        """Return the folders that may contain the keys, including all unpartitioned folders."""
        range_by_folder = {
            name: folder_value(name, _RANGE) for name in entry.folders + entry.deletions
        }
        if keys_df is None or entry.range_bits is None:
            return set(range_by_folder)
        key_ranges_df = keys_df.select(
            self._range(entry.range_bits).cast("string").alias(_RANGE)
        )
        matched_df = key_ranges_df.filter(
            F.col(_RANGE).isin([*filter(None, range_by_folder.values())])
        )
        selected_ranges = {None, *matched_df.agg(F.collect_set(_RANGE)).first()[0]}
        return {
            folder
            for folder, range_id in range_by_folder.items()
            if range_id in selected_ranges
        }

    def _ranges_wanted(self, entry: Entry, affected_folders: Collection[str]) -> int:
        """Return the number of ranges to repartition the table into, or 0 if not needed."""
        max_bytes = _GROWTH_FACTOR * self.range_bytes
        if entry.range_bits == 0 or self._size(affected_folders) <= max_bytes:
            return 0
        table_bytes = self._size(entry.folders)
        range_ids = {folder_value(folder, _RANGE) for folder in entry.folders} - {None}
        return (
            table_bytes // self.range_bytes
            if table_bytes > max_bytes * max(len(range_ids), 1)
            else 0
        )

    def _bits_for(self, records_df: DataFrame, num_ranges: int) -> int:
        """Estimate the largest bit width that yields at least ``num_ranges`` non-empty ranges.

        Empty ranges are not counted, so gaps between ids don't matter.
        """
        bit_widths = range(0, 64, 2)
        counts_df = records_df.agg(
            *[F.approx_count_distinct(self._range(bits)) for bits in bit_widths]
        )
        return max(
            (bits for bits, n in zip(bit_widths, counts_df.first()) if n >= num_ranges),
            default=0,
        )

    def _size(self, folders: Collection[str]) -> int:
        spark = self.warehouse.spark
        root = self.warehouse.root
        return sum(files.size_in_bytes(spark, f"{root}/{folder}") for folder in folders)
