"""Published tables: Parquet folders that are swapped in atomically and queried with Spark SQL."""

from askhouse.warehouse.ranged import RangedTable
from askhouse.warehouse.tables import (
    TableExists,
    TableNotFound,
    Transaction,
    Warehouse,
    folder_value,
    no_rows,
)

__all__ = [
    "RangedTable",
    "TableExists",
    "TableNotFound",
    "Transaction",
    "Warehouse",
    "folder_value",
    "no_rows",
]
