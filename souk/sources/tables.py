"""Typed reads of the marketplace tables.

Each table is one Parquet dataset named ``<root>/<table>.parquet``.  Reads always
apply the declared schema, so columns come back with the marketplace types
whatever the writer chose, and Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from .schemas import OPTIONAL_TABLES, TABLES
from .sinks import path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared types."""
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


class Tables(Mapping):
    """An immutable mapping of table name to DataFrame, read lazily on first use.

    ``replace`` returns a new mapping with some tables swapped, which is how jobs
    that change tables hand on their results without touching their input.
    With ``optional=False`` the optional tables in the folder count as absent.
    """

    def __init__(self, spark: SparkSession, root: str | None, frames: Mapping[str, DataFrame] | None = None,
                 optional: bool = True):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        self._optional = optional

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in TABLES:
                raise KeyError(name)
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def __contains__(self, name) -> bool:
        """Whether the dataset has the table; only optional tables are looked up in the folder."""
        if name in self._frames:
            return True
        if self.root is None or name not in TABLES:
            return False
        return name not in OPTIONAL_TABLES or self._optional and path_exists(self.spark, table_path(self.root, name))

    def __iter__(self):
        return iter(dict.fromkeys([n for n in TABLES if n in self] + list(self._frames)))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self._optional)


def with_optional(t: Mapping[str, DataFrame], names: Iterable[str]) -> list[str]:
    """``names`` and the optional tables that ``t`` has."""
    return [*names, *(n for n in OPTIONAL_TABLES if n in t)]


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None, optional: bool = True) -> Tables:
    """All marketplace tables under ``root``; only the ones a job touches are scanned."""
    t = Tables(spark, root, optional=optional)
    for n in names or ():
        t[n]
    return t
