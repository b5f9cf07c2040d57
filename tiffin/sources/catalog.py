"""Warehouse tables: Parquet tables in the Spark catalog, one database per layer.

Every table is partitioned, by a key bucket or by month. Tables merged on read
are only appended to. The others are written with dynamic partition overwrite,
so a load replaces exactly the partitions it recomputed and leaves the rest
untouched. A partition that a load empties is cleared with a static ``INSERT
OVERWRITE ... PARTITION`` of no rows, so Spark itself removes its files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.latest import latest_by_key
from tiffin.schemas import DISTINCT_COLUMNS, WAREHOUSE_TABLES, TableSpec, split_columns, table_columns
from tiffin.session import apply_settings


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class WarehouseTables:
    """The warehouse's tables under one root folder.

    ``name`` prefixes the three databases (``<name>_stg``, ``<name>_dds``,
    ``<name>_cdm``); by default it is derived from the root, so the same
    folder always maps to the same databases.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None,
                 specs: tuple[TableSpec, ...] = WAREHOUSE_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or "tiffin_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.specs = {spec.qualified: spec for spec in specs}
        apply_settings(spark)

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def qualified(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.database(layer)}.{name}"

    def location(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def create_layers(self) -> DataFrame:
        """Create the databases and every table if missing; safe to repeat.

        A table whose files another session has written is opened with all its rows.
        """
        for layer in sorted({spec.layer for spec in self.specs.values()}):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")
        for spec in self.specs.values():
            name = self.qualified(spec.qualified)
            if self.spark.catalog.tableExists(name):
                continue
            plain = ", ".join(f"'parquet.enable.dictionary#{c}' = 'false'" for c in table_columns(spec) if c in DISTINCT_COLUMNS)
            self.spark.sql(f"CREATE TABLE {name} ({spec.columns}) USING parquet {f'OPTIONS ({plain}) ' if plain else ''}"
                           f"PARTITIONED BY ({', '.join(spec.partitions)}) LOCATION '{self.location(spec.qualified)}'")
            if self._is_on_disk(spec.qualified):
                # Another process wrote this table; its catalog may not be ours.
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return self.describe()

    def _is_on_disk(self, table: str) -> bool:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.location(table))
        return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)

    def describe(self) -> DataFrame:
        rows = [(spec.layer, spec.name, self.qualified(spec.qualified), ", ".join(spec.partitions),
                 len(table_columns(spec))) for spec in self.specs.values()]
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, catalog_name string, partitioned_by string, columns int")

    def read(self, table: str, months: Collection[str] | None = None) -> DataFrame:
        """The current rows of a table; with ``months``, those of keys first seen in them.

        Other months of a table that is merged on read are not opened, and only
        months in which a key was sent again are merged.
        """
        rows = self.versions(table)
        if months is not None:
            rows = rows.where(F.col("_month").isin(list(months)))
        spec = self.specs[table]
        if not spec.keys:
            return rows
        months = [r[0] for r in rows.where("_revises").select("_month").distinct().collect()]
        if not months:
            return rows
        revised = F.col("_month").isin(months)
        merged = latest_by_key(rows.where(revised), spec.keys, spec.order).select(*rows.columns)
        return rows.where(~revised).unionByName(merged)

    def versions(self, table: str) -> DataFrame:
        """All stored rows of a table, replaced versions included."""
        return self.spark.table(self.qualified(table))

    def _gathered(self, table: str, df: DataFrame) -> DataFrame:
        """Rows of a partition come together before writing, so that not every task
        writes a file into each; Spark splits a partition that is large."""
        spec = self.specs[table]
        return df.select(*table_columns(spec)).hint("rebalance", *[F.col(name) for name in spec.partitions])

    def write(self, table: str, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` with its rows."""
        self._gathered(table, df).write.insertInto(self.qualified(table), overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows in new files; files that are there stay as they are."""
        self._gathered(table, df).write.insertInto(self.qualified(table), overwrite=False)
        # A stream's micro-batch writes in a session of its own; this one would not see the new files.
        self.spark.catalog.refreshTable(self.qualified(table))

    def clear(self, table: str, partitions: list[dict]) -> None:
        """Empty the given partitions (each a mapping of partition column to value)."""
        if not partitions:
            return
        spec = self.specs[table]
        data_defs = [d for d in split_columns(spec.columns) if d.split(" ", 1)[0] not in spec.partitions]
        data_cols = [d.split(" ", 1)[0] for d in data_defs]
        empty = self.spark.createDataFrame([], ", ".join(data_defs))
        view = f"_tiffin_empty_{self.name}_{spec.layer}_{spec.name}"
        empty.createOrReplaceTempView(view)
        for part in partitions:
            spec_sql = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in part.items())
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION ({spec_sql}) "
                           f"SELECT {', '.join(data_cols)} FROM {view}")
        self.spark.catalog.dropTempView(view)

    def rewrite(self, table: str, df: DataFrame, touched: list[dict]) -> None:
        """Make the touched partitions hold exactly the rows of ``df``.

        ``df`` replaces the partitions it has rows for; touched partitions it
        leaves empty are then cleared, so they are dropped rather than kept
        stale. ``df`` is worked out once and must not read ``table`` itself.
        """
        before = self._files(table)
        self.write(table, df)
        # A replaced partition has new files only; one that got no rows still has its old ones.
        partitions = self.specs[table].partitions
        left = before & self._files(table) if before else set()
        stale = {"/".join(unquote(name).split("/")[-1 - len(partitions):-1]) for name in left}
        self.clear(table, [p for p in touched if "/".join(f"{c}={p[c]}" for c in partitions) in stale])

    def _files(self, table: str) -> set[str]:
        return set(self.versions(table).inputFiles())

    def row_count(self, table: str) -> int:
        return self.read(table).count()


def bucket_of(col, buckets: int):
    """The bucket of a key: a stable hash modulo the bucket count."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")

