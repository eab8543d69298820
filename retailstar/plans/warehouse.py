"""The warehouse store: four dimensions and one fact table as Parquet under one root.

Every load writes new folders only: a version of each dimension, its facts by day, and its
quarantined and received lines.  Then it publishes one small manifest that names the folders
in force: each dimension's version, for each day the load whose facts count, and each load's
side tables.  Readers follow the newest manifest, so they see a load whole or not at all, and
a load that fails or stops at any step changes nothing.

One writer at a time is assumed; a second one that publishes the same number fails.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import schemas, storage
from retailstar.session import join_by_hash

MANIFESTS = "_manifests"
_VERSION = re.compile(r"^v(\d{6})$")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        join_by_hash(spark)

    # ---------------------------------------------------------------- file system
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, path: str) -> bool:
        return storage.exists(self.spark, path)

    def children(self, path: str) -> list[str]:
        return storage.list_names(self.spark, path)

    def touch(self, path: str) -> None:
        storage.touch(self.spark, path)

    def remove_staged(self, path: str) -> None:
        """Delete a folder this store staged in the current load (never user data)."""
        if path.startswith(self.root + "/"):
            storage.remove_tree(self.spark, path)

    # ---------------------------------------------------------------- manifest
    def manifest(self) -> dict:
        """``dimensions``: version folder by table; ``days``: [load folder, rows] by date key;
        ``replaced``: the date keys of a load folder that a later load replaced; ``side``:
        folders by side table and load id."""
        names = [n for n in self.children(self.path(MANIFESTS)) if n.endswith(".json")]
        if not names:
            return {"dimensions": {}, "days": {}, "replaced": {}, "side": {}}
        return json.loads(storage.read_text(self.spark, self.path(MANIFESTS, max(names))))

    def publish(self, dimensions: dict[str, str], days: dict | None = None, side: dict | None = None) -> None:
        """Make a load visible: the named dimension versions, its days (they replace the
        stored ones) and its side tables ({table: (load id, folder)})."""
        new = self.manifest()
        new["dimensions"] |= dimensions
        for day in (days or {}).keys() & new["days"].keys():
            new["replaced"].setdefault(new["days"][day][0], []).append(int(day))
        new["days"] |= days or {}
        for table, (load_id, folder) in (side or {}).items():
            new["side"].setdefault(table, {})[load_id] = folder
        number = len([n for n in self.children(self.path(MANIFESTS)) if n.endswith(".json")]) + 1
        storage.write_once(self.spark, self.path(MANIFESTS, f"{number:08d}.json"), json.dumps(new))

    # ---------------------------------------------------------------- dimensions
    def committed_version(self, table: str) -> str | None:
        version = self.manifest()["dimensions"].get(table)
        return self.path(table, version) if version else None

    def dimension(self, table: str) -> DataFrame | None:
        """The published version of a dimension, or None before the first load."""
        where = self.committed_version(table)
        return self.read_staged(table, where) if where else None

    def table(self, table: str) -> DataFrame:
        """Any warehouse table; an absent one reads as an empty frame of its schema."""
        if table == "fact_sales":
            return self.facts()
        df = self.dimension(table)
        return self.spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[table]) if df is None else df

    def stage_dimension(self, table: str, df: DataFrame) -> str:
        """Write a new, not yet visible version of a dimension; returns its folder's name."""
        taken = [int(m.group(1)) for m in map(_VERSION.match, self.children(self.path(table))) if m]
        version = f"v{max(taken, default=0) + 1:06d}"
        schema = schemas.WAREHOUSE_SCHEMAS[table]
        (df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
         .write.mode("errorifexists").parquet(self.path(table, version)))
        return version

    def read_staged(self, table: str, where: str) -> DataFrame:
        return self.spark.read.schema(schemas.WAREHOUSE_SCHEMAS[table]).parquet(where)

    # ---------------------------------------------------------------- facts
    def facts(self) -> DataFrame:
        """The facts of every day, each from the load that wrote the day last."""
        manifest = self.manifest()
        folders = sorted({folder for folder, _ in manifest["days"].values()})
        if not folders:
            return self.spark.createDataFrame([], schemas.FACT_SALES)
        root = self.path("fact_sales")
        schema = T.StructType([*schemas.FACT_SALES.fields, T.StructField("load", T.StringType())])
        found = (self.spark.read.schema(schema).option("basePath", root)
                 .parquet(*[f"{root}/load={folder}" for folder in folders]))
        for folder in folders:
            if gone := manifest["replaced"].get(folder):
                found = found.where(~((F.col("load") == folder) & F.col("date_sk").isin(gone)))
        return found.select(*schemas.FACT_SALES.fieldNames())

    def stage_facts(self, folder: str, facts: DataFrame) -> str:
        """Write a load's facts by day, not yet visible; returns their path."""
        where = self.path("fact_sales", f"load={folder}")
        facts.write.mode("errorifexists").partitionBy("date_sk").parquet(where)
        return where

    # ---------------------------------------------------------------- per-load tables
    def stage_side(self, table: str, folder: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write one load's part of a side table, not yet visible; returns its path."""
        where = self.path(table, f"part={folder}")
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(where)
        return where

    def side_table(self, table: str, schema: T.StructType | None = None, but: str | None = None) -> DataFrame | None:
        """The published parts of a side table, without those of load ``but``."""
        folders = [f for load_id, f in self.manifest()["side"].get(table, {}).items() if load_id != but]
        if not folders:
            return None
        root = self.path(table)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.option("basePath", root).parquet(*[f"{root}/part={f}" for f in folders])
