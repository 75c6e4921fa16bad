"""Stored tables: layout, publication in the catalog, and replacement of views.

Every dataset lives under one environment root::

    <root>/<layer>/<name>/...           data files (Parquet)
    <root>/_checkpoints/<layer>/<name>  streaming progress

Streaming tables are appended by checkpointed streams into a fixed folder.
Materialized views and gold tables are rewritten whole into a new version
folder, and the catalog entry is then pointed at it, so readers never see a
half-written table.  Each environment and layer has its own database,
``<env>_<layer>``, and every table carries a comment and tags (domain,
grain, source system, quality layer) as table properties.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..session import file_system, new_work_area

LAYERS = ("bronze", "silver", "silver_l2", "gold")


@dataclass(frozen=True)
class Dataset:
    name: str
    layer: str
    kind: str               # "streaming" or "materialized"
    comment: str
    tags: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Environment:
    """Where an environment's tables live and under which databases they are published."""

    name: str
    root: str

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{layer}/{name}"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_environment(spark: SparkSession, purpose: str) -> Environment:
    """A new environment whose folder and databases no other run shares."""
    root = new_work_area(spark, purpose)
    return Environment(f"run_{root.rpartition('-')[2]}", root)


def register_table(spark: SparkSession, env: Environment, dataset: Dataset, location: str) -> None:
    """Publish (or repoint) a table in its environment and layer database."""
    database = env.database(dataset.layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{dataset.name}`"
    properties = {"quality": dataset.layer, "kind": dataset.kind, **dataset.tags}
    props = ", ".join(f"{_sql_text(k)} = {_sql_text(str(v))}" for k, v in properties.items())
    if spark.catalog.tableExists(f"`{database}`.`{dataset.name}`"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_sql_text(location)}")
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({props})")
        known = {c.lower() for c in spark.table(qualified).columns}
        added = [f"`{c.name}` {c.dataType.simpleString()}" for c in
                 spark.read.option("mergeSchema", "true").parquet(location).schema
                 if c.name.lower() not in known]
        if added:
            spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION {_sql_text(location)} "
                  f"COMMENT {_sql_text(dataset.comment)} TBLPROPERTIES ({props})")


def materialize(df: DataFrame, env: Environment, dataset: Dataset) -> str:
    """Write a view's fresh result into a new version folder and repoint its table."""
    location = f"{env.path(dataset.layer, dataset.name)}/v{time.time_ns()}"
    df.write.mode("errorifexists").parquet(location)
    register_table(df.sparkSession, env, dataset, location)
    return location


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows once to the shared folder and read them back, for results that are read twice."""
    location = new_work_area(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the files are removed again at the end of the block."""
    location = new_work_area(df.sparkSession, purpose)
    try:
        df.write.option("compression", "zstd").parquet(location)
        yield df.sparkSession.read.schema(df.schema).parquet(location)
    finally:
        fs, folder = file_system(df.sparkSession, location)
        fs.delete(folder, True)


def catalog_listing(spark: SparkSession, env: Environment) -> DataFrame:
    """Every table published for an environment: name, layer, kind, location, comment."""
    rows = []
    for layer in LAYERS:
        database = env.database(layer)
        if not spark.catalog.databaseExists(database):
            continue
        for table in spark.catalog.listTables(database):
            props = {r["key"]: r["value"] for r in
                     spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table.name}`").collect()}
            detail = {r["col_name"]: r["data_type"] for r in
                      spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table.name}`").collect()}
            rows.append((table.name, layer, props.get("kind"), detail.get("Location"),
                         table.description))
    return spark.createDataFrame(
        rows, "name STRING, layer STRING, kind STRING, location STRING, comment STRING")


def scan_table(spark: SparkSession, env: Environment, dataset: Dataset,
               streaming: bool = False) -> DataFrame:
    """A published table as a snapshot, or as a stream of the rows appended to it.

    A streaming scan reads the table's folder with its stored schema; on a
    table written by a streaming sink it follows the sink's commit log, so
    only committed files are read.
    """
    path = env.path(dataset.layer, dataset.name)
    if not streaming:
        return spark.table(f"`{env.database(dataset.layer)}`.`{dataset.name}`")
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
