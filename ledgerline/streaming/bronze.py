"""Incremental, exactly-once ingestion of landed feed files into raw tables.

A file-source stream picks up only files it has not seen (its checkpoint
records them), keeps every record exactly as it arrived, adds landing
lineage and appends to the raw table through the file sink, whose commit
log makes the append exactly once across stops and restarts.  Runs use an
``availableNow`` trigger: take everything that has landed, then stop.

The stream's schema is the declared schema of the feed's known fields plus
any new fields found in the landing files; a field that appears later
becomes a new nullable column, NULL in earlier rows.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.quality import raw_records
from ..session import file_system
from ..sources.feeds import FEEDS, feed_schema
from ..sources.merged_files import read_files, table_files


def evolve_schema(spark: SparkSession, source: str | list[str], entity: str, source_format: str = "parquet",
                  known: T.StructType | None = None) -> T.StructType:
    """Declared fields first (with their declared types), then any new fields.

    New fields are taken from the schema Spark infers for the landed files;
    for Parquet that is a footer read, for JSON Lines an inference pass.
    """
    declared = known or feed_schema(entity, with_lineage=True)
    if source_format == "json" and "_corrupt_record" not in declared.names:
        declared = T.StructType([*declared.fields, T.StructField("_corrupt_record", T.StringType())])
    reader = spark.read.format(source_format)
    if source_format == "parquet":
        reader = reader.option("mergeSchema", "true")
    try:
        found = reader.load(source).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return declared
        raise
    names = {f.name for f in declared.fields}
    extra = [T.StructField(f.name, f.dataType, True) for f in found.fields if f.name not in names]
    return T.StructType([*declared.fields, *extra])


def remembered_schema(spark: SparkSession, source: str, entity: str, memory: str,
                      source_format: str = "parquet") -> T.StructType:
    """The feed's schema, widened only by files that landed since the last call.

    The folder ``memory`` keeps the name of every file looked at so far, with
    the schema known by then.  Files in it are listed, but not opened again.
    """
    try:
        landed = spark.read.format("binaryFile").load(source).select("path")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return evolve_schema(spark, source, entity, source_format)
    fs, folder = file_system(spark, memory)
    known = None
    if fs.exists(folder):
        seen = spark.read.schema("path STRING, schema STRING").parquet(memory)
        # A schema only ever gains fields, so the longest text is the latest one.
        known = seen.selectExpr("max_by(schema, length(schema))").first()[0]
    if known is None:
        schema = evolve_schema(spark, source, entity, source_format)
    else:
        schema = T.StructType.fromJson(json.loads(known))
        landed = landed.join(seen, "path", "left_anti")
        new = [r.path for r in landed.collect()]
        if not new:
            return schema
        schema = evolve_schema(spark, new, entity, source_format, known=schema)
    landed.withColumn("schema", F.lit(schema.json())).write.mode("append").parquet(memory)
    return schema


def landed_stream(spark: SparkSession, source: str, schema: T.StructType,
                  source_format: str = "parquet", max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Stream of landed records, oldest files first."""
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(source)
    # Records that do not carry their landing file and time (plain landing
    # files) take them from the file they were read from.
    data = [f"`{c}`" for c in df.columns if c not in ("source_file", "landed_at")]
    file_path = "_metadata.file_path"
    file_time = "_metadata.file_modification_time"
    if "source_file" in df.columns:
        file_path = f"coalesce(source_file, {file_path})"
        file_time = f"coalesce(landed_at, {file_time})"
    return df.selectExpr(*data, f"{file_path} AS source_file", f"{file_time} AS landed_at")


def ingest_feed(spark: SparkSession, source: str, entity: str, table_path: str,
                checkpoint_path: str, source_format: str = "parquet",
                schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append every newly landed record of one feed to its raw table, then stop."""
    schema = schema or evolve_schema(spark, source, entity, source_format)
    raw = raw_records(landed_stream(spark, source, schema, source_format, max_files_per_trigger))
    query = (raw.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_path)
             .outputMode("append")
             .trigger(availableNow=True)
             .queryName(f"ingest_{FEEDS[entity].raw_table}")
             .start(table_path))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest of {entity} failed: {query.exception()}")


def raw_table_schema(entity: str, extra: T.StructType | None = None) -> T.StructType:
    """Schema of a raw table: feed fields, any added fields, then lineage."""
    fields = list(feed_schema(entity, with_lineage=False).fields)
    if extra:
        names = {f.name for f in fields}
        fields += [f for f in extra.fields if f.name not in names
                   and f.name not in ("source_file", "landed_at")]
    lineage = T.StructType.fromDDL(
        "_ingested_at TIMESTAMP, _source_file STRING, _source_file_name STRING, "
        "_source_file_modified TIMESTAMP")
    return T.StructType([*fields, *lineage.fields])


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Batch read of a raw table, whose small files may have been merged since they were appended."""
    return read_files(spark, table_files(spark, table_path) or [table_path])
