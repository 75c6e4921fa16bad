"""Incremental conformance: raw table rows to the conformed (silver) tables.

The raw table is read as a stream, so each run conforms only rows appended
since the last run.  Before the rule filter, ``observe`` counts the rows that
break each named rule; the counts of every micro-batch are taken from the
query progress after the run and returned as a small report.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import RULES_BY_ENTITY, passes
from ..operators.conform import conform


def conform_stream(spark: SparkSession, entity: str, raw_path: str, raw_schema: T.StructType,
                   table_path: str, checkpoint_path: str, as_of: str | None
                   ) -> list[dict[str, object]]:
    """Append newly ingested raw rows, conformed and filtered, to the silver table.

    Returns one record per micro-batch with the input row count and the
    number of rows breaking each rule.
    """
    rules = RULES_BY_ENTITY[entity]
    raw = spark.readStream.schema(raw_schema).parquet(raw_path)
    checked = conform(entity, raw, as_of, enforce=False)
    name = f"rules_{entity}"
    observed = checked.observe(
        name, F.count(F.lit(1)).alias("input_rows"),
        *[F.expr(f"count_if(NOT {passes(r)})").alias(r.name) for r in rules])
    kept = observed.filter(" AND ".join(f"({r.sql})" for r in rules))
    query = (kept.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_path)
             .outputMode("append")
             .trigger(availableNow=True)
             .queryName(f"conform_{entity}")
             .start(table_path))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"conformance of {entity} failed: {query.exception()}")
    report = []
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(name)
        if metrics is not None:
            report.append({"batch_id": progress.batchId, **metrics.asDict()})
    return report
