"""A stored history of merchant profiles, extended batch by batch.

Each version of the table holds all sightings so far and the profile versions they make
up.  A batch that brings nothing new leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.merchant_history import merchant_sightings, merchant_versions
from .keyed_table import latest_version, write_version
from .tables import stored


def extend_history(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Add valid conformed merchant rows to the history under ``root``; returns its profile versions.

    ``batch`` carries ``source_file`` and ``landed_at``.  Batches may overlap, repeat and
    come in any order: the result depends only on the rows that were ever added.
    """
    sightings, latest = merchant_sightings(batch), latest_version(spark, root)
    if latest:
        known = spark.read.parquet(f"{latest}/sightings")
        sightings = stored(merchant_sightings(known.unionByName(sightings)), "merchant-sightings")
        if sightings.exceptAll(known).isEmpty():
            return spark.read.parquet(f"{latest}/versions")
    else:
        sightings = stored(sightings, "merchant-sightings")
    version = write_version(spark, root, {"sightings": sightings, "versions": merchant_versions(sightings)})
    return spark.read.parquet(f"{version}/versions")
