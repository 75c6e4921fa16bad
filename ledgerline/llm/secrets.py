"""Secrets in documents, found once per distinct text and rule version.

A ledger remembers which contents were scanned with which version of which rule.  A run
addresses every document by the hash of its text, scans only pairs that the ledger
lacks, and joins all findings back to every document with that content.  Everything
here is DataFrame code without Python on the executors.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerline.llm.storage import join_texts, stored


class Rule(NamedTuple):
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are matched greedily, so asking for the length at once finds the same ones.
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
LEDGER = "blob string, kind string, version int, spans array<struct<start:long,end:long>>"


def blob_of(text: Column) -> Column:
    """Address of a text's content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _find(texts: DataFrame, rule: Rule) -> DataFrame:
    """Spans of one rule in ``texts`` (blob, text): code points, end exclusive.

    The text is split at the matches; lengths of the parts before a match add up to its start.
    """
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    lengths = (texts.where(F.col("text").rlike(rule.pattern))
               .withColumn("copy", F.monotonically_increasing_id())
               .select("blob", "copy", F.posexplode(parts).alias("at", "part"))
               .select("blob", "copy", "at", F.length("part.gap").alias("gap"), F.length("part.match").alias("match"),
                       F.length("part.value").alias("value")))
    upto = Window.partitionBy("blob", "copy").orderBy("at")
    end = F.sum(F.col("gap") + F.coalesce("match", F.lit(0))).over(upto)
    return (lengths.withColumn("end", end).where(F.col("value") >= rule.least)
            .select("blob", F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                    F.struct((F.col("end") - F.col("match")).alias("start"), "end").alias("span"))
            .groupBy("blob", "kind", "version").agg(F.array_sort(F.collect_set("span")).alias("spans")))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` lacks of the contents of ``docs``, append it, and return the ledger."""
    known = _read_ledger(docs.sparkSession, ledger)
    wanted = F.explode(F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                                 for r in rules)))
    address = lambda c: F.coalesce(c, F.lit(-1))  # a null id is looked up as -1; the content decides
    blobs = docs.select("doc_id", blob_of(F.col("text")).alias("blob")).groupBy("blob").agg(
        address(F.min("doc_id")).alias("carrier"))
    pairs = blobs.select("*", wanted.alias("rule")).select("blob", "carrier", "rule.*")
    unseen = stored(pairs.join(known, ["blob", "kind", "version"], "left_anti")
                    .groupBy("blob", "carrier").agg(F.collect_set("kind").alias("kinds")), "secrets-unseen")
    texts = docs.select(address(F.col("doc_id")).alias("carrier"), blob_of(F.col("text")).alias("blob"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # The condition needs both sides, so contents that the ledger has are never searched.
    match = reduce(lambda a, b: a | b, (F.when(F.array_contains("kinds", r.kind), F.col("text").rlike(r.pattern))
                                        .otherwise(False) for r in rules))
    hits = stored(join_texts(texts, unseen, ["carrier", "blob"]).where(match).select("blob", "text", "kinds"), "secrets-hits")
    found = reduce(DataFrame.unionByName, (
        _find(hits.where(F.array_contains("kinds", r.kind)), r) for r in rules))
    versions = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    scanned = unseen.select("blob", F.explode("kinds").alias("kind")).withColumn("version", versions[F.col("kind")])
    scanned = scanned.join(found, ["blob", "kind", "version"], "left").select(
        "blob", "kind", "version", F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"))
    scanned.write.mode("append").parquet(ledger)
    return _read_ledger(docs.sparkSession, ledger)


def with_secrets(docs: DataFrame, ledger: str, column: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the secrets of every document: an array of (start, order, kind, end), by start.

    ``order`` is the rule's place in ``rules``. ``ledger`` is a folder in shared storage;
    a first run creates it. Null texts count as empty and, like clean texts, get an empty
    array. Documents with the same content get the same findings, whatever their ids. An
    existing column of that name is replaced.
    """
    order = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)))
    current = [F.struct(F.lit(r.kind), F.lit(r.version)) for r in rules]
    findings = (update_ledger(docs, ledger, rules).where(F.size("spans") > 0)
                .where(F.struct("kind", "version").isin(*current))
                .select("blob", "kind", F.explode("spans").alias("span"))
                .groupBy(F.col("blob").alias("__blob")).agg(F.array_sort(F.collect_set(F.struct(
                    F.col("span.start").alias("start"), order[F.col("kind")].alias("order"), "kind",
                    F.col("span.end").alias("end")))).alias("__found")))
    joined = join_texts(docs.withColumn("__blob", blob_of(F.col("text"))), findings, ["__blob"], "left")
    empty = F.array().cast("array<struct<start:long,order:int,kind:string,end:long>>")
    return joined.withColumn(column, F.coalesce("__found", empty)).drop("__blob", "__found")


def redacted(text: Column, secrets: Column) -> Column:
    """The text with a mark such as ``<access>`` in place of each secret of :func:`with_secrets`.

    A secret that begins inside an earlier one is covered by the earlier one's mark.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        mark = F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], mark).otherwise(done["out"]).alias("out"))

    covered = F.aggregate(secrets, start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(secrets) > 0, covered).otherwise(text)
