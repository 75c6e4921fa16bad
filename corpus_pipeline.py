"""Prepare the documents table for training: filter, deduplicate, clean and tokenise it.

Each stage reads the table that the stage before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import bpe, decontaminate, near_duplicates, quality, secrets
from ledgerline.llm.jobs import read_table, tokenizer_path
from ledgerline.llm.storage import join_small, stored
from ledgerline.session import new_work_area


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the text and site classifier accepts."""
    scored = quality.with_quality(docs, read_table(spark, sf_dir, "labels"), F.col("source"), F.col("lang"),
                                  prefix="__quality_")
    return scored.where("__quality_keep").select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number for each row, as ids can repeat or be missing."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "corpus-rows")


def _by_row(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("__row").alias("doc_id"), "text")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row is not among the stored ``dropped`` rows."""
    return join_small(numbered, dropped, ["__row"], "left_anti").drop("__row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts, that with the least id."""
    numbered = _numbered(docs)
    linked = stored(near_duplicates.similar_documents(_by_row(numbered)).where("links > 0").select(
        F.col("doc_id").alias("__row"), "class_id"), "corpus-similar")
    members = stored(join_small(numbered.select("__row", "doc_id"), linked, ["__row"], "inner"), "corpus-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row"))
    kept = stored(members.groupBy("class_id").agg(first["__row"].alias("kept")), "corpus-kept")
    copies = join_small(members, kept, ["class_id"], "inner").where("__row <> kept")
    return _without(numbered, stored(copies.select("__row"), "corpus-copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no benchmark item."""
    numbered = _numbered(docs)
    found = decontaminate.contaminated(_by_row(numbered), read_table(spark, sf_dir, "benchmark"))
    return _without(numbered, stored(found.select(F.col("doc_id").alias("__row")).distinct(), "corpus-contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and long hexadecimal strings by marks."""
    found = secrets.with_secrets(docs, new_work_area(spark, "secret-ledger"), "__secrets")
    text = secrets.redacted(F.col("text"), F.col("__secrets"))
    changed = F.size("__secrets") > 0
    return found.withColumns({"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, as little-endian 32-bit integers."""
    encoded = bpe.with_token_ids(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "token_ids",
                          (F.length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
