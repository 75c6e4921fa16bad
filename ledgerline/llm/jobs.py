"""The operators bound to the stored tables: each job takes the session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    bpe, centroids, decontaminate, minhash, near_duplicates, pages, quality, repeats, resampling, secrets, token_files,
    toxicity, vector_search,
)
from ledgerline.session import new_work_area


# Whole texts make long rows, so fewer of them go to a Python worker at once than by default.
ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, in a session whose Arrow batches suit long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and the record of its source and language."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality.with_quality(docs.select("doc_id", "text", "source", "lang"), labels,
                                F.col("source"), F.col("lang")).drop("text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest are held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), labels.where(~held_out), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's token ids, and of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe.with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decoded(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files; digest what is read back from them."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
        new_work_area(spark, "tokens"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of passwords, access keys and long hexadecimal strings in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, new_work_area(spark, "secret-ledger"))
    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in secrets.RULES),
                        F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document among texts that nearly repeat each other."""
    return near_duplicates.similar_documents(read_table(spark, data_dir, "documents"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among near copies, and whether it is the one of its group to keep."""
    groups = minhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with the spread of its cluster and of all."""
    found = centroids.cluster_vectors(scaled_vectors(spark, data_dir), dimensions=64)
    spread = found.centroids.select(
        "cluster", "cluster_inertia", F.expr("sum(cluster_inertia) OVER ()").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.assigned.join(F.broadcast(spread), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings without null or infinite components, as integers of 1/256."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return read_table(spark, data_dir, "embeddings").where(finite).selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by inner product of scaled integers."""
    return vector_search.top_inner_products(scaled_vectors(spark, data_dir), "vec_id % 50 = 0")


def find_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat or paraphrase a benchmark item, one row per pair."""
    return decontaminate.contaminated(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and the like."""
    found = pages.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses and keeps when passages that occur earlier are removed."""
    left = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
