"""The training-data operators applied to the tables of a data folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (chat, infill, licenses, line_dedup, mixing, neighbours, packing, repeats, secret_scan, sharding, simhash,
                           toxicity, vector_links)
from trendlake.sources.tables import read_table

HELD_OUT_FOLDS = 5


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shard of at most 64 MiB of text each document belongs to."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), ["doc_id"], text_bytes())


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by their shares of the text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", text_bytes().alias("n_bytes"))
    return mixing.mix_sources(docs, "source", "doc_id", F.col("n_bytes"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every 20th one."""
    return neighbours.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan(read_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.train(docs, labels.where(~held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity(toxicity_model(docs, read_table(spark, data_dir, "labels")), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings inside each label."""
    return vector_links.near_duplicates(read_table(spark, data_dir, "embeddings"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered turn by turn."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 3 bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def digest(text: str | Column) -> Column:
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many repetitive runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = repeats.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("longest.length * 1000 div -longest.shorter").alias("exponent_milli"),
        digest(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")).alias("runs_sha256"),
        digest("text").alias("collapsed_sha256"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut by lines and rearranged to train filling in the middle, with digests of it and of the text restored."""
    made = infill.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("text").alias("output_sha256"),
                       digest(infill.restored(F.col("text"), F.col("form"))).alias("restored_sha256"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a document of smaller id holds too."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))
