"""From raw documents to packed training sequences, one operator after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import mixing, packing, secret_scan, simhash, toxicity
from trendlake.llm.queries import text_bytes, toxicity_model
from trendlake.session import scratch_path
from trendlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; empty texts stay."""
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest doc_id in each group of near duplicates, once; rows without a doc_id stay."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return named.union(docs.where(F.col("doc_id").isNull()))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their credentials replaced by a mark and n_chars counted anew."""
    return docs.withColumn("text", secret_scan.redacted(F.col("text"))).withColumn(
        "n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order in which every stretch holds each source by its share."""
    mixed = mixing.mix_sources(docs, "source", "doc_id", text_bytes())
    place = ["mix_slot", "mix_rank"]
    return mixed.repartitionByRange(*place).sortWithinPartitions(*place).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the documents' tokens lie in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; results lie in the shared scratch folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
