"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact, pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents its predecessor kept and
the folder of the tables, and returns the documents it keeps; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelspark.llm.packing import packed
from panelspark.llm.queries import LEAKED, TOXIC, toxicity_model
from panelspark.llm.secrets import SecretForest, example_findings, redacted, secrets
from panelspark.llm.shared import stored
from panelspark.llm.simhash import without_near_duplicates
from panelspark.llm.tiling import benchmark_blocks, leaks
from panelspark.llm.tokens import tokenizer_path
from panelspark.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit.  Held-out labels are not learned from."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    blocks = benchmark_blocks(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks(F.col("text"), blocks, LEAKED)) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every credential."""
    found = secrets(F.col("text"), F.col("source"), SecretForest(example_findings(spark)))
    docs = docs.withColumn("text", redacted(F.col("text"), found))
    return docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of related documents in sequences of 4096 tokens."""
    return packed(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
