"""The operators applied to whole tables with production settings.

Every function takes the session and the folder of the tables (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from panelspark.llm.chat import chat_digests, formatted_chats
from panelspark.llm.clusters import clustered
from panelspark.llm.licenses import license_scan
from panelspark.llm.packing import packed
from panelspark.llm.personal import personal_findings
from panelspark.llm.repeats import without_repeats
from panelspark.llm.secrets import secret_findings
from panelspark.llm.sharding import sharded
from panelspark.llm.simhash import near_duplicates
from panelspark.llm.tiling import leaked_items
from panelspark.llm.tokens import tokenizer_path
from panelspark.llm.topk import fixed_point, top_k
from panelspark.llm.toxicity import ToxicityModel, fit_toxicity, toxicity

TOXIC = 0.7  # documents from this score on count as toxic
LEAKED = 0.5  # share of a benchmark item; moved sentences of under five words are not counted


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id="doc_id"):
    """Documents whose labels are kept for testing: a third, by the id's checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame, max_documents: int = 8000) -> ToxicityModel:
    """The toxicity model learned from labelled documents that are not held out.

    At most ``max_documents`` labels are used, those with the least hash of their id, so that they
    can be sent to the documents instead of shuffling all texts.
    """
    labels = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), max_documents)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the sentences that offend."""
    docs = _table(spark, folder, "documents")
    found = toxicity(F.col("text"), toxicity_model(docs, _table(spark, folder, "labels"))).alias("found")
    return docs.select("doc_id", held_out().alias("held_out"), found).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.sentences")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    found = without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and fingerprint (16 hexadecimal digits) of every document."""
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", shown, "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the matching runs of words."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), min_coverage=LEAKED)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential found in a document, by position."""
    return secret_findings(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    pieces = packed(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    length = F.expr("length(ids) div 4").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard among 17."""
    return sharded(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document."""
    return license_scan(_table(spark, folder, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations formatted for training, read back from the formatted text."""
    return chat_digests(formatted_chats(turns, tokenizer_path("byte_bpe_50k.json")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and final centroid of every 64-component vector, in 40 clusters after 5 rounds."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, clusters = clustered(vectors, start, k=40, rounds=5, width=64, scale=256)
    shown = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(shown), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["base"])
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return personal_findings(_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
