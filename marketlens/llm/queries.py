"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import capture_index, token_records
from marketlens.llm.corpus import is_held_out, read_table
from marketlens.llm.decontamination import build_contamination_report, find_overlaps
from marketlens.llm.language import fit_language_model, with_language
from marketlens.llm.mixing import assign_cyclic_weights, with_copies, word_count
from marketlens.llm.near_duplicates import cluster_near_duplicates
from marketlens.llm.quality import fit_quality_model, with_quality_score
from marketlens.llm.sharding import ShardTree, with_shards
from marketlens.llm.tokenization import Encoder
from marketlens.llm.warc import write_archives
from marketlens.storage.scratch import materialize, new_scratch_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SHARD_TREE = ShardTree.even(regions=2, racks=4, shards=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and margin, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return with_language(texts, model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_quality_score(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "gain"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from a benchmark item, and from which."""
    docs = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix = with_copies(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE), size=F.col("size")
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after adding a 41st."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        # Each stored document also has an 8-byte id and an 8-byte length.
        (F.length(content).cast("bigint") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = SHARD_TREE.grown("region-2", "rack-0").shard_of(F.col("doc_id"))
    return with_shards(materialize(docs), SHARD_TREE).withColumn(
        "grown_shard", grown_shard
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, index them, and return each page's indexed capture."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    capture_index.build_index(spark, output_dir)
    histories = capture_index.build_capture_histories(
        capture_index.read_index(spark, output_dir)
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return histories.select(
        *record_columns, "url_key", "timestamp", "position", "capture", "captures"
    )


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Store all documents as token records, and return each one's place, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "token-records")
    docs = read_table(spark, data_dir, "documents")
    token_records.write_token_records(docs, output_dir, Encoder(spark, vocabulary))
    records = token_records.read_token_records(
        token_records.read_index(spark, output_dir), output_dir
    )
    n_tokens = (F.length("ids") / 4).cast("bigint").alias("n_tokens")
    return records.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )
