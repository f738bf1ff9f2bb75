"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from starsift.llm.archive import ContentArchive, index_captures
from starsift.llm.decontamination import Benchmark
from starsift.llm.grid_join import find_near_duplicate_vectors
from starsift.llm.jaccard_join import find_near_duplicate_documents
from starsift.llm.language import train_language_model
from starsift.llm.licences import scan_licences
from starsift.llm.mixing import allocate_copies, assign_round_robin_weights
from starsift.llm.quality import MIN_QUALITY_SCORE, train_quality_model
from starsift.llm.sharding import assign_shards, text_bytes
from starsift.llm.substrings import remove_repeated_passages
from starsift.llm.tables import read_corpus_table, settle
from starsift.llm.warc import read_warc, write_warc
from starsift.llm.words import word_count
from starsift.sources import files
from starsift.sources.workspace import new_work_folder

NUM_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_COPIES = 2
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % NUM_FOLDS)
        .eqNullSafe(0)
        .alias("held_out")
    )


def benchmark_contamination(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    benchmark = Benchmark(read_corpus_table(spark, corpus_path, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark.find_in(read_corpus_table(spark, corpus_path, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_duplicates(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and keep the first in each cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, corpus_path, "embeddings")
    )


def balanced_shards(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Assign documents, ordered by id, to 24 shards of roughly equal byte size."""
    manifest = read_corpus_table(spark, corpus_path, "documents").select(
        "doc_id",
        text_bytes("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    manifest = settle(manifest, "manifest").withColumn("law", lit("bytes"))
    sharded = assign_shards(manifest, NUM_SHARDS, col("size"), ["doc_id", "text_crc32"])
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def quality_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Train the quality model on 80% of the labels and score every document."""
    documents = read_corpus_table(spark, corpus_path, "documents")
    labels = read_corpus_table(spark, corpus_path, "labels").filter(~is_held_out())
    score = train_quality_model(documents, labels).score("text").alias("score")
    scored = documents.select("doc_id", is_held_out(), score)
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def repeated_passages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, corpus_path, "documents")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Train the language classifier on 80% of documents and predict each document's language."""
    documents = read_corpus_table(spark, corpus_path, "documents")
    predictions = train_language_model(documents.filter(~is_held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "ambiguous"
    )


def text_duplicates(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_documents(
        read_corpus_table(spark, corpus_path, "documents")
    )


def archived_pages(
    spark: SparkSession, corpus_path: str, archive_path: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export them to WARC and index the export."""
    folder = archive_path or new_work_folder(spark, "archive")
    archive = ContentArchive(spark, folder)
    export_path = files.join(folder, "warc")
    archive.store_pages(read_corpus_table(spark, corpus_path, "pages"))
    write_warc(archive.records(), export_path)
    return index_captures(read_warc(spark, export_path)).drop("url")


def source_mix(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Mix sources to 150% of total words, with round-robin weights 3, 1, 2 and up to two copies."""
    documents = read_corpus_table(spark, corpus_path, "documents")
    doc_sizes = settle(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    weights = assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    mixed = allocate_copies(
        doc_sizes, weights, col("size"), scale=MIX_SCALE, max_copies=MAX_COPIES
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def document_licences(spark: SparkSession, corpus_path: str) -> DataFrame:
    """List the licences declared in each document, along with the most restrictive category."""
    scanned = scan_licences(read_corpus_table(spark, corpus_path, "documents"))
    return scanned.select("doc_id", "licences", "licence_category", "licence_sentences")
