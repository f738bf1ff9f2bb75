"""Pipeline that turns raw documents into shards for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. Every stage except the last preserves its
input columns, including extra ones. See each operator's docstring for how it handles nulls, empty
texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from starsift.llm.decontamination import Benchmark
from starsift.llm.jaccard_join import drop_near_duplicates
from starsift.llm.mixing import mix_documents, assign_round_robin_weights
from starsift.llm.quality import train_quality_model
from starsift.llm.queries import (
    MAX_COPIES,
    MIX_SCALE,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    is_held_out,
)
from starsift.llm.sharding import assign_shards, text_bytes, write_shards
from starsift.llm.tables import read_corpus_table, settle
from starsift.session import build_session
from starsift.sources.workspace import clear_work_folders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop the documents it rejects.

    Null and empty texts get the same score. Duplicate rows are either all kept or all dropped.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_quality_model(read_corpus_table(spark, sf_dir, "documents"), labels)
    return model.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group.

    Null ids sort last. Null texts are not duplicates of each other, so one is kept per id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents.

    ``n_chars`` is updated for modified texts. All other rows, including null texts, are unchanged.
    """
    benchmark = Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    return benchmark.remove_from(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document ids.

    Null is treated as a regular source. Texts with no words get only the integer part of their
    source's sampling rate.
    """
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mix_documents(docs, weights, scale=MIX_SCALE, max_copies=MAX_COPIES)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` in id order, nulls first. Each duplicate gets its own slot."""
    return assign_shards(
        docs, NUM_SHARDS, text_bytes("text"), ["doc_id", xxhash64("text")]
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shards for training."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder, which gets one subfolder per shard")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        write_shards(run_pipeline(spark, options.tables), options.output)
    finally:
        clear_work_folders(spark)


if __name__ == "__main__":
    main()
