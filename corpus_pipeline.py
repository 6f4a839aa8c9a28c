"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedgauge.llm import decontamination, jaccard_join, packing
from feedgauge.llm.queries import train_quality_model, read_table, build_training_pieces
from feedgauge.llm.secret_ledger import SecretLedger
from feedgauge.scratch import new_scratch_path, materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents.

    Null text is scored as empty text. If there are no labels, no rows are dropped.
    """
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows.

    Documents with no words are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null or empty text are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).redact(
        docs, keys=["doc_id"]
    )
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions. Null text yields only the EOS id."""
    return packing.pack_pieces(build_training_pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet under `output` (default: shared scratch space)."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs
