"""Helpers for selecting operator input columns from a document table and joining results back to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

ROW_KEY = ("doc_id", "text_hash")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(docs["text"].cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)` for every row."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def texts_with_hash(docs: DataFrame) -> DataFrame:
    """Return `texts` with a `text_hash` column, which distinguishes rows with a null or duplicate ID."""
    return texts(docs).withColumn("text_hash", xxhash64("text"))


def row_key_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Return the null-safe condition for joining `results`, keyed by `ROW_KEY`, back to `docs`."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        xxhash64(text_or_empty(docs)) == results["text_hash"]
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in fold 0 of `num_folds`, by the CRC-32 of its ID as a string. False for a null ID."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))
