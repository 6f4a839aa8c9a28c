"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory set by `spark.checkpoint.dir`. Lazily evaluated DataFrames may still
reference it after a call returns, so cleanup of that directory is left to the cluster.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedgauge.sinks.files import resolve_hadoop_path

BROADCAST_ROWS = 500_000


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode, fall back to a temporary one that is deleted when Python exits."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="feedgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on exit. Its tables must only be read inside the block."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, so that downstream consumers share one scan of the events and see the same values."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet and read them back. Unlike a checkpoint, this gives the planner accurate size statistics."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def prepare_lookup_table(table: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Add a join hint to a materialized lookup table, to avoid sorting the wider side of the join.

    The table is broadcast if its weighted row count is at most `BROADCAST_ROWS`; otherwise a shuffle hash join is used.
    `weight` is the number of narrow rows that each row is equivalent to, such as the length of an array column.
    """
    weighted_row_count = table.agg(F.sum(lit(weight))).first()[0] or 0
    return table.hint(
        "broadcast" if weighted_row_count <= BROADCAST_ROWS else "shuffle_hash"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
