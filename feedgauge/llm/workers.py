"""Run NumPy code over the Arrow batches of a DataFrame, with memory usage independent of partition size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from feedgauge.scratch import new_scratch_path
from feedgauge.sinks.files import FileSystemClient

# Intermediate arrays use about 30 times as much memory as the input text.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch byte limit, unless the session already has one."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        folder = new_scratch_path(spark, "code")
        FileSystemClient(spark, folder).create("feedgauge-workers.zip", _zip_library())
        spark.sparkContext.addPyFile(f"{folder}/feedgauge-workers.zip")
        _prepared_contexts.add(spark.sparkContext)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to size-limited batches of `df`, which must have a `text` column without nulls."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            yield from func(batch)

    return df.mapInArrow(process_partition, schema)


def limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `BATCH_BYTES` of text. An individual text is never split."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        n_slices = max(1, round(cumulative_bytes[-1] / BATCH_BYTES))
        split_indices = np.searchsorted(
            cumulative_bytes, cumulative_bytes[-1] * np.arange(1, n_slices) // n_slices
        )
        for start, end in pairwise(np.unique([0, *split_indices, len(batch)])):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so the memory pools would otherwise hold their peak allocation while idle.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
