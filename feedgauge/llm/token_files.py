"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

The corpus is sharded in ascending `doc_id` order. Each shard consists of three headerless little-endian files:

    <shard>.tokens    token ids of all its documents, as uint16 if the vocabulary fits and uint32 otherwise
    <shard>.offsets   uint64: the start offset of each document in the shard, then the end offset of the last one
    <shard>.doc_ids   int64: the document ids

The Parquet table `manifest` lists the shards and their base offsets: the token and document counts of all preceding
shards. It is written last and lists only files from successful tasks, so orphan files from lost executors are ignored.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from feedgauge.llm.corpus import texts
from feedgauge.llm.flat_files import mapped, new_file
from feedgauge.llm.ragged import Ragged
from feedgauge.llm.tokenizing import encoder_for, load_tokenizer
from feedgauge.llm.workers import BATCH_BYTES, limit_batch_size, prepare_workers
from feedgauge.sinks.files import FileSystemClient

_MANIFEST_SCHEMA = (
    "position int, shard string, dtype string, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Shard:
    """The memory-mapped arrays of one shard. Usable from a data loader without a Spark session."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder: str, shard: str, dtype: str) -> "Shard":
        """Memory-map the files of a shard listed in the manifest."""
        dtypes = {"tokens": dtype, "offsets": "<u8", "doc_ids": "<i8"}
        return cls(
            *(
                np.frombuffer(mapped(f"{folder}/{shard}.{suffix}"), file_dtype)
                for suffix, file_dtype in dtypes.items()
            )
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.tokens[self.offsets[doc_index] : self.offsets[doc_index + 1]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to `folder`, which must not already contain a manifest.

    A null or empty text produces only `end_id`. Duplicate rows are preserved, ties on `doc_id` are broken by a hash
    of the text, and null ids sort last. Empty input produces an empty manifest. `shards` defaults to the number of
    partitions Spark chooses for the shuffle.
    """
    if FileSystemClient(docs.sparkSession, folder).exists("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    prepare_workers(docs.sparkSession)
    dtype = (
        "<u2"
        if max(end_id, *load_tokenizer(tokenizer).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = (
        texts(docs)
        .repartitionByRange(*([shards] if shards else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = sorted_df.mapInArrow(
        partial(_write_shard, folder, tokenizer, end_id, dtype), _MANIFEST_SCHEMA
    )
    # There is one row per shard, so these prefix sums are cheap regardless of corpus size.
    cumulative_window = Window.partitionBy("dtype").orderBy("position")
    manifest = shards_df.withColumns(
        {
            "token_base": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
            "doc_base": F.sum("n_docs").over(cumulative_window) - col("n_docs"),
        }
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` per document, with a corpus-wide `start` and `ids` as uint32 bytes."""
    prepare_workers(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), col("position")
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, folder), _DOCUMENT_SCHEMA
    )


def _write_shard(
    folder: str,
    tokenizer: str,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = limit_batch_size(batches)
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        new_file(f"{folder}/{shard}.tokens") as tokens_file,
        new_file(f"{folder}/{shard}.offsets") as offsets_file,
        new_file(f"{folder}/{shard}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids = encoder_for(tokenizer).encode(batch["text"], end_id)
            tokens_file.write(ids.values.astype(dtype))
            offsets_file.write((n_tokens + ids.offsets[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(ids), n_tokens + len(ids.values)
    row = {
        "position": np.int32(partition_id),
        "shard": shard,
        "dtype": dtype,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([row])


def _read_shards(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = Shard.open(folder, row["shard"], row["dtype"])
        batch_offsets = np.arange(0, row["n_tokens"], BATCH_BYTES // 4, dtype=np.uint64)
        for start, end in pairwise(
            np.unique([*np.searchsorted(shard.offsets, batch_offsets), len(shard)])
        ):
            offsets = shard.offsets[start : end + 1].astype(np.int64)
            ids = Ragged(
                shard.tokens[offsets[0] : offsets[-1]].astype("<u4"), np.diff(offsets)
            )
            non_null_doc_ids = pa.array(shard.doc_ids[start:end])
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [
                            non_null_doc_ids,
                            pa.nulls(len(ids) - len(non_null_doc_ids), pa.int64()),
                        ]
                    ),
                    "start": row["token_base"] + offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_bytes(),
                }
            )
