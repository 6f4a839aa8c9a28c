"""Pack documents into training sequences by best-fit vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed in descending order of length, each in the best-fitting sequence that satisfies all three.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from feedgauge.llm.corpus import texts
from feedgauge.llm.ragged import Ragged, concat_ranges
from feedgauge.llm.tokenizing import encoder_for
from feedgauge.llm.workers import map_texts, prepare_workers
from feedgauge.scratch import new_scratch_path, materialize_to_parquet

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "row long, sequence_id long, offset long"


@dataclass(frozen=True)
class BestFitPacker:
    """Sequence capacities and the heuristic for choosing among sequences with enough room.

    `attention` is a fraction of the cost of a single full-length piece; a piece that exceeds this limit by itself
    gets its own sequence. With demands and residuals normalized by capacity, `norm` selects the sequence with the
    smallest weighted residual norm after placement, and `dot` selects the one whose load has the largest weighted dot
    product with the demand. Tokens have the highest default weight because only unused tokens waste training time.
    """

    tokens: int = 2048
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    choose_by: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(
            self.tokens, self.documents, self.attention
        ) <= 0 or self.choose_by not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and the choice is by 'norm' or 'dot'"
            )

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence index and offset. Ties go to the earlier piece and the earlier sequence."""
        if lengths.max(initial=0) > self.tokens:
            raise ValueError(
                f"a piece is longer than a sequence of {self.tokens} tokens"
            )
        capacity = np.array(
            [[self.tokens], [self.documents], [self.attention * self.tokens**2]], float
        )
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(float)
        scale = np.array(self.weights) / capacity[:, 0] ** 2
        residuals = np.tile(capacity, len(lengths))
        sequences, offsets = np.zeros((2, len(lengths)), np.int64)
        num_sequences = 0
        for piece in np.argsort(-lengths, kind="stable"):
            demand = demands[:, piece, None]
            candidates = np.flatnonzero(
                (residuals[:, :num_sequences] >= demand).all(axis=0)
            )
            if not len(candidates):
                best = num_sequences
                num_sequences = num_sequences + 1
            elif self.choose_by == "norm":
                best = candidates[
                    np.argmin(
                        scale @ (residuals.take(candidates, axis=1) - demand) ** 2
                    )
                ]
            else:
                best = candidates[
                    np.argmax(
                        scale
                        @ ((capacity - residuals.take(candidates, axis=1)) * demand)
                    )
                ]
            sequences[piece], offsets[piece] = best, self.tokens - residuals[0, best]
            residuals[:, best] -= demand[:, 0]
        return sequences, offsets


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, *, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return `(doc_id, piece, start, length, ids)`.

    `ids` holds the token ids as little-endian uint32 bytes. Only documents longer than `max_tokens` are split: the
    first piece holds the remainder and the others are full length. A null or empty text produces one piece containing
    only `end_id`. Every row is treated as a document, including duplicates and rows with a null id.
    """
    return map_texts(
        texts(docs),
        partial(_tokenize_and_split, tokenizer, end_id, max_tokens),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, packer: BestFitPacker = BestFitPacker(), *, pool_size: int = 8192
) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to rows with a `length`, replacing any columns with those names.

    Pieces are hash-partitioned into pools of about `pool_size`, which are packed independently. Each pool therefore
    has the length distribution of the whole corpus, regardless of source, and wastes at most about one partially
    filled sequence. Only lengths are sent to the packer; other columns are joined back if they are read. Empty input
    produces no rows.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    passthrough = pieces.drop("sequence_id", "offset")
    with_row_ids = passthrough.select(
        monotonically_increasing_id().alias("row"), struct("*").alias("piece")
    )
    materialized = materialize_to_parquet(
        with_row_ids, new_scratch_path(spark, "pieces")
    )
    num_pools = max(ceil(materialized.count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        sequences, offsets = packer.place(pool["length"].to_numpy().astype(np.int64))
        sequence_ids = sequences * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = materialized.select(
        "row", "piece.length", pmod(xxhash64("row"), lit(num_pools)).alias("pool")
    )
    placements = lengths.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    return materialized.join(placements.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, ids, doc_ids, lengths)`, enough to build an attention mask."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    tokenizer: str, end_id: int, max_tokens: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ids = encoder_for(tokenizer).encode(batch["text"], end_id)
    piece_counts = -(-ids.lengths // max_tokens)
    pieces = Ragged(
        concat_ranges(np.zeros_like(piece_counts), piece_counts), piece_counts
    )
    ends = (ids.lengths - (piece_counts - 1) * max_tokens)[
        pieces.rows
    ] + pieces.values * max_tokens
    lengths = np.minimum(ends, max_tokens)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(pieces.rows),
            "piece": pieces.values.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Ragged(ids.values, lengths).to_bytes(),
        }
    )
