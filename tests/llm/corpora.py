"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_arrow_table, make_df

SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash score label count blob found source place rules set_id shingles is_first seed item_id position "
    "words license start length piece ids row kept n_words part a.b"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "w" + str(word_id).translate(str.maketrans(string.digits, "aeioukmnst"))
        for word_id in word_ids
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or "",
    )


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "One"),
    (-5, "ONE two"),
    (-6, "one\x0bTWO"),
    (-7, "École ÉCOLE İ 😀 日本語\x1f\x00   end\r\n"),
    (-8, "a repeated row of a few words"),
    (-8, "a repeated row of a few words"),
    (-8, "another text under the same id"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, " ".join(random_words(99, 30_000))),
    (-(2**63), "x" * 5000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return make_df(spark, SCHEMAS["documents"], rows).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def write_corpus(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sample_rows(folder: str, name: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(SCHEMAS[name]))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("simulated loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)
