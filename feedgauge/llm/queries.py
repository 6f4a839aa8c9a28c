"""Run each operator on the full tables in a directory, using the corpus build settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from feedgauge.llm import (
    kneser_ney,
    packing,
    quality_classifier,
    quality_rules,
    token_files,
)
from feedgauge.llm.chat_format import format_chats
from feedgauge.llm.corpus import is_held_out, texts
from feedgauge.llm.decontamination import find_overlaps
from feedgauge.llm.jaccard_join import similarity_classes
from feedgauge.llm.license_notices import load_standard_templates
from feedgauge.llm.licenses import scan_licenses
from feedgauge.llm.secret_ledger import BASE_RULES, SecretLedger
from feedgauge.llm.tokenizing import resolve_tokenizer_path
from feedgauge.scratch import new_scratch_path
from feedgauge.sources.tables import TableReader

LANGUAGE_MODEL_ORDER = 3
QUALITY_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(TableReader(spark, folder).path(name))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Kneser-Ney model (90% training split) and a unigram baseline."""
    docs = texts(read_table(spark, sf_dir, "documents"))
    held_out = is_held_out(10)
    model = kneser_ney.train(
        docs.where(~held_out),
        new_scratch_path(spark, "language-model"),
        order=LANGUAGE_MODEL_ORDER,
    )
    return kneser_ney.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 2048 byte-level tokens, each with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return the position of each piece."""
    return packing.pack_pieces(
        build_training_pieces(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        docs, folder, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standard license notices found in each document, with their position and coverage."""
    return scan_licenses(
        read_table(spark, sf_dir, "documents"), load_standard_templates(spark)
    ).drop("text_hash")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each benchmark item, find the documents that contain one of its 13-grams with at most two words changed."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).drop("text_hash")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, plus counts and a digest of the base-rule spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    return ledger.scan(read_table(spark, sf_dir, "documents"), keys=["doc_id"]).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and link count at Jaccard threshold 0.9 on three-word shingles."""
    classes = similarity_classes(
        read_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return classes.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, sf_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    is_short = col("n_words") < quality_rules.MIN_WORDS
    is_repetitive = col("n_repeat_words") > quality_rules.MAX_REPEATED_SHARE * col(
        "n_words"
    )
    evaluated_df = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs), report=metric_cols
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, (is_short | is_repetitive).alias("base_failed"), "kept"
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.QualityModel:
    """Train the quality classifier, holding out one fifth of the labels for evaluation."""
    return quality_classifier.train(docs, labels.where(~is_held_out(QUALITY_FOLDS)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = texts(read_table(spark, sf_dir, "documents"))
    score = train_quality_model(docs, read_table(spark, sf_dir, "labels")).score(docs)
    scored_df = docs.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality_classifier.THRESHOLD).cast("int")
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML after applying the minimum-cost repair to its roles."""
    return format_chats(read_table(spark, sf_dir, "conversations"))
