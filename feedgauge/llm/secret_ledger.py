"""Incrementally scan every version of every file for secrets, using only built-in Spark functions.

Each text is a blob, content-addressed by its SHA-256. The ledger records which rule versions have scanned each blob
and their findings. A run scans only the missing (blob, rule version) pairs: copied, reverted or unchanged files are
skipped, and changing a rule reruns only that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from feedgauge.llm.corpus import text_or_empty
from feedgauge.scratch import (
    prepare_lookup_table,
    new_scratch_path,
    materialize_to_parquet,
)
from feedgauge.sinks.store import TableStore, Table

REDACTED = "[REDACTED]"

# `source` is a hash of the path and version of the representative row scanned for the blob.
SCANS = Table(
    "secret_scans",
    {"blob": "binary", "source": "bigint", "rules": "array<string>"},
    accumulates=True,
)
FINDINGS = Table(
    "secret_findings",
    {"blob": "binary", "rule": "string", "start": "bigint", "end": "bigint"},
    accumulates=True,
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule. Reports leftmost, non-overlapping matches whose `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s:/@]++@"),
)


class SecretLedger:
    """A scan ledger stored in `folder`. Findings from other rules or older rule versions are retained but ignored."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        self.store = TableStore(spark, folder)
        self.rules = rules

    def scan(
        self, versions_df: DataFrame, keys: Sequence[str] = ("path", "version")
    ) -> DataFrame:
        """Update the ledger and return the `keys`, `blob` and `spans` of every input row.

        A span is `(kind, start, end)` in code points, with an exclusive end. Spans are sorted by start and then by
        rule. Null and empty texts have no spans. Rows with null keys and duplicate rows are preserved.
        """
        blob_index_df = self._update(versions_df, keys)
        spans = transform(
            array_sort(collect_list(struct("start", "rank", "end", "kind"))),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        joined_df = blob_index_df.join(
            self._per_blob(self._findings(), spans), "blob", "left"
        )
        return joined_df.select(
            "place.*", "blob", coalesce("found", array()).alias("spans")
        )

    def redact(
        self, versions_df: DataFrame, keys: Sequence[str] = ("path", "version")
    ) -> DataFrame:
        """Replace each secret span in `text` with `REDACTED`, merging overlapping spans.

        All rows and columns are preserved. Texts without secrets, including null ones, are unchanged.
        """
        self._update(versions_df, keys)
        preceding_window = (
            Window.partitionBy("blob")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans_df = self._findings().withColumn(
            "since", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        gap_segment = when(
            col("start") >= col("since"), struct("since", col("start").alias("until"))
        )
        tail_segment = struct(
            F.max("end").alias("since"), lit(None).cast("long").alias("until")
        )
        segments_df = self._per_blob(
            spans_df, array_append(array_sort(collect_list(gap_segment)), tail_segment)
        )
        redacted_text = when(
            segments_df["found"].isNull(), versions_df["text"]
        ).otherwise(_keep(versions_df["text"], segments_df["found"]))
        joined_df = versions_df.join(
            segments_df, _content_hash(versions_df) == segments_df["blob"], "left"
        )
        return joined_df.withColumn("text", redacted_text).drop(
            segments_df["blob"], segments_df["found"]
        )

    def _update(self, versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scan new (blob, rule version) pairs and commit them with their findings. Return each row's keys and blob."""
        hashed_df = versions_df.select(
            struct(*keys).alias("place"),
            _content_hash(versions_df).alias("blob"),
            text_or_empty(versions_df),
        )
        hashed_df = hashed_df.toDF("place", "blob", "text").withColumn(
            "source", xxhash64("place")
        )
        blob_index_df = materialize_to_parquet(
            hashed_df.drop("text"), new_scratch_path(self.store.spark, "blobs")
        )
        rule_versions = lit([rule.version for rule in self.rules])
        with self.store.revision():
            scanned_df = (
                self.store.read(SCANS)
                .groupBy("blob")
                .agg(flatten(collect_list("rules")).alias("seen"))
            )
            missing_rules_df = (
                blob_index_df.groupBy("blob")
                .agg(F.min("source").alias("source"))
                .join(scanned_df, "blob", "left")
                .withColumn(
                    "rules", array_except(rule_versions, coalesce("seen", array()))
                )
            )
            self.store.write(SCANS, missing_rules_df.where(size("rules") > 0))
            # The initial scan has about one pending blob per row. Only later scans can have few, whatever the history size.
            pending_df = self.store.written(SCANS)
            pending_df = (
                prepare_lookup_table(pending_df, size("rules"))
                if scanned_df.inputFiles()
                else pending_df.hint("shuffle_hash")
            )
            # Adding `source` to the join key selects one text per blob and avoids skew from heavily duplicated blobs.
            self.store.write(
                FINDINGS, self._search(hashed_df.join(pending_df, ["blob", "source"]))
            )
        return blob_index_df

    def _search(self, blobs_df: DataFrame) -> DataFrame:
        """Find rule matches. Spark does not expose match offsets, so use a running sum of gap and match lengths."""
        match_cols = {
            f"matches_{rank}": when(
                array_contains("rules", rule.version), _extract_matches(rule, 0)
            )
            for rank, rule in enumerate(self.rules)
        }

        def compute_match_lengths(rule: SecretRule, col_name: str) -> Column:
            parts = (
                split("text", rule.pattern).alias("gap"),
                col(col_name),
                _extract_matches(rule, rule.group).alias("value"),
            )
            lengths = transform(
                arrays_zip(*parts),
                lambda part, index: struct(
                    lit(rule.version).alias("rule"),
                    index.alias("number"),
                    length(part["gap"]).alias("gap"),
                    length(part[col_name]).alias("length"),
                    (length(part["value"]) >= rule.min_length).alias("counts"),
                ),
            )
            return when(size(col_name) > 0, lengths).otherwise(array())

        end_offset = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("blob", "rule").orderBy("number")
        )
        return (
            blobs_df.withColumns(match_cols)
            .select(
                "blob",
                inline(concat(*map(compute_match_lengths, self.rules, match_cols))),
            )
            .distinct()
            .withColumn("end", end_offset)
            .where("counts")
            .withColumn("start", col("end") - col("length"))
        )

    def _findings(self) -> DataFrame:
        rank = array_position(
            lit([rule.version for rule in self.rules]), col("rule")
        ).cast("int")
        kind = get(lit([rule.kind for rule in self.rules]), rank - 1)
        return (
            self.store.read(FINDINGS)
            .where(rank > 0)
            .distinct()
            .withColumns({"rank": rank, "kind": kind})
        )

    def _per_blob(self, findings_df: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate findings by blob, materialized so Spark knows the size and can split a join on a skewed blob."""
        aggregated_df = findings_df.groupBy("blob").agg(agg_expr.alias("found"))
        return prepare_lookup_table(
            materialize_to_parquet(
                aggregated_df, new_scratch_path(self.store.spark, "secrets")
            ),
            size("found") + 1,
        )


def _content_hash(versions_df: DataFrame) -> Column:
    return unhex(sha2(text_or_empty(versions_df), 256))


def _extract_matches(rule: SecretRule, group: int) -> Column:
    return regexp_extract_all("text", lit(rule.pattern), group)


def _keep(text: Column, segments: Column) -> Column:
    """Join the text's `segments` with `REDACTED`. Slicing a character array takes linear time for any segment count."""

    def join_segments(characters: Column) -> Column:
        def slice_segment(segment: Column) -> Column:
            start = segment["since"].cast("int")
            end = coalesce(segment["until"].cast("int"), size(characters))
            return array_join(F.slice(characters, start + 1, end - start), "")

        return array_join(transform(segments, slice_segment), REDACTED)

    return transform(array(split(text, "")), join_segments)[0]
