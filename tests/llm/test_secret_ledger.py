"""Tests that secret detection matches Python regexes and that no blob is scanned twice by the same rule."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from feedgauge.llm import queries
from feedgauge.llm.secret_ledger import BASE_RULES, SCANS, SecretLedger
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of, sorted_rows
from tests.crashing import crash_after_writes
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows, write_corpus

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "Secret",
    "ſecret",
    "=",
    " : ",
    *"\"' \n😀",
    "abc",
    "AKIA",
    ACCESS,
    HEX,
    HEX[:12],
]
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
VERSIONS_SCHEMA = {"path": "string", "version": "bigint", "text": "string"}


def reference_findings(doc_id, text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    formatted_spans = ",".join(span for _, _, span in sorted(spans))
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def test_query_matches_reference_regexes(spark, sample_folder, tmp_path):
    rng = random.Random(3)
    rows = EDGE_CASE_ROWS + read_sample_rows(sample_folder) + [(None, HEX)] * 2
    rows += [(-9, "secret:token: abcdefgh"), (-10, f"{HEX} " * 5000)]
    rows += [
        (10**6 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=25))) for i in range(400)
    ]
    findings_df = queries.secret_findings(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(rows_of(findings_df), [reference_findings(*row) for row in rows])


def test_scans_only_new_blob_rule_pairs(spark, output):
    def scan(rows, rules=BASE_RULES):
        ledger = SecretLedger(spark, output, rules)
        findings_df = ledger.scan(make_df(spark, VERSIONS_SCHEMA, rows)).select(
            "path", "version", explode("spans.kind")
        )
        return (
            sorted_rows(findings_df),
            ledger.store.read(SCANS).agg(F.sum(size("rules"))).first()[0],
        )

    history = [("a", 1, "clean"), ("a", 2, HEX), ("a", 3, "clean"), ("copy", 1, HEX)]
    assert scan(history) == ([("a", 2, "hex"), ("copy", 1, "hex")], 6)

    history += [("moved", 1, HEX), ("b", 1, ACCESS)]
    with crash_after_writes(1):
        scan(history)
    assert scan(history) == (
        [("a", 2, "hex"), ("b", 1, "access"), ("copy", 1, "hex"), ("moved", 1, "hex")],
        9,
    )

    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40))
    assert scan(history, stricter_rules) == ([("b", 1, "access")], 12)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, output):
    cases = {
        f'😀 token = "{HEX}" é {ACCESS}': '😀 [REDACTED]" é [REDACTED]',
        HEX: "[REDACTED]",
        f"{ACCESS}{HEX[10:]}{HEX}.": "[REDACTED][REDACTED].",
        f"see ghp_{'x' * 36} and xoxb-{'1-' * 6}!": "see [REDACTED] and [REDACTED]!",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nafter": "[REDACTED]\nafter",
        f"db://name:madeup@host eyJ{'x' * 9}.eyJ{'y' * 9}.zz": "db[REDACTED]host [REDACTED]",
    }
    docs_df = documents(spark, EDGE_CASE_ROWS + [(None, text) for text in cases] * 2)
    redacted_df = SecretLedger(spark, output).redact(docs_df, keys=["doc_id"])
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        rows_of(redacted_df),
        rows_of(
            documents(spark, EDGE_CASE_ROWS + [(None, t) for t in cases.values()] * 2)
        ),
    )
