import re
from collections import Counter
from hashlib import sha256

import pytest

from tallyhouse.llm.queries import LEDGER_SETTING, secret_findings
from tallyhouse.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    SecretLedger,
    redact,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import to_multiset

# All credentials in this file are fake test data.
ACCESS = "AKIA" + "X" * 16
HEX = "0123456789abcdef" * 2
FAKE_PRIVATE_KEY = (
    "-----BEGIN TEST PRIVATE KEY-----\n"
    + "Z" * 64
    + "\nZZ==\n-----END TEST PRIVATE KEY-----"
)
EXPECTED_SPANS = {
    f"😀 {ACCESS} {ACCESS[:-1]}": [("access", 2, 22)],
    f'Token = "{HEX}" {HEX[:23]}': [("assign", 0, 41), ("hex", 9, 41)],
    "passwd: short, API_KEY':'longer": [("assign", 15, 31)],
    "token=token: abcdefg": [],
    "to\u212aen=abcdefg": [],
    f"a {FAKE_PRIVATE_KEY} b": [("private_key", 2, 2 + len(FAKE_PRIVATE_KEY))],
    "db://ann:made-up@host": [("url_login", 3, 17)],
    "ghp_" + "Z" * 36: [("service_token", 0, 40)],
    ".".join(["eyJ" + "Z" * 9] * 3): [("web_token", 0, 38)],
    f"{EDGE_CASE_TEXTS[-1]} {ACCESS}": [
        ("access", len(EDGE_CASE_TEXTS[-1]) + 1, len(EDGE_CASE_TEXTS[-1]) + 21)
    ],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "ledger")


def test_scan_returns_expected_spans_for_each_row(spark, folder, either_size):
    texts = [*EXPECTED_SPANS, *EXPECTED_SPANS]
    docs_df = documents(spark, texts, [None, 1, 1, *range(3, len(texts))])
    scanned_df = SecretLedger(spark, folder).scan(docs_df)
    assert scanned_df.columns == docs_df.columns
    actual = Counter(
        (row.text, *map(tuple, row.findings)) for row in scanned_df.collect()
    )
    assert actual == Counter((text, *EXPECTED_SPANS[text]) for text in texts)


def test_update_scans_only_new_blob_and_rule_version_pairs(spark, folder):
    ledger = SecretLedger(spark, folder, BASE_RULES)
    assert ledger.update(documents(spark, [ACCESS, ACCESS, "pin 1234"])) == 2 * 3
    next_batch_df = documents(spark, [ACCESS, "pin 1234", "pin 123456"], [7, 8, 9])
    assert ledger.update(next_batch_df) == 3
    assert ledger.update(next_batch_df) == 0

    for pattern, matching_ids in ((r"pin \d{4}", [8, 9]), (r"pin \d{6}", [9])):
        pin_ledger = SecretLedger(
            spark, folder, [*BASE_RULES, SecretRule("pin", pattern)]
        )
        assert pin_ledger.update(next_batch_df) == 3
        kinds_df = pin_ledger.with_findings(next_batch_df).selectExpr(
            "doc_id", "explode(findings.kind)"
        )
        assert to_multiset(kinds_df) == Counter(
            [(7, "access"), *((doc_id, "pin") for doc_id in matching_ids)]
        )


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, folder):
    ledger = SecretLedger(spark, folder)
    docs_df = documents(spark, [ACCESS])
    ledger.update(docs_df)
    spark.read.parquet(folder).write.mode("append").parquet(folder)
    assert len(ledger.scan(docs_df).first().findings) == 1
    assert ACCESS not in str(spark.read.parquet(folder).collect())


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, folder):
    docs_df = documents(spark, [f"é token={HEX} and {ACCESS}.", "plain", None])
    redacted_df = (
        SecretLedger(spark, folder).scan(docs_df).select(redact("text", "findings"))
    )
    assert set(to_multiset(redacted_df)) == {
        ("é [REDACTED] and [REDACTED].",),
        ("plain",),
        (None,),
    }


def test_redacts_all_keys_in_large_document(spark, folder):
    docs_df = documents(spark, [f"é {HEX}\n" * 30_000])
    redacted_df = (
        SecretLedger(spark, folder).scan(docs_df).select(redact("text", "findings"))
    )
    assert Counter(redacted_df.first()[0].splitlines()) == {"é [REDACTED]": 30_000}


def test_secret_findings_matches_brute_force(spark, odd_data, folder, settings):
    patterns = {
        "assign": (BASE_RULES[0].pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = Counter()
    for doc in read_sample_rows(odd_data, "documents"):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, doc["text"] or "", re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in patterns)
        expected[
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    settings({LEDGER_SETTING: folder})
    assert to_multiset(secret_findings(spark, odd_data)) == expected
    assert len(spark.read.parquet(folder).first().rule_versions) == len(DEFAULT_RULES)


def test_empty_input_returns_no_rows(spark, folder):
    assert SecretLedger(spark, folder).scan(documents(spark, [])).count() == 0
