"""Tests for credential detection, linking and redaction. All credentials here are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from flapboard.llm.credentials import redact_secrets, scan_secrets
from flapboard.llm.queries import secret_spans
from tests.llm.plain import EDGE_CASE_TEXTS

ACCESS_KEY_ID = "AKIA" + "MADEUP12" * 2
RANDOM_SECRET = "q7Zr4/Lm9XbT2vKc8+HdW5nYs3JfP6gA1uEo0RiB"
HEX_SECRET = "0123456789abcdef" * 2

PAIRED_CREDENTIAL_CASES = {
    f"{RANDOM_SECRET} alone": [],
    "user=alice at https://example.org/home": [],
    f"https://example.org/{RANDOM_SECRET}": [],
    f"{ACCESS_KEY_ID} {RANDOM_SECRET}": [
        ("access", ACCESS_KEY_ID, True),
        ("random", RANDOM_SECRET, True),
    ],
    f"{RANDOM_SECRET}{' ' * 200}{ACCESS_KEY_ID}": [
        ("random", RANDOM_SECRET, True),
        ("access", ACCESS_KEY_ID, True),
    ],
    f"{RANDOM_SECRET}{' ' * 201}{ACCESS_KEY_ID}": [("access", ACCESS_KEY_ID, False)],
    f"{ACCESS_KEY_ID}\r\n \r\n{RANDOM_SECRET}": [("access", ACCESS_KEY_ID, False)],
    f"{ACCESS_KEY_ID}\n[other]\n{RANDOM_SECRET}": [("access", ACCESS_KEY_ID, False)],
    "pwd=hunter2": [],
    "Server=db.example.org:1433;pwd=hunter2;": [
        ("host", "db.example.org:1433", True),
        ("passphrase", "hunter2", True),
    ],
    "pg://bob:s3c@db.example.org/app.": [
        ("url_user", "bob", True),
        ("url_password", "s3c", True),
        ("url", "db.example.org/app", True),
    ],
    f"\N{STATION} login: alice\ntoken = '{HEX_SECRET}'": [
        ("account", "alice", True),
        ("assign", HEX_SECRET, True),
        ("hex", HEX_SECRET, True),
    ],
}


def standalone_spans(text):
    """Return the spans of the three standalone secret kinds, using reference regexes."""
    keys = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({keys})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


@pytest.fixture(scope="module")
def findings(table):
    return {
        row.text: row.secrets
        for row in scan_secrets(table(enumerate(PAIRED_CREDENTIAL_CASES))).collect()
    }


@pytest.mark.parametrize(
    "text", PAIRED_CREDENTIAL_CASES, ids=range(len(PAIRED_CREDENTIAL_CASES))
)
def test_weak_matches_require_paired_credential_in_scope(findings, text):
    actual = [
        (finding.kind, text[finding.start : finding.end], finding.linked)
        for finding in findings[text]
    ]
    assert actual == PAIRED_CREDENTIAL_CASES[text]


def test_standalone_spans_match_reference_regexes(spark, table, sample_texts, tmp_path):
    fragments = [*"\"' :=\né", "token", "TO\u212aEN", "Api_Key", "passwd=", "pwd="]
    fragments += ["AKIA", ACCESS_KEY_ID, HEX_SECRET[:12]]
    rng = Random(0)
    texts = [
        *sample_texts.values(),
        *("".join(rng.choices(fragments, k=20)) for _ in range(3000)),
    ]
    table(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    result = sorted(secret_spans(spark, tmp_path).collect())
    for row, text in zip(result, texts, strict=True):
        expected = standalone_spans(text)
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert set(expected) <= set(row.spans.split(","))


def test_assignment_span_starts_at_key(spark, table, tmp_path):
    texts = [f"é token = '{HEX_SECRET}'", f"{HEX_SECRET}api_key=hunter2", "token=short"]
    table(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:43,hex:11:43", "hex:0:33,assign:32:47", ""]
    result = sorted(secret_spans(spark, tmp_path).collect())
    assert [(row.spans, row.base_sha256) for row in result] == [
        (spans, sha256(spans.encode()).hexdigest()) for spans in expected
    ]


def test_redaction_merges_overlapping_findings_and_leaves_no_secrets(table):
    docs = table(
        [
            (1, f"a token={HEX_SECRET}. b {ACCESS_KEY_ID}"),
            (2, f"{HEX_SECRET} user=bob " * 20_000),
        ]
    )
    redacted_df = redact_secrets(docs, mask="#")
    short_doc, long_doc = redacted_df.collect()
    assert (short_doc.redacted, short_doc.n_secrets) == ("a token=# b #", 3)
    assert (long_doc.redacted, long_doc.n_secrets) == ("# user=# " * 20_000, 40_000)
    assert (
        scan_secrets(redacted_df, text="redacted").where("size(secrets) > 0").isEmpty()
    )


def test_edge_case_rows_have_no_findings_and_are_unchanged(odd_docs, no_docs):
    result = redact_secrets(scan_secrets(odd_docs)).collect()
    assert [(row.doc_id, row.redacted) for row in result] == EDGE_CASE_TEXTS
    assert all(row.secrets == [] and row.n_secrets == 0 for row in result)
    assert redact_secrets(scan_secrets(no_docs)).collect() == []
