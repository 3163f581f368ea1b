"""Tests for secret scanning. All credentials and identifiers here are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest

from gaugebook.llm.secret_scan import (
    default_scanner,
    find_secrets,
    redact_secrets,
    secrets_report,
)
from tests.llm.corpus import documents, make_edge_case_rows, load_sample_texts
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture
def scanner(tokenizer_dir):
    return default_scanner(tokenizer_dir)


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_regexes(scanner):
    rng = random.Random(0)
    fragments = [
        *"==: '\"é🙂\n",
        "ToKen",
        "api_key",
        "ſecret",
        "AKIA",
        "0123456789",
        "abcdef01" * 2,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    actual = [
        [s for s in spans if s.kind != "random"]
        for spans in scanner.scan(pa.array(texts))
    ]
    assert actual == list(map(base_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(REFERENCE_RULES)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        "ghjkmnpqrstvwxyz23456789",
    ],
)
def test_detects_random_strings(scanner, alphabet):
    rng = random.Random(1)
    texts = [f"use {''.join(rng.choices(alphabet, k=32))}, then" for _ in range(500)]
    assert scanner.scan(pa.array(texts)).count([("random", 4, 36)]) >= 490


def test_ignores_words_identifiers_and_digests(scanner):
    digest = hashlib.sha256(b"made up").digest()
    encoded = base64.b64encode(digest).decode()
    texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaen SZCZEBRZESZYNIECHRZASZCZ",
        "getElementsByTagNameNamespace MAX_RETRY_COUNT_FOR_HTTP2_V3 src/main/java/ParserUtils2",
        f"id {uuid.UUID(bytes=digest[:16])} and {digest.hex().upper()} and {digest.hex()[:24]}",
        f'integrity="sha256-{encoded}" data:image/png;base64,{encoded} checksum: {encoded}',
        "01HZX3K9QW7M2V8T5R4NBC6DJE at backup_2024-03-01T12-30-00Z",
    ]
    assert scanner.scan(pa.array(texts)) == [[]] * len(texts)


def test_scans_edge_case_rows_and_end_of_long_text(spark, scanner):
    rows = make_edge_case_rows("é " * 200_000 + "password: hunter2hunter2")
    actual_df = find_secrets(documents(spark, rows), scanner).selectExpr(
        "doc_id", "spans.start"
    )
    assert_same_rows(
        actual_df, [(i, [start for _, start, _ in base_spans(t)]) for i, t in rows]
    )
    assert find_secrets(documents(spark, []), scanner).isEmpty()


def test_redacts_entire_secret(spark, scanner):
    secret_text = f"token={'ab12' * 10} and Zq8xK2vB9wLm4Tz7RpYc1Hn5"
    docs_df = documents(spark, enumerate([secret_text, "clean", None]))
    redacted_df = redact_secrets(docs_df, scanner)
    assert redacted_df.columns == docs_df.columns
    expected = enumerate(["[ASSIGN] and [RANDOM]", "clean", None])
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_report_has_no_extra_false_positives_on_sample(spark, data_root, tokenizer_dir):
    expected = []
    for doc_id, text in load_sample_texts(data_root / "sf0.01").items():
        serialized = ",".join(":".join(map(str, span)) for span in base_spans(text))
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *map(serialized.count, REFERENCE_RULES), digest, serialized)
        )
    assert_same_rows(secrets_report(spark, f"{data_root}/sf0.01"), expected)
