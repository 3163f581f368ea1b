"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from gaugebook.llm.personal_data import (
    find_personal_data,
    personal_data_report,
    redact_personal_data,
)
from tests.llm.corpus import documents, make_edge_case_rows, load_sample_texts
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(spark, texts):
    rows = sorted(collect_rows(find_personal_data(documents(spark, enumerate(texts)))))
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_base_pii_types_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    parts = [
        *"@@..-_+ ()0é🙂a\n",
        "a@b.c",
        "1.2",
        ".255",
        "256",
        "+1 555",
        "4111 1111",
        "000000",
    ]
    rows = make_edge_case_rows(
        *("".join(rng.choices(parts, k=40)) for _ in range(600)), "a@b.c_d@e.f"
    )

    detections = collect_rows(find_personal_data(documents(spark, rows)))

    base_detections = [
        (
            doc_id,
            [
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["kind"] in REFERENCE_RULES
            ],
        )
        for doc_id, spans in detections
    ]
    assert {kind for _, spans in base_detections for kind, *_ in spans} == set(
        REFERENCE_RULES
    )
    assert_same_rows(
        base_detections, [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    runs = ["1" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1" + "(" * 200_000]
    texts = [f"{run}; 1.2.3.4" for run in runs] + [
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 5000,
    ]
    *spans_after_runs, (long_email_span,), email_spans = collect_detected_spans(
        spark, texts
    )
    for run, spans in zip(runs, spans_after_runs, strict=True):
        assert [span[:2] for span in spans] == [("ip", len(run) + 2)]
    assert long_email_span[:3] == ("email", 0, 200_003)
    assert [span[1] for span in email_spans] == list(range(2, 35_000, 7))


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 OK": [("iban", 0, 27, 0.8)],
        "IBAN DE89370400440532013000.": [("iban", 5, 27, 1.0)],
        "IBAN DE88370400440532013000.": [],
        "routing 123456780": [("routing", 8, 17, 0.6)],
        "routing 123456781": [],
        "about 123456780": [],
        "123-45-6789": [("ssn", 0, 11, 0.55)],
        "order 123-45-6789 or 666-45-6789": [],
        "Call (202) 555-0143": [("local_phone", 5, 19, 0.6)],
        "recall (202) 555-0143": [],
        "1.2.3.4 is my IP": [("ip", 0, 7, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.55)],
    }
    assert dict(zip(cases, collect_detected_spans(spark, cases))) == cases


def test_redaction_merges_overlaps_and_keeps_other_columns(spark):
    df = documents(
        spark, enumerate(["🙂 a@b.c,\n1.2.3.4@x.y and 1.2.3.4!", "clean", "", None])
    )
    redacted_df = redact_personal_data(df)
    assert redacted_df.columns == df.columns
    expected = enumerate(["🙂 [EMAIL],\n[EMAIL] and [IP]!", "clean", "", None])
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_sample_report_matches_reference_without_python_udfs(spark, data_root):
    report_df = personal_data_report(spark, f"{data_root}/sf0.01")
    expected = []
    for doc_id, text in load_sample_texts(data_root / "sf0.01").items():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, REFERENCE_RULES),
                digest,
                serialized_spans,
            )
        )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    assert_same_rows(report_df, expected)
