import hashlib
import random
import re

from milepost.llm.personal_data import redact_documents, with_pii_spans
from milepost.llm.queries import personal_data_findings
from tests.llm.support import collect_by_id, documents, read_rows, with_clashing_columns
from tests.support import collect_records

# Every address and number in this file is either synthetic or a published example.


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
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
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    return [
        row["spans"] for row in collect_records(with_pii_spans(documents(spark, texts)))
    ]


def test_spans_match_reference_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "a@b.co",
            "_x",
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "378282246310005",
        ),
        *(
            "10.0.0.1",
            "1.2.3.256",
            "000255.1.1.1",
            "+1 (555) 555-0100",
            "+49 30",
            "99999999999",
        ),
        *"@.-+ 0\n😀é(",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_DETECTORS
        ]
        assert actual == reference_spans(text), text


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "VISA: 4111 1111 1111 1111": [("card", 1.0)],
        "visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "ship 1.2.3.4": [("ip", 0.7)],
        "GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "Konto DE89370400440532013000": [("iban", 1.0)],
        "Konto DE88370400440532013000": [],
        "078-05-1120": [],
        "078-05-1120 is the SSN": [("ssn", 0.6)],
        "ssn 666-05-1120": [],
        "ssn" + " far away" * 9 + " 078-05-1120": [],
        "call (555) 555-0100": [("local_phone", 0.6)],
        "call about order 555-555-0100": [],
        "call +1 (555) 555-0100": [("phone", 1.0)],
    }
    actual = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in detect_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        None: None,
        "": "",
        "nothing 😀 in 2025": "nothing 😀 in 2025",
        "😀 a@b.co, 10.0.0.1+1 555 555 0100!": "😀 [EMAIL], [IP][PHONE]!",
        "root@10.0.0.1.example": "[EMAIL]",
        "+1 555 555 0100@sms.example é": "[PHONE] é",
    }
    docs_df = with_clashing_columns(
        documents(spark, [*expected] * 2, ids=[None, 1] * 6)
    )
    redacted_df = redact_documents(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [*expected.values()] * 2
    assert redact_documents(documents(spark, [])).collect() == []


def test_redaction_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "+1" + "(" * 10**6,
        "1." * 3 + "9" * 999,
    ]
    email_texts = ["é a@b.co " * 30_000, "a@b" + ".c" * 10**5]
    actual = [
        row.text
        for row in redact_documents(documents(spark, long_runs + email_texts)).collect()
    ]
    assert actual == [*long_runs, "é [EMAIL] " * 30_000, "[EMAIL]"]


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, medium_tables):
    findings_df = personal_data_findings(spark, medium_tables)
    findings_by_id = collect_by_id(findings_df)
    for row in read_rows(medium_tables):
        spans, actual = reference_spans(row["text"]), findings_by_id[row["doc_id"]]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert actual["spans"] == serialised_spans
        assert (
            actual["base_sha256"]
            == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert all(
            actual[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in REFERENCE_DETECTORS
        )
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
