"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from dockledger.llm.jobs import personal_data_spans
from dockledger.llm.privacy import RedactionPolicy, personal_data, sanitise
from tests.llm.support import documents, read_table, collect_texts_by_id
from tests.support import assert_rows_equal


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [*"a@.-+ _(😀1\n", "a@b.c", "1.2.3.4", "256", "007"]
    parts += ["4111 1111-1111 1111", "+1 (202) 555-0199"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for n in range(2_000)
    ]
    rows += [(None, "a@b.c_d@e.f"), (-1, None), (-2, "1.1.1.1"), (-2, "1.1.1.1")]
    identifiers_only_policy = RedactionPolicy(max_disclosure=2)
    spans_df = personal_data(documents(spark, rows), identifiers_only_policy).select(
        "doc_id", "spans"
    )
    assert Counter(
        (doc_id, *map(tuple, spans)) for doc_id, spans in spans_df.collect()
    ) == Counter((doc_id, *find_pii_spans(text)) for doc_id, text in rows)


def test_redacts_quasi_identifiers_and_leaves_other_texts_unchanged(spark):
    background_rows = [
        (n, f"write to the market or see about {n}") for n in range(10, 210)
    ]
    rows = [
        (1, "😀 Write to Marisol Q7vx: pat@example.org"),
        (2, "see MARISOL or q7vx about PAT@example.org" + " the" * 60 + " Marisol"),
        (3, "pat@example.org, Marisol"),
        (4, "the Marisol market"),
        (5, "Loner is at 192.0.2.1"),
        (6, "Loner is at 192.0.2.1"),
        (7, "+1 192.0.2.111 or 4111 1111 1111 1111"),
        (8, None),
        (9, ""),
    ]
    input_df = documents(spark, rows + background_rows)
    masked_df = sanitise(input_df)
    assert masked_df.columns == input_df.columns
    assert collect_texts_by_id(masked_df) == dict(rows + background_rows) | {
        1: "😀 Write to ma* [REMOVED]: [EMAIL]",
        2: "see ma* or [REMOVED] about [EMAIL]" + " the" * 60 + " ma*",
        3: "[EMAIL], ma*",
        5: "[REMOVED] [REMOVED] [REMOVED] [IP]",
        6: "[REMOVED] [REMOVED] [REMOVED] [IP]",
        7: "[PHONE] or [CARD]",
    }


def test_masks_name_of_single_document_entity_but_not_common_words(spark):
    background_rows = [(n, f"stall {n} is at the market") for n in range(10, 210)]
    masked_df = sanitise(
        documents(spark, [(1, "Loner is at 192.0.2.1"), *background_rows])
    )
    assert collect_texts_by_id(masked_df) == dict(background_rows) | {
        1: "[REMOVED] is at [IP]"
    }


def test_masks_name_far_from_its_email_address(spark):
    background_rows = [(n, f"from the market {n}") for n in range(10, 210)]
    bodies = {n: " the" * (100 + n) + " from " for n in range(3)}
    rows = [(n, f"Marisol{body}pat@example.org") for n, body in bodies.items()]
    expected = {n: f"ma*{body}[EMAIL]" for n, body in bodies.items()}
    assert (
        collect_texts_by_id(sanitise(documents(spark, rows + background_rows)))
        == dict(background_rows) | expected
    )


def test_masks_every_name_in_long_contact_list(spark):
    background_rows = [(n, "no names here") for n in range(10, 210)]
    contacts_text = ", ".join(f"Name{n} user{n}@example.org" for n in range(20_000))
    masked_df = sanitise(documents(spark, [(1, contacts_text), *background_rows]))
    assert collect_texts_by_id(masked_df) == dict(background_rows) | {
        1: ", ".join(["na* [EMAIL]"] * 20_000)
    }


def test_handles_long_character_runs_and_email_lists(spark):
    emails_text = ", ".join(f"user{n}@example.org" for n in range(20_000))
    rows = [
        (1, "1 " * 200_000),
        (2, "x" * 500_000 + " a@b" + ".c" * 100_000),
        (3, emails_text),
    ]
    expected = {
        1: rows[0][1],
        2: "x" * 500_000 + " [EMAIL]",
        3: ", ".join(["[EMAIL]"] * 20_000),
    }
    assert collect_texts_by_id(sanitise(documents(spark, rows))) == expected


def test_empty_input_produces_empty_output(spark):
    assert personal_data(documents(spark, [])).isEmpty()


def test_job_reports_pii_counts_digests_and_spans(spark, sample):
    result = personal_data_spans(spark, sample).collect()
    expected = []
    for row in read_table(sample, "documents"):
        spans = find_pii_spans(row["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialised_spans))
    assert_rows_equal(
        [(*row[:6], row.spans.partition(",term")[0]) for row in result], expected
    )
