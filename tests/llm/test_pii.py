"""Tests for PII detection against reference regexes and hand-computed disclosure scores. All PII is synthetic."""

import hashlib
import math
import random
import re

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.pii import find_disclosures, sanitise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}

SAMPLE_DOCUMENTS = [
    "Ask Quillfeather of Harrowgate at q@mail.example today.",
    "Harrowgate: the baker QUILLFEATHER has Q@mail.example",
    "Write to q@mail.example, the shop of Quillfeather in Harrowgate."
    + " and so on" * 30
    + " Yours, Quillfeather",
    *["Copied zanzibar notice from 10.0.0.1"] * 5,
    *[f"the shop of the baker has bread number {number} today" for number in range(24)],
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_regexes(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        "x@y.z",
        ".",
        " ",
        "-",
        "+",
        "(",
        "1",
        "25",
        "256",
        "0000000000001",
        "1.2.3.4",
        "😀",
    ]
    fragments += [
        "\n",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "4111111111111111@a.b",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(1_500)
    ] + EDGE_CASE_ROWS
    result_df = sanitise(
        with_conflicting_columns(documents(spark, rows), "spans", "text_key")
    )
    assert_no_python_udfs(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            (s.kind, s.start, s.end) for s in row.pii_spans if s.kind in PII_PATTERNS
        ] == find_reference_spans(row.text)
        assert all(
            row.text[span.start : span.end] == span.value for span in row.pii_spans
        )
        assert (row.sanitised_text == row.text) == (not row.pii_spans)
        assert_conflicting_columns_preserved(row, "spans", "text_key")


def test_generalises_or_redacts_terms_and_handles_long_inputs(spark):
    long_texts = [
        "7" * 200_000 + " x",
        "a" * 200_000 + " b@" + "c." * 50_000 + "d",
        "at 1.2.3.4 and " * 5_000,
    ]
    texts = [*SAMPLE_DOCUMENTS, *long_texts, "+4111111111111111@a.b!"]
    actual = {
        row.doc_id: row.sanitised_text
        for row in sanitise(documents(spark, list(enumerate(texts)))).collect()
    }
    assert actual.pop(0) == "[REMOVED] [REMOVED] of ha* at [EMAIL] today."
    assert actual.pop(1) == "ha*: the baker [REMOVED] has [EMAIL]"
    assert actual.pop(2).endswith("and [REMOVED] [REMOVED] [REMOVED], [REMOVED]")
    expected = ["[REMOVED] " * 4 + "[IP]"] * 5 + SAMPLE_DOCUMENTS[8:]
    expected += [long_texts[0], "[REMOVED] [EMAIL]", "at [IP] and " * 5_000, "[EMAIL]!"]
    assert [text for _, text in sorted(actual.items())] == expected


def test_measures_disclosure_in_bits_across_corpus(spark):
    rows = find_disclosures(
        documents(
            spark, list(enumerate([*SAMPLE_DOCUMENTS[:-1], "Harrowgate is a town"]))
        )
    ).collect()
    email_only_terms = "an* and as* ask at at* in in* on on* qu* quillfeather so so* to wr* write yo* yours"
    email_only_terms += " q q* ma* mail ex* example"
    cases = [
        ("email:q@mail.example", 3, 3, email_only_terms),
        ("ip:10.0.0.1", 5, 5, "co* copied fr* from no* notice za* zanzibar"),
        ("ip:10.0.0.1", 5, 6, "0 0* 1 1* 10 10*"),
    ]
    expected = {
        (entity, term): pytest.approx(
            (math.log2(32 / term_doc_count), math.log2(32 / entity_doc_count))
        )
        for entity, entity_doc_count, term_doc_count, terms in cases
        for term in terms.split()
    }
    assert len(rows) == len(expected)
    assert {
        (row.entity, row.term): (row.bits, row.entity_bits) for row in rows
    } == expected


def test_redacts_name_regardless_of_distance_from_address(spark):
    filler = " and so on" * 30
    pii_texts = [
        f"Quillfeather{filler} {number} q@mail.example 10.0.0.1" for number in (5, 6, 7)
    ]
    pii_texts += [
        f"{filler} Quillfeather q@mail.example 10.0.0.1",
        f"Thistlewick{filler} t@post.example",
    ]
    clean_texts = [f"{filler} {number}" for number in range(20)]
    docs_df = documents(spark, list(enumerate(pii_texts + clean_texts)))
    expected = [f"[REMOVED]{filler} {number} [EMAIL] [IP]" for number in (5, 6, 7)]
    expected += [f"{filler} [REMOVED] [EMAIL] [IP]", f"[REMOVED]{filler} [EMAIL]"]
    assert [
        row.sanitised_text for row in sanitise(docs_df).orderBy("doc_id").collect()
    ] == expected + clean_texts


@pytest.mark.parametrize("copies", [1, 3])
def test_redacts_name_that_occurs_in_one_distinct_text(spark, copies):
    clean_texts = [f"Ask at desk {number}" for number in range(20)]
    texts = ["Ask Quillfeather at q@mail.example"] * copies + clean_texts
    actual = (
        sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.sanitised_text for row in actual] == [
        "Ask [REMOVED] at [EMAIL]"
    ] * copies + clean_texts


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_job_reports_counts_and_spans(spark, medium_dir):
    texts = dict(
        queries.load(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.personal_data(spark, medium_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)
    assert not texts
