"""Tests for secret detection against reference regexes and on held-out strings. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.secret_scan import (
    RandomnessModel,
    generate_labelled_samples,
    with_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONNECTION_RETRIES internationalization
    src/main/resources/templates test_reads_empty_file background-color-primary NullPointerException
    shouldComponentUpdate 2021/annual/report/summary convert_to_lower_case 4111111111111111
""".split()


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return RandomnessModel.fit(
        generate_labelled_samples(queries.load(spark, medium_dir, "documents"))
    )


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_formats_match_reference_regexes(spark, model):
    rng = random.Random(7)
    fragments = [
        "password",
        "TOKEN",
        "Api_Key",
        "\u017fecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "AKIA",
        "ABCD1234",
    ]
    fragments += ["😀", "\n", "0123456789ab", "token=", "xyz"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(2_000)
    ]
    rows += [*EDGE_CASE_ROWS, (-1, "f" * 200_000), (-2, "token=abcdef " * 20_000)]
    result_df = with_secrets(
        with_conflicting_columns(documents(spark, rows), "secret_spans"), model
    )
    assert_no_python_udfs(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            (s.kind, s.start, s.end)
            for s in row.secret_spans
            if s.kind in SECRET_PATTERNS
        ] == find_reference_spans(row.text)
        assert (row.redacted_text == row.text) == (not row.secret_spans)
        assert_conflicting_columns_preserved(row)


def test_distinguishes_held_out_random_strings_from_identifiers(spark, model):
    rng = random.Random(8)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    alphabets.append("0123456789abcdef")
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(20, 24)))
        for alphabet in alphabets * 200
    ]
    scanned_df = with_secrets(
        documents(spark, list(enumerate(keys + IDENTIFIERS))), model
    )
    flagged = {
        row.text for row in scanned_df.filter("redacted_text = '[RANDOM]'").collect()
    }
    assert len(flagged & set(keys)) >= 0.97 * len(keys)
    assert not flagged & set(IDENTIFIERS)


def test_reports_each_random_token_occurrence_once(spark, model):
    text = "é token = 'zX9qLk2VbN7wRt4YhG8d' then zX9qLk2VbN7wRt4YhG8d."
    row = with_secrets(documents(spark, [(1, text)]), model).first()
    assert [(span.kind, span.start, span.end) for span in row.secret_spans] == [
        ("assign", 2, 31),
        ("random", 38, 58),
    ]
    assert row.redacted_text == "é [ASSIGN]' then [RANDOM]."


def test_log_likelihood_ratio_matches_hand_computed_values(spark):
    rows = [
        ("aab", True),
        ("aaa", False),
        (None, True),
        ("zz", None),
        ("", True),
        ("é", False),
    ]
    model = RandomnessModel.fit(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    ratios = (
        spark.range(1)
        .select(
            *[model.log_likelihood_ratio(F.lit(token)) for token in ("aab", "zz", "")]
        )
        .first()
    )
    assert list(ratios) == pytest.approx(
        [math.log2(1.5 / 2.5) + math.log2(1.5 / 0.5), 0, 0], abs=0.002
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_training_and_scanning_handle_empty_and_edge_case_input(spark, rows):
    docs_df = documents(spark, rows)
    scanned_df = with_secrets(
        docs_df,
        RandomnessModel.fit(generate_labelled_samples(docs_df, max_phrases=100)),
    )
    assert [row.secret_spans for row in scanned_df.collect()] == [[]] * len(rows)


def test_job_reports_counts_without_flagging_prose(spark, medium_dir):
    texts = dict(
        queries.load(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.leaked_secrets(spark, medium_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert not texts
