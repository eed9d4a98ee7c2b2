"""Tests for detecting verbatim and reparameterised benchmark contamination. All questions are synthetic."""

import random
import re

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import drop_contaminated, with_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to meet {}. Then {} rides {} {} while {} waits. How far has {} travelled?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Bo", "Ada", 12, "miles", "Bo", "Ada"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Émile", "1,250.5", "km", "Zoe", "Émile", 7, "km", "Zoe", "Émile"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Which gas do plants absorb?"),
    (3, "2 3 5 7 11 13 17 19 23 29"),
]
BENCHMARK_ITEMS += [
    (None, "name the longest river that flows through more than nine countries")
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (7, "so it is")]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_flags_only_copies_and_consistent_variants(spark, like_a_cluster):
    filler = " ".join(random_words(random.Random(9), 150_000))
    cases = [
        (f"Homework: {ORIGINAL_QUESTION} Thanks", [(1, 20, False)]),
        (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), [(1, 20, False)]),
        (ORIGINAL_QUESTION.lower(), [(1, 20, False)]),
        (f"{filler} {VARIANT_QUESTION}", [(1, 20, True)]),
        (
            f"{VARIANT_QUESTION} {QUESTION_TEMPLATE.format('Li', 1, 'yard', 'Max', 'Li', 2, 'yard', 'Max', 'Li')}"
            * 50,
            [(1, 20, True)],
        ),
        (ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index(" while")], [(1, 12, False)]),
        (
            QUESTION_TEMPLATE.format(
                "Kim", 4, "km", "Lee", "Max", 9, "hours", "Ned", "Oz"
            ),
            [],
        ),
        (
            QUESTION_TEMPLATE.format(
                "Kim", 4, "km", "Kim", "Kim", 9, "km", "Kim", "Kim"
            ),
            [],
        ),
        ("Ada walks 3 miles to meet Bo. Then it rains, and so it is", []),
        (
            "Quiz. which gas do plants absorb (2 3 5 7 11 13 17 19 23 29)",
            [(2, 5, False), (3, 10, False)],
        ),
        ("1 2 3 4 5 6 7 8 9 10 11 12", []),
        (BENCHMARK_ITEMS[4][1], [(None, 11, False)]),
    ]
    rows = (
        [(0, text) for text, _ in cases]
        + EDGE_CASE_ROWS
        + [(None, ORIGINAL_QUESTION)] * 2
    )
    expected = dict(cases) | {ORIGINAL_QUESTION: [(1, 20, False)]}
    actual = with_contamination(
        with_conflicting_columns(documents(spark, rows), "leaks", "key"),
        benchmark(spark),
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        leaks = [
            (leak.item_id, leak.matched_tokens, leak.reparameterised)
            for leak in row.leaks
        ]
        assert leaks == expected.get(row.text, []) and row.contaminated == bool(
            leaks
        ), row.text[-200:]
        assert_conflicting_columns_preserved(row, "key")


def test_detects_variants_of_items_that_are_mostly_parameters(spark):
    items_df = benchmark(spark, [(1, "What is 15% of $240?"), (2, "Add 7, 7, 8, 9")])
    expected = {
        "What is 15% of $240?": [(1, 7, False)],
        "Quiz: What is 20% of $310? Explain.": [(1, 7, True)],
        "What is 20% off $310?": [],
        "now add 1, 1, 2, 3": [(2, 5, True)],
        "now add 1, 2, 3, 4": [],
        "5 1 1 2 3": [],
    }
    rows = with_contamination(
        documents(spark, list(enumerate(expected))), items_df
    ).collect()
    actual = {
        row.text: [
            (leak.item_id, leak.matched_tokens, leak.reparameterised)
            for leak in row.leaks
        ]
        for row in rows
    }
    assert actual == expected


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, ORIGINAL_QUESTION)])
    assert (
        drop_contaminated(docs_df, benchmark(spark, [])).count()
        == len(EDGE_CASE_ROWS) + 1
    )


def test_job_matches_substring_search(spark, medium_dir):
    def load_normalised_texts(table):
        rows = queries.load(spark, medium_dir, table).collect()
        return {
            row[0]: re.sub(r"[\W_]+", " ", f" {row.text.casefold()} ") for row in rows
        }

    items = load_normalised_texts("benchmark")
    texts = load_normalised_texts("documents")
    expected = {
        doc_id: [str(item_id) for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, medium_dir).collect()
    assert {
        row.doc_id: row.items.split(",") if row.contaminated else [] for row in actual
    } == expected
    assert any(expected.values())
