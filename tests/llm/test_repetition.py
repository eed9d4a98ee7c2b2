"""Tests for repetition metrics against brute-force n-gram counting."""

import random
from collections import defaultdict

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.repetition import drop_repetitive, with_repetition_verdict
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    random_words,
    with_conflicting_columns,
)

DUPLICATE_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    n_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    dup_line_fraction = (
        1 - sum(map(len, set(lines))) / sum(map(len, lines)) if lines else 0.0
    )

    def find_repeated_positions(n, skip_count):
        ngram_starts = defaultdict(list)
        for i in range(len(words) - n + 1):
            ngram_starts[tuple(words[i : i + n])].append(i)
        return {
            i + offset
            for starts in ngram_starts.values()
            if len(starts) > 1
            for i in starts[skip_count:]
            for offset in range(n)
        }

    dup_ngram_fractions = {
        n: sum(len(words[i]) for i in find_repeated_positions(n, 1)) / max(n_chars, 1)
        for n in DUPLICATE_NGRAM_THRESHOLDS
    }
    n_repeat_words = len(find_repeated_positions(5, 0))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    is_kept = (
        not base_failed
        and dup_line_fraction <= 0.2
        and all(
            dup_ngram_fractions[n] <= limit
            for n, limit in DUPLICATE_NGRAM_THRESHOLDS.items()
        )
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        dup_line_fraction,
        *dup_ngram_fractions.values(),
        base_failed,
        is_kept,
    )


def test_metrics_match_brute_force_on_repetitive_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        (0, " ".join(random_words(rng, 250_000))),
        (1, "x" * 1_500_000),
        (2, "<a> " * 9),
    ]
    rows.append(
        (-1, "".join(f"Read more\n{word}\n" for word in random_words(rng, 9, 10**9)))
    )
    for doc_id in range(3, 200):
        lines = [
            " ".join(random_words(rng, rng.randrange(25), rng.choice([3, 500])))
            for _ in range(12)
        ]
        rows.append(
            (
                doc_id,
                rng.choice(["\n", " \n", "\t", "\r\n"]).join(
                    lines + lines[: rng.randrange(4)]
                ),
            )
        )
    expected = [
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        with_repetition_verdict(documents(spark, rows)).drop("text").collect(), expected
    )
    assert {row[-2:] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_rejects_short_duplicate_lines_without_repeated_ngrams(spark):
    text = "\n".join(f"Subscribe now!\nitem{number}" for number in range(8))
    row = with_repetition_verdict(documents(spark, [(1, text)])).first()
    assert (row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (
        7,
        0,
        False,
        False,
    )


def test_drop_repetitive_preserves_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "N_Words"
    )
    (row,) = drop_repetitive(docs_df).collect()
    assert row.doc_id is None and list(row.asDict()) == docs_df.columns
    assert_conflicting_columns_preserved(row, "kept", "N_Words")
    assert with_repetition_verdict(docs_df).filter("kept").first().n_words == 11
    assert drop_repetitive(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_and_keeps_high_quality_documents(spark, medium_dir):
    result_df = queries.repetition_quality(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.REPETITION_COUNTS, medium_dir)
    high_quality_df = result_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    assert high_quality_df.selectExpr("avg(int(kept))").first()[0] >= 0.97
