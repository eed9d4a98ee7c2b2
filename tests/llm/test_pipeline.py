"""End-to-end pipeline tests on a corpus with one test case for each stage."""

import random

import corpus_pipeline
from lapsewatch.llm.bpe import Tokenizer
from lapsewatch.llm.frames import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)

# A synthetic benchmark question.
BENCHMARK_ITEM = "If Nora buys 14 pens and gives 5 of them to her brother, how many pens does Nora keep?"


def write_data_folder(spark, data_dir, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_text, unique_line, filler, long_text = (
        " ".join(random_words(rng, length, 10**6)) for length in (200, 50, 50, 60_000)
    )
    rewrapped_text = "\n".join(
        " ".join(clean_text.split()[i : i + 20]) for i in range(0, 200, 20)
    )
    contaminated_text = (
        f"{filler} {BENCHMARK_ITEM.replace('Nora', 'Ivy').replace('14', '9')}"
    )
    rows = [
        (1, clean_text),
        (2, "spam and " * 40),
        (3, f"{unique_line}\n{clean_text} too"),
        (4, clean_text),
        (5, rewrapped_text),
        (6, contaminated_text),
    ]
    data_dir = write_data_folder(spark, tmp_path, [*rows, (7, long_text), (8, None)])

    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir), name)
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        remaining_ids.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert remaining_ids == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 6, 7],
        [1, 3, 7],
    ]

    encode = Tokenizer.load().encode
    token_rows = corpus_pipeline.tokenization(spark, docs_df, data_dir).collect()
    expected = {
        doc_id: (encode(text).tolist(), True)
        for doc_id, text in ((1, clean_text), (3, unique_line), (7, long_text))
    }
    assert {row.doc_id: (row.token_ids, row.lossless) for row in token_rows} == expected


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, [])
    conflicting_columns = ("kept", "n_lines_removed", "leaks", "token_ids")
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), *conflicting_columns
    )
    results = [
        stage(spark, docs_df, data_dir).collect() for _, stage in corpus_pipeline.STAGES
    ]
    assert list(map(len, results)) == [1, 10, 9, 10, 10]
    for rows in results[:-1]:
        assert list(rows[0].asDict()) == docs_df.columns
        assert_conflicting_columns_preserved(rows[0], *conflicting_columns)
    assert all(row.lossless for row in results[-1])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
        and tokens_df.isEmpty()
    )
