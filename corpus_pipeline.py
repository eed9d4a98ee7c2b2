"""Pipeline from raw documents to training tokens. Each stage writes Parquet, which the next stage reads in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bpe import Tokenizer, with_token_ids
from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.frames import pack_rows, store, unpack_rows
from lapsewatch.llm.jaccard_join import drop_near_duplicates
from lapsewatch.llm.line_dedup import remove_duplicate_lines
from lapsewatch.llm.queries import load
from lapsewatch.llm.repetition import drop_repetitive


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    ``n_chars``, if present, is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduped = remove_duplicate_lines(
        pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    text = F.col("text")
    is_unchanged = F.col("n_lines_removed") == 0
    column_updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(length)
    return unpack_rows(
        deduped.filter(is_unchanged | text.rlike(r"\S")), **column_updates
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag. Null text counts as empty."""
    texts = docs.select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    )
    encoded = with_token_ids(texts, Tokenizer.load(), keep_text=False, round_trip=True)
    lossless = F.xxhash64("decoded") == F.col("text_hash")
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        lossless.alias("lossless"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the documents in ``sf_dir`` and return the tokenized output."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
