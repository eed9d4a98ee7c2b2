"""Corpus jobs. Each applies one operator, with production settings, to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import bpe, pii, secret_scan
from lapsewatch.llm.decontamination import with_contamination
from lapsewatch.llm.expressions import RegexDetector, format_spans, filter_spans_by_kind
from lapsewatch.llm.frames import text_key
from lapsewatch.llm.jaccard_join import find_similarity_groups
from lapsewatch.llm.line_dedup import remove_duplicate_lines
from lapsewatch.llm.repetition import with_repetition_verdict
from lapsewatch.llm.sharding import assign_shards, build_group_links
from lapsewatch.llm.url_filter import ALLOW, BLOCK, SiteRule, with_url_verdict
from lapsewatch.llm.warc_reader import index_payloads, read_warc
from lapsewatch.llm.warc_writer import write_warc
from lapsewatch.runtime import checkpoint, new_scratch_path
from lapsewatch.schema import require_columns
from lapsewatch.sources import files

NUM_SHARDS = 40
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table and check its required columns."""
    df = spark.read.parquet(files.escape_glob(f"{data_dir}/{table}.parquet"))
    require_columns(df.columns, _REQUIRED_COLUMNS[table], table)
    return df


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards with equal row counts, co-locating identical texts where capacity allows.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing; a null text counts as empty. ``law`` is the
    balancing criterion. ``grown_shard``, the assignment with 41 shards, is null because placement depends on the
    whole corpus.
    """
    text = F.coalesce("text", F.lit(""))
    items = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_key(text).alias("text_key"),
    )
    items = checkpoint(items)
    assignments = assign_shards(
        items.drop("text_key"), build_group_links(items, "text_key"), NUM_SHARDS
    )
    balance_criterion = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets of PII and disclosing terms in each document, without exposing their values."""
    sanitised = pii.sanitise(load(spark, data_dir, "documents"))
    return _build_span_report(sanitised, F.col("pii_spans"), pii.PII_DETECTORS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have at least 80% word similarity to an earlier line in the corpus."""
    return remove_duplicate_lines(load(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return with_repetition_verdict(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 80% five-word shingle similarity."""
    groups = find_similarity_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "class_id", "is_first")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets of credentials and random-looking tokens in each document, without exposing their values."""
    docs = load(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.generate_labelled_samples(docs))
    return _build_span_report(
        secret_scan.with_secrets(docs, model),
        F.col("secret_spans"),
        secret_scan.SECRET_DETECTORS,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and index the payloads.

    ``output_dir`` defaults to a new scratch directory in shared storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), output_dir)
    return index_payloads(read_warc(spark, output_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.with_token_ids(
        docs, bpe.Tokenizer.load(), keep_text=False, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the site rules, falling back to the wildcard rules."""
    classified = with_url_verdict(
        load(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "wildcard")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the number of matched items and tokens."""
    contamination = with_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.aggregate(
            "leaks.matched_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("matched_tokens"),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def _build_span_report(
    docs: DataFrame, spans: Column, detectors: Sequence[RegexDetector]
) -> DataFrame:
    """Return the span count per detector, a digest of those spans' offsets, and the offsets of all ``spans``."""
    kinds = [detector.kind for detector in detectors]
    return docs.select(
        "doc_id",
        *[
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
