"""Write pages as WARC 1.1 archives, deduplicating identical payloads with revisit records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import id_sort_key
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.runtime import checkpoint

RESPONSE, REVISIT = "response", "revisit"

_CRLF = "\r\n"
# The standard WARC-Profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The radix-32 digits that ``conv`` produces, and the RFC 4648 base32 alphabet they are translated to.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, the encoding used in WARC headers."""
    hex_digest = F.sha1(payload)
    chunks = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(F.concat(*chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page to the new directory ``output_dir``, as one uncompressed archive per task.

    The payload is ``html`` in UTF-8 (empty if null) and forms the record's entire block. Among pages that share a
    payload of at least ``min_revisit_bytes``, the one with the smallest ``page_id`` is written as the response and
    the rest as empty revisit records. Null ids sort last and ties are broken by URL; rows with the same id, URL and
    payload produce identical records. The id is stored in the ``WARC-Page-ID`` header. A null id or URL omits its
    header, and line breaks in a URL are percent-encoded. All records are dated ``captured_at``, which defaults to now.
    """
    payload = F.coalesce("html", F.lit(""))
    target_uri = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    records = pages.select(
        "page_id",
        target_uri.alias("target"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    duplicate_payloads = (
        records.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(id_sort_key("page_id", "target")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter(F.col("pages") > 1)
    )
    records = records.join(
        broadcast_if_small(checkpoint(duplicate_payloads)), "digest", "left"
    )
    record = _format_record(
        (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    )
    records.select(record).write.text(output_dir, lineSep=2 * _CRLF)


def _format_record(captured_at: datetime) -> Column:
    original = F.col("original")
    is_revisit = F.coalesce(original != id_sort_key("page_id", "target"), F.lit(False))
    block = F.when(is_revisit, "").otherwise(F.col("payload"))
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _build_record_id(F.col("page_id"), F.col("target")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("target"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _build_record_id(original["page_id"], original["target"])
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["target"]),
        "Content-Type": F.when(~is_revisit, "text/html; charset=utf-8"),
        "Content-Length": F.octet_length(block),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return F.concat_ws(_CRLF, F.lit("WARC/1.1"), *header_lines, F.lit(""), block)


def _build_record_id(page_id: Column, target_uri: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    name_hash = F.md5(
        F.to_json(F.array(page_id.cast("string"), target_uri, F.col("digest")))
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
