"""Detect benchmark contamination in training documents, even when numbers, names or units have been changed.

Texts are normalised into templates: each number, name and unit becomes a typed slot, and all other words are
lowercased. Punctuation and whitespace are ignored. Template windows (n-grams) are joined on their hash, and matches
with the same offset form an alignment between an item and a document. An alignment is consistent if each slot value
in the item always has the same substitute, and distinct names remain distinct.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.expressions import bind_once
from lapsewatch.llm.frames import pack_rows, unpack_rows
from lapsewatch.operators.joins import broadcast_if_small, null_safe_join
from lapsewatch.runtime import checkpoint

# Units of length, area, mass, volume, time, speed, temperature, money and proportion, in the singular.
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre pint quart gallon cup
    second minute hour day week month year degree cent dollar euro rupee peso
""".split()
# Irregular unit forms, abbreviations and symbols.
_UNIT_ABBREVIATIONS = """
    inch inches foot feet mm cm km ft yd mg kg oz lb lbs ml sec min hr hrs mph kph celsius fahrenheit
    yen usd eur gbp $ € £ ¥ ₹ percent %
""".split()
UNITS = (*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_ABBREVIATIONS)
# Words that often start a question or sentence, and so are not treated as names when capitalised.
SENTENCE_STARTERS = tuple("""
    a after all an and as at before but by calculate each every find for from given he her his how if in is it on one
    she so that the their then there they this to we what when where which who why with you
    """.split())

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥₹%]"
# Templates encode words as non-negative hashes and slots as these negative sentinel values.
_NUMBER, _NAME, _UNIT = -1, -2, -3
# Broadcast limit for the window hashes alone, enough for about 16 million keys.
_MAX_KEY_BYTES = 256 << 20
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Each window has ``window`` tokens. A shorter item is matched as a single window, or skipped if it has fewer than
    ``min_item_tokens``, since it would be indistinguishable from ordinary text. An item counts as leaked if at least
    ``min_tokens`` of its tokens match, or at least the fraction ``min_share``. Capitalised words are treated as names
    unless they are in ``openers`` or ``units``.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_tokens: int = 13
    min_share: float = 0.5
    units: Sequence[str] = UNITS
    openers: Sequence[str] = SENTENCE_STARTERS


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the ``benchmark`` items (``item_id``, ``text``) found in each full text.

    Each leak has ``item_id``, ``matched_tokens``, ``item_tokens`` and ``reparameterised``, which is true if allowing
    slot substitutions matches more tokens than verbatim matching. Verbatim windows always count; other windows count
    only within a consistent alignment. All-lowercase and all-uppercase copies are also detected.

    Null and empty texts never match, on either side. Ids may be null or duplicated: each row is evaluated on its own
    text, and benchmark rows are deduplicated on id and text.
    """
    leaks = F.coalesce("leaks", F.array())
    return unpack_rows(
        _join_leaks(docs, benchmark, config, "left"),
        contaminated=F.size(leaks) > 0,
        leaks=leaks,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`with_contamination` would flag, leaving the rest unchanged."""
    return unpack_rows(_join_leaks(docs, benchmark, config, "left_anti"))


def _join_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, how: str
) -> DataFrame:
    item_windows = checkpoint(_build_item_windows(benchmark, config))
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    ) or [config.window]
    item_keys = broadcast_if_small(
        checkpoint(item_windows.select("key").distinct()), _MAX_KEY_BYTES
    )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    doc_windows = _explode_windows(_build_templates(texts, config), widths)
    window_tokens = F.slice("tokens", F.col("at") + 1, F.col("width")).alias("found")
    doc_windows = doc_windows.select(
        *_DOCUMENT_KEY, "key", F.col("at").alias("doc_at"), window_tokens
    )
    matches = doc_windows.join(item_keys, "key").join(
        broadcast_if_small(item_windows), "key"
    )

    leaks = broadcast_if_small(checkpoint(_aggregate_leaks(matches, config)))
    packed_docs = pack_rows(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    return null_safe_join(packed_docs, leaks, _DOCUMENT_KEY, how)


def _build_templates(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Replace the ``text`` column with ``tokens`` and their encoded ``template``."""

    def encode_token(token: Column, lowercased: Column) -> Column:
        is_capitalised = (token != lowercased) & token.rlike(r"^\p{Lu}.*\p{Ll}")
        return (
            F.when(F.ascii(token).between(ord("0"), ord("9")), _NUMBER)
            .when(lowercased.isin(*config.units), _UNIT)
            .when(is_capitalised & ~lowercased.isin(*config.openers), _NAME)
            .otherwise(F.shiftrightunsigned(F.xxhash64(lowercased), 1))
        )

    tokenized = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenized.withColumn(
        "template", F.zip_with("tokens", F.transform("tokens", F.lower), encode_token)
    )


def _explode_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode into one row per window, with its start position ``at``, its ``width`` and its join ``key``.

    A window containing only slots would match any list of names or numbers, so its key hashes the exact tokens.
    """
    start = F.col("at")

    def build_window(width: int) -> Column:
        codes, tokens = (
            [F.get(name, start + offset) for offset in range(width)]
            for name in ("template", "tokens")
        )
        slot_count = sum((code < 0).cast("int") for code in codes)
        key = F.when(slot_count < width, F.xxhash64(*codes)).when(
            slot_count.isNotNull(), F.xxhash64(*tokens)
        )
        return F.struct(F.lit(width).alias("width"), key.alias("key"))

    positions = templates.withColumn(
        "at",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("tokens") - 1, F.lit(0)))),
    )
    return positions.select("*", F.inline(F.array(*map(build_window, widths)))).filter(
        F.col("key").isNotNull()
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    case_variants = F.explode(
        F.array_distinct(F.array("text", F.lower("text"), F.upper("text")))
    )
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        "item_id", F.xxhash64("text").alias("item_hash"), case_variants.alias("text")
    )
    windows = _explode_windows(
        _build_templates(items, config),
        range(config.min_item_tokens, config.window + 1),
    )
    window_tokens, window_codes = (
        F.slice(name, F.col("at") + 1, F.col("width"))
        for name in ("tokens", "template")
    )
    return (
        windows.filter(
            F.col("width") == F.least(F.size("tokens"), F.lit(config.window))
        )
        .select(
            "key",
            "item_id",
            "item_hash",
            F.size("tokens").alias("item_tokens"),
            "at",
            "width",
            F.transform(window_tokens, F.lower).alias("expected"),
            window_codes.alias("codes"),
        )
        .distinct()
    )


def _aggregate_leaks(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``leaks`` for each contaminated document. Intermediate aggregates are bounded by the item length."""
    group_cols = [*_DOCUMENT_KEY, "item_id", "item_hash"]
    found = F.transform("found", F.lower)
    expected = F.col("expected")
    covered_positions = F.sequence("at", F.col("at") + F.col("width") - 1)
    aligned_tokens = F.arrays_zip(
        F.col("codes").alias("slot"), expected, found.alias("found")
    )

    def collect_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    alignments = matches.groupBy(*group_cols, F.col("doc_at") - F.col("at")).agg(
        F.max("item_tokens").alias("item_tokens"),
        collect_union(covered_positions).alias("covered"),
        collect_union(F.when(found == expected, covered_positions)).alias("verbatim"),
        collect_union(F.filter(aligned_tokens, lambda token: token["slot"] < 0)).alias(
            "fillings"
        ),
    )
    matched_positions = F.when(
        _is_consistent_substitution(F.col("fillings")), F.col("covered")
    ).otherwise(F.col("verbatim"))
    item_matches = alignments.groupBy(*group_cols).agg(
        F.max("item_tokens").alias("item_tokens"),
        F.size(collect_union(matched_positions)).alias("matched_tokens"),
        F.size(collect_union(F.col("verbatim"))).alias("verbatim_tokens"),
    )
    matched_count = F.col("matched_tokens")
    leaked_items = item_matches.filter(
        matched_count
        >= F.least(F.lit(config.min_tokens), config.min_share * F.col("item_tokens"))
    )
    leak = F.struct(
        "item_id",
        matched_count,
        "item_tokens",
        (matched_count > F.col("verbatim_tokens")).alias("reparameterised"),
    )
    return leaked_items.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that, among distinct ``substitutions``, each value has one substitute and no two names share one."""

    def all_distinct(values: Column) -> Column:
        return bind_once(
            values, lambda arr: F.size(F.array_distinct(arr)) == F.size(arr)
        )

    name_substitutions = F.filter(
        substitutions, lambda substitution: substitution["slot"] == _NAME
    )
    return all_distinct(substitutions["expected"]) & all_distinct(
        name_substitutions["found"]
    )
