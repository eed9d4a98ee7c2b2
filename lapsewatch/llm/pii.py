"""Redact PII and the terms that could be used to re-identify it.

Redacting an address is not enough if the name or street next to it is rare in the corpus. Following Sánchez
and Batet (2016), a term discloses an entity if their pointwise mutual information (PMI), estimated from the
corpus, accounts for most of the entity's information content:

    log(p(entity, term) / (p(entity) p(term))) >= disclosure * -log p(entity)

A disclosing term is generalised, or removed if its generalisation also discloses the entity.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.expressions import (
    RegexDetector,
    bind_once,
    merge_spans_by_start,
    drop_contained_spans,
    placeholder,
    redact,
)
from lapsewatch.llm.frames import ROW_COLUMN, pack_rows, text_key, unpack_rows
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.runtime import checkpoint

GENERALISED, REMOVED = "generalised", "removed"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}++"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


# Lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear-time and prevent stack
# overflows on very long inputs.
_EMAIL_LOCAL_CHARACTER = "[A-Za-z0-9._%+-]"
PII_DETECTORS = (
    RegexDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARACTER})){_EMAIL_LOCAL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ),
    RegexDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    RegexDetector("card", "[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    RegexDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        ("+",),
    ),
)


def leading_characters(term: Column) -> Column:
    """Generalise a term to its first two characters, like truncating a postcode to its region."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure threshold and generalisation function for terms that co-occur with PII.

    A term and an entity co-occur if they appear anywhere in the same text, and one co-occurrence is sufficient. A
    ``disclosure`` of 1 flags only terms that never occur without the entity; lower values flag more terms.
    ``generalise`` maps a lower-case term to a broader one, or to null if there is none.
    """

    disclosure: float = 0.9
    generalise: Callable[[Column], Column] = leading_characters


class _CooccurrenceTables(NamedTuple):
    """Entity-term co-occurrence statistics, grouped by ``cohort``.

    Entities that occur in exactly the same texts have the same disclosing terms, so they are scored as one cohort.
    This keeps the cost of a long address list linear rather than quadratic.

    ``cohorts`` maps each ``entity`` to its cohort, ``meetings`` lists each ``text_key`` in which a cohort co-occurs
    with a ``term`` rare enough to reach the threshold, and ``disclosing`` holds the pairs that reach it.
    """

    cohorts: DataFrame
    meetings: DataFrame
    disclosing: DataFrame


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``pii_spans``, sorted by start offset, and ``sanitised_text``, with those spans replaced.

    The protected entities are spans of kind ``email``, ``ip``, ``card`` and ``phone``. In a text that contains an
    entity, every occurrence of a disclosing term becomes a span of kind ``generalised`` or ``removed``. Texts with
    no entities, including null and empty texts, have no spans and are unchanged. The result depends only on the text
    and the corpus, so ids may be null or duplicated; every row counts towards the probability estimates.
    """
    mentions = _find_pii_mentions(docs)
    term_actions = _verdicts(_build_cooccurrence_tables(docs, mentions, policy), policy)

    def find_disclosing_spans(kind: str) -> Column:
        detector = RegexDetector(
            kind,
            _TERM_PATTERN,
            lambda term: F.array_contains(F.col(kind), F.lower(term)),
        )
        return detector.spans(F.when(F.size(kind) > 0, F.col("text")))

    entities = F.col("entities")
    spans = merge_spans_by_start(
        entities,
        drop_contained_spans(
            F.concat(
                find_disclosing_spans(GENERALISED), find_disclosing_spans(REMOVED)
            ),
            entities,
        ),
    )
    spans_by_text = checkpoint(
        mentions.join(term_actions, "text_key", "left").select(
            "text_key", spans.alias("spans")
        )
    )

    def get_replacement(span: Column) -> Column:
        generalised_term = F.when(
            span["kind"] == GENERALISED, policy.generalise(F.lower(span["value"]))
        )
        return F.coalesce(generalised_term, placeholder(span))

    joined = pack_rows(docs, text_key=text_key(F.col("text"))).join(
        broadcast_if_small(spans_by_text), "text_key", "left"
    )
    spans = F.coalesce("spans", F.array())
    return unpack_rows(
        joined,
        pii_spans=spans,
        sanitised_text=redact(F.col(ROW_COLUMN)["text"], spans, get_replacement),
    )


def find_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term``, original or generalised, that discloses an ``entity``.

    ``bits`` is the PMI of the pair and ``entity_bits`` is the entity's information content.
    """
    tables = _build_cooccurrence_tables(docs, _find_pii_mentions(docs), policy)
    return tables.disclosing.join(tables.cohorts, "cohort").select(
        "entity", "term", "bits", "entity_bits"
    )


def _find_pii_mentions(docs: DataFrame) -> DataFrame:
    """Return each distinct text that contains PII, with its ``entities`` and its row count (``copies``)."""
    text = F.col("text")
    entities = merge_spans_by_start(
        *[detector.spans(text) for detector in PII_DETECTORS]
    )
    # Drop texts without PII via explode; filtering on the spans would make Spark scan each text twice.
    non_empty_entities = F.explode(
        F.filter(F.array(entities), lambda spans: F.size(spans) > 0)
    )
    pii_docs = docs.filter(text.rlike("[0-9@]")).select(
        "text", non_empty_entities.alias("entities")
    )
    distinct_texts = pii_docs.groupBy("text", "entities").agg(
        F.count("*").alias("copies")
    )
    return checkpoint(distinct_texts.withColumn("text_key", text_key(text)))


def _build_cooccurrence_tables(
    docs: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> _CooccurrenceTables:
    num_docs = docs.count()
    text_entities = _explode_entities(mentions)
    cohort_key = F.concat_ws(
        ":", *[F.bit_xor(F.xxhash64(F.lit(seed), "text_key")) for seed in range(2)]
    )
    cohorts = checkpoint(
        text_entities.groupBy("entity").agg(
            cohort_key.alias("cohort"), F.sum("copies").alias("with_entity")
        )
    )
    text_cohorts = checkpoint(
        text_entities.join(cohorts, "entity").drop("entity").distinct()
    )

    # A term with a higher document frequency cannot reach the threshold, even if it occurs in every row with the entity.
    max_doc_freq = F.ceil(
        F.pow("with_entity", policy.disclosure)
        * F.pow(F.lit(num_docs), 1.0 - policy.disclosure)
    )
    term = F.explode(_terms_with_generalisations(F.col("text"), policy)).alias("term")
    doc_freqs = docs.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    rare_terms = doc_freqs.filter(
        F.col("with_term") <= (cohorts.agg(F.max(max_doc_freq)).first()[0] or 0)
    )
    text_terms = mentions.select("text_key", term)
    rare_terms = checkpoint(
        rare_terms.join(text_terms.select("term").distinct(), "term")
    )
    cooccurrences = text_terms.join(broadcast_if_small(rare_terms), "term").join(
        broadcast_if_small(text_cohorts), "text_key"
    )
    cooccurrences = checkpoint(cooccurrences.filter(F.col("with_term") <= max_doc_freq))

    pair_counts = cooccurrences.groupBy(
        "cohort", "term", "with_entity", "with_term"
    ).agg(F.sum("copies").alias("together"))
    entity_bits = F.log2(num_docs / F.col("with_entity"))
    pmi = entity_bits + F.log2(F.col("together") / F.col("with_term"))
    disclosing = pair_counts.filter(
        (pmi > 0) & (pmi >= policy.disclosure * entity_bits)
    )
    disclosing = checkpoint(
        disclosing.select(
            "cohort", "term", pmi.alias("bits"), entity_bits.alias("entity_bits")
        )
    )
    return _CooccurrenceTables(cohorts, cooccurrences, disclosing)


def _verdicts(tables: _CooccurrenceTables, policy: DisclosurePolicy) -> DataFrame:
    """For each text, split the terms that disclose one of its entities into terms to generalise and terms to remove."""
    disclosing_terms = tables.meetings.join(
        tables.disclosing, ["cohort", "term"], "left_semi"
    )

    def has_safe_generalisation(term: Column) -> Column:
        return ~F.array_contains("risky", policy.generalise(term))

    generalised = F.filter("risky", has_safe_generalisation)
    terms_by_text = disclosing_terms.groupBy("text_key").agg(
        F.collect_set("term").alias("risky")
    )
    return terms_by_text.select(
        "text_key",
        generalised.alias(GENERALISED),
        F.array_except("risky", generalised).alias(REMOVED),
    )


def _explode_entities(mentions: DataFrame) -> DataFrame:
    entity_keys = F.array_distinct(F.transform("entities", _normalize_entity))
    return mentions.select("text_key", "copies", F.explode(entity_keys).alias("entity"))


def _normalize_entity(span: Column) -> Column:
    """Return a canonical ``kind:value`` key, so that different formats of the same address or number match."""
    canonical_value = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.concat_ws(":", span["kind"], canonical_value)


def _terms_with_generalisations(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct lower-case alphanumeric tokens in ``text`` and their generalisations."""
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )
    return bind_once(
        terms,
        lambda tokens: F.array_union(
            tokens, F.transform(tokens, lambda term: policy.generalise(term))
        ),
    )
