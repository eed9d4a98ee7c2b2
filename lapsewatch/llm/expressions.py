"""Column expressions for detecting, formatting and redacting text spans, all evaluated within a single row.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Offsets are zero-based code point positions, and
``end`` is exclusive.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"


class RegexDetector(NamedTuple):
    """Detect the leftmost non-overlapping matches of a Java regex ``pattern`` that satisfy the ``accepts`` predicate.

    ``clues`` is an optional substring prefilter: texts containing none are skipped, so every match must contain one.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)
    clues: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        """Return the spans detected in ``text`` from left to right, or an empty array if ``text`` is null."""
        empty_spans = F.array().cast(_SPANS_TYPE)

        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            kind = F.lit(self.kind)
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                kind.alias("kind"),
                value.alias("value"),
            )

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                ),
                _add,
            )
            accepted = F.filter(
                F.zip_with(matches, ends, build_span),
                lambda span: self.accepts(span["value"]),
            )
            return F.when(
                F.exists(matches, lambda match: self.accepts(match)), accepted
            )

        detected = bind_once(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches
        )
        if self.clues:
            detected = F.when(
                F.array_contains(F.array(*map(text.contains, self.clues)), True),
                detected,
            )
        return F.coalesce(detected, empty_spans)


def _add(a: Column, b: Column) -> Column:
    return a + b


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's cumulative sum or maximum, starting from 0, with an O(n log n) stride-doubling scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def stride_exponents(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return bind_once(
        values.cast("array<int>"),
        lambda array: F.aggregate(stride_exponents(array), array, scan_step),
    )


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array of ``element_type``. Sending one string is much faster than one literal per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def merge_spans_by_start(*span_arrays: Column) -> Column:
    """Merge ``span_arrays`` into one array sorted by start offset. Ties keep their input order."""
    keyed = F.transform(
        F.concat(*span_arrays),
        lambda span, i: F.struct(span["start"], i, span.alias("span")),
    )
    return F.sort_array(keyed)["span"]


def drop_contained_spans(spans: Column, existing_spans: Column) -> Column:
    """Drop the ``spans`` fully contained in one of ``existing_spans``. The ``spans`` must not overlap each other."""

    def tag_spans(array: Column, is_new: bool) -> Column:
        return F.transform(
            array,
            lambda span: F.struct(
                span["start"], F.lit(is_new).alias("new"), span.alias("span")
            ),
        )

    def filter_uncovered(merged: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(
                merged, lambda x: F.when(x["new"], 0).otherwise(x["span"]["end"])
            ),
            F.greatest,
        )
        return F.array_compact(
            F.zip_with(
                merged,
                max_ends,
                lambda x, end: F.when(x["new"] & (x["span"]["end"] > end), x["span"]),
            )
        )

    return bind_once(
        F.sort_array(
            F.concat(tag_spans(existing_spans, False), tag_spans(spans, True))
        ),
        filter_uncovered,
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def placeholder(span: Column) -> Column:
    """Return the placeholder for a redacted span, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def slice_characters(characters: Column, start: Column, end: Column) -> Column:
    """Extract a substring from an array of ``characters``. Unlike ``substring``, this does not scan up to ``start``."""
    return F.array_join(
        F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
    )


def redact(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Replace ``spans``, which must be sorted by start, in ``text``. Overlapping spans share the first replacement."""

    def apply_replacements(context: Column) -> Column:
        characters = context["characters"]
        sorted_spans = context["spans"]
        max_ends = context["gone_to"]

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            leading_text = slice_characters(characters, previous_end, span["start"])
            return F.when(
                span["start"] >= previous_end, F.concat(leading_text, replacement(span))
            )

        trailing_text = slice_characters(
            characters, F.element_at(max_ends, -1), F.size(characters)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), trailing_text
        )

    def build_context(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest).alias("gone_to")
        return F.struct(
            F.split(text, "").alias("characters"), sorted_spans.alias("spans"), max_ends
        )

    return bind_once(
        spans,
        lambda s: F.when(
            F.size(s) > 0, bind_once(build_context(s), apply_replacements)
        ).otherwise(text),
    )
