"""Allow or block pages by URL using site rules and wildcard rules."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import ColumnBatch, map_batches
from lapsewatch.llm.frames import pack_rows, unpack_rows
from lapsewatch.llm.wildcards import WildcardAutomaton, escape
from lapsewatch.schema import InputError

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RESULT_COLUMNS = ("host", "path", "canonical_url", "rule", "wildcard", "verdict")


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> list[str]:
        host = escape(self.host)
        suffixes = [f"{escape(self.path)}**"] if self.path else ["", "/**"]
        return [
            f"{subdomain}{host}{suffix}"
            for subdomain in ("", "*.")
            for suffix in suffixes
        ]


class WildcardRule(NamedTuple):
    """An allow or block rule for canonical URLs that match the glob ``name``; see :class:`WildcardAutomaton`."""

    verdict: str
    name: str

    @property
    def patterns(self) -> list[str]:
        return [self.name]


# Gambling, adult, pharmacy, spam and advertising hosts, followed by login pages and executables.
_UNWANTED_PATTERNS = (
    "*casino*/**",
    "*poker*/**",
    "*-bets.*/**",
    "*porn*/**",
    "*.xxx/**",
    "adult-*/**",
    "*.adult-*/**",
    "*-pills.*/**",
    "*spam-*/**",
    "ads.*/**",
    "*.ads.*/**",
    "ads-*/**",
    "*.ads-*/**",
    "**/wp-login.php**",
    "**/*.exe",
    "**/*.apk",
)
UNWANTED_CONTENT_RULES = tuple(
    WildcardRule(BLOCK, pattern) for pattern in _UNWANTED_PATTERNS
)


class _CompiledRules:
    """Rules compiled into one automaton, in order of precedence: longest first, then block before allow."""

    def __init__(self, rules: Sequence[SiteRule | WildcardRule]):
        if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
            raise InputError(
                f"a verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
            )
        sorted_rules = sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
        self._automaton = WildcardAutomaton(
            [pattern for rule in sorted_rules for pattern in rule.patterns]
        )
        self._names = pa.array(
            [rule.name for rule in sorted_rules for _ in rule.patterns], pa.string()
        )
        self._verdicts = pa.array(
            [rule.verdict for rule in sorted_rules for _ in rule.patterns], pa.string()
        )

    def apply(self, urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the name and verdict of the highest-precedence rule matching each URL, or null if none matches."""
        matches = self._automaton.first_match(urls)
        pattern_idx = pa.array(matches, mask=matches < 0)
        return self._names.take(pattern_idx), self._verdicts.take(pattern_idx)


def with_url_verdict(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    wildcard_rules: Sequence[WildcardRule] = UNWANTED_CONTENT_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Evaluate the rules against every ``url``, without a shuffle. The added columns are:

    - ``host``: from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased;
    - ``path``: from the end of the host to the next ``?`` or ``#``;
    - ``canonical_url``: see :func:`canonical_url`;
    - ``rule``: the longest site rule that matches ``host`` and ``path``, or null;
    - ``wildcard``: the longest wildcard rule that matches the canonical URL, or null;
    - ``verdict``: the site rule's verdict, falling back to the wildcard rule's and then to ``default``.

    Block takes precedence between rules of equal length. A URL that is null or lacks ``://`` has an empty host and
    path. Rows are evaluated independently, so null ids and duplicate rows get no special handling.
    """
    site_matcher = _CompiledRules(site_rules)
    wildcard_matcher = _CompiledRules(wildcard_rules)
    url = F.col("url")
    null_str = F.lit(None).cast("string")
    host = F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)
    path = _part(url, 2)
    packed = pack_rows(
        pages,
        **dict(
            zip(
                _RESULT_COLUMNS,
                [host, path, canonical_url(url), null_str, null_str, null_str],
                strict=True,
            )
        ),
    )

    def apply_rules(batch: pa.RecordBatch) -> list[ColumnBatch]:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        rule, site_verdict = site_matcher.apply(
            pc.binary_join_element_wise(columns["host"], columns["path"], "")
        )
        wildcard, wildcard_verdict = wildcard_matcher.apply(columns["canonical_url"])
        return [
            columns
            | {
                "rule": rule,
                "wildcard": wildcard,
                "verdict": pc.coalesce(site_verdict, wildcard_verdict, default),
            }
        ]

    return unpack_rows(
        map_batches(packed, apply_rules, packed.schema),
        **{name: F.col(name) for name in _RESULT_COLUMNS},
    )


def canonical_url(url: Column) -> Column:
    """Normalize the host, path and query so that equivalent forms of a URL cannot bypass a wildcard rule.

    Removes the scheme, credentials, port, trailing dot of the host, repeated slashes and fragment. Percent escapes
    are decoded if all are well formed, letters are lowercased, and an empty path becomes ``/``.
    """
    host = F.regexp_replace(
        F.substring_index(_part(url, 1), "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )
    path = F.regexp_replace(F.concat(F.lit("/"), _part(url, 2)), "/+", "/")
    encoded_url = F.concat(host, path, _part(url, 3))
    return F.lower(
        F.coalesce(
            F.try_url_decode(F.replace(encoded_url, F.lit("+"), F.lit("%2B"))),
            encoded_url,
        )
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
