"""Detect credentials using known patterns and a character-level randomness model.

Two character-level Markov models are trained on labelled strings, one on random strings and one on ordinary
identifiers. A long token is flagged as a secret if it is much more likely under the first model than the second.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.expressions import (
    RegexDetector,
    bind_once,
    merge_spans_by_start,
    array_literal,
    drop_contained_spans,
    redact,
)

MAX_PHRASES = 10_000
MIN_TOKEN_LENGTH = 16
# Minimum log-likelihood ratio (random vs. identifier) for a secret, in total and per character.
MIN_BITS = 12.0
MIN_BITS_PER_CHARACTER = 0.5
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
SECRET_DETECTORS = (
    RegexDetector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
        (":", "="),
    ),
    RegexDetector("access", "AKIA[A-Z0-9]{16,}+", clues=("AKIA",)),
    RegexDetector("hex", "[0-9a-f]{24,}+"),
)

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# The models cover the code points from "+" to "z", a range that includes every token character.
_FIRST_CODE = ord("+")
_CODES = ord("z") - ord("+") + 1
_SMOOTHING = 0.5

# Common words in source code identifiers, added to the training data so that code scores as non-random in any corpus.
_CODE_WORDS = """
    abstract access account action adapter application array async base buffer build cache callback check class client
    column component config connection context controller count create current data database default delete document
    element error event exception factory field file filter format function get handler header http image index input
    instance interface item java json key layout length list load local manager map max message method model module name
    network node number object option output package parse path property provider query read request resource response
    result select server service session set size source start state status stream string system table test text thread
    time type update url user util value version view window with write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Character bigram model storing the log2 ratio of each transition's probability in random strings vs. identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model on ``samples``, which has ``token`` and boolean ``is_random`` columns. Rows with nulls are ignored.

        With no samples the two models are identical, so no token is classified as random.
        """
        bigrams = samples.dropna().select(
            "is_random", F.explode(_encode_bigrams(F.col("token"))).alias("step")
        )
        counts = Counter(
            {
                (row.is_random, row.step): row["count"]
                for row in bigrams.groupBy(*bigrams).count().collect()
            }
        )

        def compute_log_probs(is_random: bool, first: int) -> list[float]:
            smoothed_counts = [
                counts[is_random, first * _CODES + second] + _SMOOTHING
                for second in range(_CODES)
            ]
            return [
                math.log2(count / sum(smoothed_counts)) for count in smoothed_counts
            ]

        log_prob_rows = (
            zip(compute_log_probs(True, c), compute_log_probs(False, c), strict=True)
            for c in range(_CODES)
        )
        return cls(
            tuple(
                round(random_logp - identifier_logp, 3)
                for row in log_prob_rows
                for random_logp, identifier_logp in row
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in bits, of ``token`` being a random string rather than an identifier."""
        log_ratios = array_literal(self.log_ratios, "double")
        return F.aggregate(
            _encode_bigrams(token),
            F.lit(0.0),
            lambda acc, bigram: acc + log_ratios[bigram],
        )


def generate_labelled_samples(
    docs: DataFrame, max_phrases: int = MAX_PHRASES
) -> DataFrame:
    """Generate synthetic training data from at most ``max_phrases`` phrases of an unlabelled corpus.

    Phrases are sampled by text hash and supplemented with phrases made of common programming words. Each phrase is
    formatted in common identifier styles for the negative samples, and its SHA-256 is encoded in common alphabets
    for the positive (random) samples.
    """
    text_hash = F.xxhash64("text")
    sampled_docs = docs.filter(
        F.pmod(text_hash, F.lit(max(docs.count(), 1))) < max_phrases
    )
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\p{L}\p{N}])[A-Za-z][a-z]{1,19}+(?![\p{L}\p{N}])"), 0
    )
    phrase = bind_once(
        words,
        lambda w: F.slice(
            w, F.pmod(F.hash("text"), F.greatest(F.size(w) - 3, F.lit(1))) + 1, 4
        ),
    )
    phrases = sampled_docs.select(
        F.lower(F.array_join(phrase, " ")).alias("phrase")
    ).distinct()
    phrases = (
        phrases.orderBy(F.xxhash64("phrase"))
        .limit(max_phrases)
        .filter(F.length("phrase") > 0)
    )

    code_words = [
        F.lit(_CODE_WORDS)[F.pmod(F.hash("id", F.lit(n)), F.lit(len(_CODE_WORDS)))]
        for n in range(4)
    ]
    code_phrases = docs.sparkSession.range(max_phrases // 5).select(
        F.concat_ws(" ", *code_words).alias("phrase")
    )
    labelled_samples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, generate_tokens in (
            (False, _generate_identifiers),
            (True, _generate_random_strings),
        )
        for token in generate_tokens(F.col("phrase"))
    ]
    return phrases.union(code_phrases).select(F.inline(F.array(*labelled_samples)))


def with_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    min_bits_per_character: float = MIN_BITS_PER_CHARACTER,
) -> DataFrame:
    """Add ``secret_spans``, sorted by start offset, and ``redacted_text``, with those spans replaced by placeholders.

    The span kinds are ``assign`` (a password, secret, token or key assigned a value of six or more characters),
    ``access`` (a cloud access key id), ``hex`` (24 or more hex digits) and ``random``. A ``random`` span is a token
    of at least 16 characters that contains a letter, meets both ``model`` score thresholds and is not contained in a
    span of another kind.

    A null or empty text has no spans and is unchanged. Each row is scanned independently and in full, without a
    shuffle, so null ids and duplicate rows need no special handling.
    """

    def looks_random(token: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_bits), min_bits_per_character * F.length(token)
        )
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= threshold
        )

    text = F.col("text")
    random_detector = RegexDetector(
        RANDOM_KIND,
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{MIN_TOKEN_LENGTH},}}+",
        looks_random,
    )
    pattern_spans = F.concat(*[detector.spans(text) for detector in SECRET_DETECTORS])
    spans = bind_once(
        pattern_spans,
        lambda matches: merge_spans_by_start(
            matches, drop_contained_spans(random_detector.spans(text), matches)
        ),
    )
    return docs.withColumn("secret_spans", spans).withColumn(
        "redacted_text", redact(text, F.col("secret_spans"))
    )


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer index, skipping bigrams outside the models' alphabet."""
    codes = F.transform(
        F.split(token, ""), lambda character: F.ascii(character) - _FIRST_CODE
    )

    def encode_bigram(first: Column, second: Column) -> Column:
        return F.when(
            first.between(0, _CODES - 1) & second.between(0, _CODES - 1),
            first * _CODES + second,
        )

    return bind_once(
        codes,
        lambda arr: F.array_compact(
            F.zip_with(arr, F.slice(arr, 2, F.size(arr)), encode_bigram)
        ),
    )


def _generate_identifiers(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    number = F.pmod(F.hash(phrase), F.lit(33))
    year = 1990 + F.pmod(F.hash(phrase), F.lit(41))
    return [
        join_words(phrase, ""),
        join_words(phrase, "_"),
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        join_words(F.concat_ws(" ", phrase, number), "-"),
        join_words(F.concat_ws(" ", year, phrase), "/"),
    ]


def _generate_random_strings(phrase: Column) -> list[Column]:
    def hex_digest(salt: int) -> Column:
        return F.sha2(F.concat_ws(" ", phrase, F.lit(salt)), 256)

    def base64_digest(salt: int) -> Column:
        return F.substring(F.base64(F.unhex(hex_digest(salt))), 1, 40)

    def base36_digest(salt: int) -> Column:
        return F.concat(
            *[
                F.right(
                    F.conv(F.substring(hex_digest(salt), start, 15), 16, 36), F.lit(10)
                )
                for start in (1, 16)
            ]
        )

    return [
        base64_digest(0),
        F.translate(base64_digest(1), "+/", "-_"),
        F.substring(hex_digest(2), 1, 32),
        base36_digest(3),
        F.lower(base36_digest(4)),
    ]
