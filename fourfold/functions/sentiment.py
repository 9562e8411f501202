"""Column expressions for lexicon sentiment of review texts.

A review's score is (positive tokens - negative tokens) / all tokens, where a
token matches a lexicon word only when it is exactly equal (accents matter,
repeats count each time). The label follows from fixed thresholds. Everything
is built-in expressions evaluated in the JVM, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fourfold.functions.tokenize import unicode_tokens

# Default Portuguese lexicon: positive words.
POSITIVE_WORDS = (
    "adorei", "amei", "bom", "excelente", "fantástico", "feliz", "incrível",
    "maravilhoso", "melhor", "ótimo", "perfeito", "qualidade", "recomendo",
    "satisfeito", "super", "top",
)
# Default Portuguese lexicon: negative words. The two-word entry
# "não recomendo" can never equal a single token, so it never matches.
NEGATIVE_WORDS = (
    "arrependido", "decepcionante", "defeito", "fraude", "horrível",
    "insatisfeito", "lixo", "não recomendo", "nunca", "odiei", "péssima",
    "péssimo", "pior", "problema", "ruim", "terrível",
)

# Labels and their thresholds: above POSITIVE_ABOVE is positive, below
# NEGATIVE_BELOW is negative, anything else (including exactly ±0.1) neutral.
POSITIVE_LABEL = "positivo"
NEGATIVE_LABEL = "negativo"
NEUTRAL_LABEL = "neutro"
POSITIVE_ABOVE = 0.1
NEGATIVE_BELOW = -0.1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_array(words) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def polarity_sum(tokens: Column | str, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> Column:
    """Number of positive tokens minus number of negative tokens."""
    pos = _lit_array(positive)
    neg = _lit_array(negative)
    return F.aggregate(
        _col(tokens),
        F.lit(0),
        lambda acc, w: acc
        + F.when(F.array_contains(pos, w), 1).otherwise(0)
        - F.when(F.array_contains(neg, w), 1).otherwise(0),
    )


def score(tokens: Column | str, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> Column:
    """Sentiment score of a token array; 0.0 when it has no tokens."""
    t = _col(tokens)
    ratio = F.try_divide(polarity_sum(t, positive, negative).cast("double"), F.size(t).cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def label(score_col: Column | str) -> Column:
    """Sentiment label of a score."""
    s = _col(score_col)
    return (
        F.when(s > POSITIVE_ABOVE, F.lit(POSITIVE_LABEL))
        .when(s < NEGATIVE_BELOW, F.lit(NEGATIVE_LABEL))
        .otherwise(F.lit(NEUTRAL_LABEL))
    )


_TOKEN_CHAR = r"[\p{L}\p{N}_]"


def _single_token_words(words) -> list[str]:
    # An entry with a space or any other non-token character can never equal
    # one token, so it can never match.
    return [w for w in words if w and all(ch.isalnum() or ch == "_" for ch in w)]


def exact_token_pattern(words) -> str:
    """A regex matching any of ``words`` as a whole token of lower-cased text.

    A token is a maximal run of Unicode letters, digits and ``_``, so a word
    equals a token exactly where it occurs with no such character on either
    side.
    """
    single = _single_token_words(words)
    if not single:
        return "(?!)"
    alternatives = "|".join(r"\Q" + w + r"\E" for w in single)
    return rf"(?<!{_TOKEN_CHAR})(?:{alternatives})(?!{_TOKEN_CHAR})"


def text_score(text: Column | str, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS,
               token_count: Column | None = None) -> Column:
    """Score of a raw text under the Unicode tokeniser, without a token array.

    Counts whole-token lexicon matches with two ``regexp_count`` passes over
    the lower-cased text; it equals ``score(unicode_tokens(text))``. When the
    token array is needed anyway, ``score`` on it is cheaper. ``token_count``
    may pass an already computed ``size(tokens)``.
    """
    low = F.lower(_col(text))
    n = token_count if token_count is not None else F.size(unicode_tokens(text))
    pos = F.regexp_count(low, F.lit(exact_token_pattern(positive)))
    neg = F.regexp_count(low, F.lit(exact_token_pattern(negative)))
    ratio = F.try_divide((pos - neg).cast("double"), n.cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def agreement(rating: Column | str, sentiment: Column | str) -> Column:
    """'match' when a rating of 4+ is positive or of 2- is negative.

    Everything else is 'mismatch', including rating 3 with a neutral label and
    a null rating.
    """
    r = _col(rating)
    s = _col(sentiment)
    hit = ((r >= 4) & (s == POSITIVE_LABEL)) | ((r <= 2) & (s == NEGATIVE_LABEL))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("match")).otherwise(F.lit("mismatch"))
