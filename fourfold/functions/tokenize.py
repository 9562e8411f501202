"""Column expressions that split text into word tokens.

Four tokenising rules are supported because the analyses built on them
disagree on purpose: a classic MapReduce word count keeps only ASCII letters
and digits, the "light" rule keeps punctuation and accents, the "alpha" rule
keeps only a-z, and the review scorer keeps every Unicode letter.

Every rule is a pair of built-in regular-expression calls, so tokenising runs
inside the JVM and inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it: tab, LF, VT, FF, CR, the
# information separators 0x1C-0x1F, NEL and every Unicode space separator
# (category Z). Java's \s only covers the ASCII ones.
WHITESPACE_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"

# Characters other than ASCII letters, ASCII digits and whitespace.
_NOT_ALNUM_OR_SPACE = rf"[^a-zA-Z0-9{WHITESPACE_CLASS}]"
# Characters other than a-z, space, CR and LF.
_NOT_ALPHA_OR_LINE = r"[^a-z \r\n]"

MODES = ("alnum", "light", "alpha", "unicode")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _find_all(text: Column, pattern: str) -> Column:
    # Group index 0 returns the whole match; unlike split() this never
    # produces empty tokens.
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def alnum_tokens(text: Column | str) -> Column:
    """Delete all but ASCII letters, digits and whitespace, lower-case, split.

    ``Don't re-use 2 cafés!`` gives ``dont reuse 2 cafs``.
    """
    cleaned = F.lower(F.regexp_replace(_col(text), _NOT_ALNUM_OR_SPACE, ""))
    return _find_all(cleaned, "[a-z0-9]+")


def light_tokens(text: Column | str) -> Column:
    """Lower-case, delete ``.`` and ``,``, split on whitespace.

    ``Don't re-use 2 cafés!`` gives ``don't re-use 2 cafés!``.
    """
    cleaned = F.translate(F.lower(_col(text)), ".,", "")
    return _find_all(cleaned, rf"[^{WHITESPACE_CLASS}]+")


def alpha_tokens(text: Column | str) -> Column:
    """Lower-case, delete all but a-z, space, CR and LF, split on runs of a-z.

    A tab or a no-break space is deleted, so it joins its neighbours.
    ``Don't re-use 2 cafés!`` gives ``dont reuse caf``.
    """
    cleaned = F.regexp_replace(F.lower(_col(text)), _NOT_ALPHA_OR_LINE, "")
    return _find_all(cleaned, "[a-z]+")


def unicode_tokens(text: Column | str) -> Column:
    """Lower-case, then maximal runs of Unicode letters, digits and ``_``.

    ``Don't re-use 2 cafés!`` gives ``don t re use 2 cafés``. Null text gives
    an empty array.
    """
    tokens = _find_all(F.lower(_col(text)), r"[\p{L}\p{N}_]+")
    return F.coalesce(tokens, F.array().cast("array<string>"))


_BY_MODE = {
    "alnum": alnum_tokens,
    "light": light_tokens,
    "alpha": alpha_tokens,
    "unicode": unicode_tokens,
}


def tokens(text: Column | str, mode: str = "alnum") -> Column:
    """Token array of ``text`` under the named rule (see ``MODES``)."""
    try:
        return _BY_MODE[mode](text)
    except KeyError:
        raise ValueError(f"unknown tokeniser mode {mode!r}; expected one of {MODES}") from None


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace in the Python sense."""
    return F.regexp_replace(
        _col(text), rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", ""
    )


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only whitespace."""
    return _col(text).rlike(rf"^[{WHITESPACE_CLASS}]*$")
