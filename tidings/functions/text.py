"""The index's text analyser and the extractive summary, as JVM-side column expressions.

The analyser mirrors a standard word tokeniser followed by lower-casing and English stop-word removal:
a token is a maximal run of letters, decimal digits, combining marks and ``_``; one of ``' ’ . :``
between two letters, or one of ``. , ; ' ’`` between two digits, keeps the two runs in one token.
The pattern uses possessive quantifiers so a 4,096-character token cannot overflow the regex stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 English stop words of the index analyser.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there these "
    "they this to was will with"
).split()

# Java regex for one analysed token (see the module docstring).
TOKEN_PATTERN = (
    r"[\p{L}\p{Nd}\p{M}_]++"
    r"(?:(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{Nd})[.,;'’](?=\p{Nd}))[\p{L}\p{Nd}\p{M}_]++)*+"
)

# The whitespace that separates words of the extractive summary: space, tab, line feed, carriage return,
# form feed and vertical tab. A word is a maximal run of any other characters.
SUMMARY_SPACE = r"[ \t\n\r\f\x0B]"
SUMMARY_WORD = r"[^ \t\n\r\f\x0B]"

# Summary stored for a message without text.
NO_TEXT = "No text"


def _stop_word_array() -> Column:
    return F.array(*[F.lit(w) for w in STOP_WORDS])


def word_tokens(text: Column) -> Column:
    """All tokens of ``text`` in order, lower-cased, stop words kept; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def content_tokens(tokens: Column) -> Column:
    """``tokens`` without stop words, keeping order and repeats."""
    stop = _stop_word_array()
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def analysed_terms(text: Column) -> Column:
    """The distinct analysed terms of ``text`` (stop words removed), in order of first occurrence."""
    return F.array_except(word_tokens(text), _stop_word_array())


def code_points(s: Column) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.length(s)


def extractive_summary(text: Column, n_words: int = 30) -> Column:
    """The first ``n_words`` whitespace-separated words of ``text``, joined by one space.

    This is the deterministic stand-in summariser; text of whitespace only gives ``''``. One possessive
    match takes the leading words with their separators, then separator runs become single spaces, so no
    array of every word in a long message is built.
    """
    head = F.regexp_extract(text, rf"^{SUMMARY_SPACE}*+((?:{SUMMARY_WORD}++{SUMMARY_SPACE}*+){{0,{n_words}}})", 1)
    return F.regexp_replace(F.regexp_replace(head, rf"{SUMMARY_SPACE}++$", ""), rf"{SUMMARY_SPACE}++", " ")


def has_text(text: Column) -> Column:
    """True when a message has text to summarise: neither null nor empty (whitespace counts as text)."""
    return text.isNotNull() & (text != F.lit(""))
