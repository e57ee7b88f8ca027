"""Lyric text as Column expressions: previews, the tokeniser and content words.

All of it stays inside the JVM (built-in string and higher-order array
functions), so a corpus is tokenised once per row with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stop words that can remove a token. Punctuation is deleted before the
# test, so words with an apostrophe can never match, and tokens shorter than
# three characters are removed anyway; these are the remaining 101 words.
STOP_WORDS = """
about above after again against all and any are because been before being below between both but
can cannot could did does doing down during each few for from further had has have having her
here hers herself him himself his how into its itself more most myself nor not off once only
other ought our ours ourselves out over own same she should some such than that the their theirs
them themselves then there these they this those through too under until very was were what when
where which while who whom why with would you your yours yourself yourselves
""".split()

MIN_WORD_LENGTH = 3

# ASCII punctuation, the 32 characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~.
ASCII_PUNCTUATION = r"\p{Punct}"

# Every character Python's str.split() treats as whitespace: the Unicode
# White_Space property plus the four ASCII separators 0x1C-0x1F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

NO_LYRICS = "Not available"
NO_ENGLISH = "Not available in English"
PREVIEW_LENGTH = 300


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Newlines become spaces, the first ``length`` code points, then always ``...``.

    NULL text previews as ``...``.
    """
    flat = F.translate(F.coalesce(text, F.lit("")), "\n", " ")
    return F.concat(F.substring(flat, 1, length), F.lit("..."))


def tokens(text: Column) -> Column:
    """Lower-case, delete ASCII punctuation, split on Unicode whitespace.

    Empty strings from leading or trailing whitespace are kept here and removed
    by :func:`content_words` (they are shorter than three characters).
    """
    cleaned = F.regexp_replace(F.lower(text), ASCII_PUNCTUATION, "")
    return F.split(cleaned, WHITESPACE_RUN)


def is_content_word(word: Column, stop_words: list[str] | None = None,
                    min_length: int = MIN_WORD_LENGTH) -> Column:
    return (F.length(word) >= min_length) & ~word.isin(stop_words or STOP_WORDS)


def content_words(text: Column, stop_words: list[str] | None = None,
                  min_length: int = MIN_WORD_LENGTH) -> Column:
    """Tokens of at least ``min_length`` code points that are not stop words, in text order."""
    return F.filter(tokens(text), lambda w: is_content_word(w, stop_words, min_length))


def top_words(words: Column, k: int = 3, sep: str = ", ") -> Column:
    """The ``k`` most frequent words of an array, ties by first position, joined.

    Distinct words keep first-occurrence order; a word's count is the length
    lost by removing it. Pass a column reference rather than an expression so
    the array is computed once per row (``refrain.functions.lyrics.with_top_3_words``
    stages it that way).
    """
    scored = F.transform(
        F.array_distinct(words),
        lambda w, i: F.struct(
            (F.size(F.array_remove(words, w)) - F.size(words)).alias("neg_count"),
            i.alias("first_pos"),
            w.alias("word"),
        ),
    )
    best = F.slice(F.sort_array(scored), 1, k)
    return F.array_join(F.transform(best, lambda s: s["word"]), sep)


def split_list(text: Column, sep: str = ",") -> Column:
    """Split a delimited list, trim each item and drop empty items."""
    items = F.transform(F.split(text, sep), lambda s: F.trim(s))
    return F.filter(items, lambda s: s != "")


def count_occurrences(text: Column, phrase: str) -> Column:
    """Non-overlapping occurrences of ``phrase`` in ``text``, ignoring case.

    Scanning left to right for non-overlapping matches is what removing every
    match does, so the count is the length lost divided by the phrase length.
    """
    lowered = F.lower(text)
    needle = phrase.lower()
    removed = F.replace(lowered, F.lit(needle), F.lit(""))
    return ((F.length(lowered) - F.length(removed)) / F.lit(len(needle))).cast("int")
