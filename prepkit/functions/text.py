"""Tokenizer expressions.

Both tokenizers lowercase with Spark's ``lower``, which applies the full Unicode default
case mapping (a dotted capital I becomes two code points, a final sigma becomes the final
form) independently of the session locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return and the
# punctuation marks . , ; ! ? : " -  (a run of any of them is one separator).
WORD_SEPARATORS = '[ \\t\\n\\x0B\\f\\r.,;!?:"-]+'

# The four words dropped by the stopword-free counts.
DEFAULT_STOPWORDS = ("a", "an", "the", "in")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def punct_words(text: str | Column) -> Column:
    """Array of the non-empty lowercase words of ``text`` split on WORD_SEPARATORS."""
    return F.array_remove(F.split(F.lower(_col(text)), WORD_SEPARATORS, -1), "")


def space_tokens(text: str | Column) -> Column:
    """Array of lowercase tokens split at every single space; empty tokens are kept."""
    return F.split(F.lower(_col(text)), " ", -1)


def clean_stopwords(stopwords) -> list[str]:
    """Drop None entries: a NULL inside NOT IN would turn every comparison into NULL."""
    if not stopwords:
        return []
    return [w for w in stopwords if w is not None]
