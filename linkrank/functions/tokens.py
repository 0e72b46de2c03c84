"""Tokenisers for dump lines and text corpora."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.util import as_col

# ASCII white space as Java's \s sees it: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def whitespace_tokens(text) -> Column:
    """Non-empty tokens separated by ASCII white space, in order.

    Non-ASCII spaces are ordinary characters.  An empty or blank line gives
    an empty array.
    """
    return F.array_remove(F.split(as_col(text), WHITESPACE_CLASS + "+"), "")


def single_whitespace_split(text) -> Column:
    """Split on each single white-space character, keeping inner empty tokens.

    Trailing empty tokens are dropped, so positions match a classic
    ``String.split("\\s")``: ``"a  b"`` is ``[a, "", b]`` and ``"a b "`` is
    ``[a, b]``.
    """
    c = as_col(text)
    trimmed = F.regexp_replace(c, WHITESPACE_CLASS + "+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_CLASS))


def space_tokens(text) -> Column:
    """Word-count tokens: split on U+0020 only, trailing empty tokens dropped.

    ``"a  b"`` gives ``a, "", b``; ``" a"`` gives ``"", a``; ``"b  "`` gives
    ``b``; an empty line gives one ``""``; a line of spaces gives nothing.
    Tabs and carriage returns stay inside tokens.
    """
    c = as_col(text)
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))
