"""Cleaning a revision's out-link list.

Two rules exist.  The exact rule drops self-links and keeps the first
occurrence of each link.  The substring rule reproduces the original rank
job, which drops self-links and then any link that occurs *inside* the text
built so far: the decimal edit time and the links already kept.  Testing a
link against every earlier remaining link is equivalent to testing against
the kept ones, because whatever lies inside a dropped link also lies inside
the link that caused the drop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.util import as_col


def exact_links(links, title) -> Column:
    """Links without self-links, first occurrence of each kept, in order."""
    return F.array_distinct(F.array_remove(as_col(links), as_col(title)))


def substring_links(links, title, ts_ms) -> Column:
    """Links kept by the substring rule (byte-exact, case-sensitive).

    A link is dropped when it is contained in the decimal text of ``ts_ms``
    (when that is not NULL) or in any earlier link that is not a self-link.
    """
    rest = F.array_remove(as_col(links), as_col(title))
    ts_text = as_col(ts_ms).cast("string")
    return F.filter(
        rest,
        lambda w, i: ~F.exists(F.slice(rest, 1, i), lambda p: F.contains(p, w))
        & ~F.coalesce(F.contains(ts_text, w), F.lit(False)),
    )
