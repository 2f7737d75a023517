"""Text helpers built only from JVM-side Spark functions.

Captured command output and audit text keys are messy: mixed case, trailing
blanks, CRLF line ends.  These helpers keep the normalisation rules in one
place so every job compares and splits text the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when cleaning captured text.
WHITESPACE = " \t\n\r\x0b\x0c"


def norm_key(c: Column | str, case_sensitive: bool = False) -> Column:
    """Grouping key for audit text: trailing blanks removed, lower-cased.

    Leading blanks are kept on purpose (`' linux'` and `'linux'` differ),
    mirroring a case-insensitive database collation that pads on the right.
    """
    c = F.col(c) if isinstance(c, str) else c
    k = F.rtrim(c)
    return k if case_sensitive else F.lower(k)


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF, VT, FF)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def lines_of(c: Column | str) -> Column:
    """Split text into lines at LF, dropping a CR before each LF."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, r"\r?\n")


def blank_fields(line: Column, limit: int = -1) -> Column:
    """Fields of a line separated by runs of blanks, ends trimmed first."""
    return F.split(strip_ws(line), r"[ \t]+", limit)
