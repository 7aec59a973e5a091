"""Text cleaning shared by every cleaning job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" once surrounding white space is removed (case-sensitive).
NULL_TOKENS = ("", "nan", "NaN", "None", "null", "NULL")

# Unicode white space plus the ASCII separators 0x1C-0x1F, the characters
# Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Strip surrounding white space, then turn null tokens into null."""
    s = strip_unicode(c)
    return F.when(~s.isin(*NULL_TOKENS), s)
