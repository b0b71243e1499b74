"""Text parsing helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a Boolean, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bool(text) -> Column:
    """true/t/yes/y/1 give true, false/f/no/n/0 give false (trimmed, any case); anything else null."""
    norm = F.lower(F.trim(_c(text).cast("string")))
    return F.when(norm.isin(TRUE_WORDS), F.lit(True)).when(norm.isin(FALSE_WORDS), F.lit(False))


def is_unreadable_bool(text) -> Column:
    """True for a present, non-blank text that ``parse_bool`` cannot read."""
    t = _c(text).cast("string")
    return t.isNotNull() & (F.trim(t) != "") & parse_bool(t).isNull()
