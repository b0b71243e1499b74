"""Release labels of the form ``v<major>.<minor>``, compared as integers (v4.10 is above v4.9)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed release label: "v", integer major, ".", integer minor, nothing else.
VERSION_PATTERN = r"^v(\d+)\.(\d+)$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(label) -> Column:
    return F.coalesce(_c(label).rlike(VERSION_PATTERN), F.lit(False))


def major(label) -> Column:
    """Integer major of a well-formed label, else null."""
    return F.when(is_well_formed(label), F.regexp_extract(_c(label), VERSION_PATTERN, 1).cast("long"))


def minor(label) -> Column:
    """Integer minor of a well-formed label, else null."""
    return F.when(is_well_formed(label), F.regexp_extract(_c(label), VERSION_PATTERN, 2).cast("long"))


def label(major_col, minor_col) -> Column:
    return F.concat(F.lit("v"), _c(major_col).cast("string"), F.lit("."), _c(minor_col).cast("string"))


def sort_key(label_col) -> Column:
    """A struct that orders well-formed labels by (major, minor) as integers."""
    return F.struct(major(label_col).alias("major"), minor(label_col).alias("minor"))


def parse_python(label_text: str) -> tuple[int, int] | None:
    """Driver-side parse of one label (for ordering a handful of editions)."""
    import re

    m = re.match(VERSION_PATTERN, label_text or "")
    return (int(m.group(1)), int(m.group(2))) if m else None
