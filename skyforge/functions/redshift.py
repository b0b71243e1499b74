"""Redshift merge rules. A negative redshift means "none"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def best_available(new="zsp_dja_new", old="zsp_best_avail") -> Column:
    """The new measurement when there is one (even a negative one), else the original value."""
    return F.coalesce(_c(new), _c(old))


def filled_gap(new="zsp_dja_new", old="zsp_best_avail") -> Column:
    """A new valid redshift for a source that had none: new present AND old < 0 AND new > 0.
    Three-valued: a null original with a positive new value gives null."""
    return _c(new).isNotNull() & (_c(old) < 0) & (_c(new) > 0)
