"""Observation quality rules as three-valued Boolean column expressions.

A rule never drops a row: it adds a verdict column, and a null operand gives a null verdict,
so an unknown stays visible instead of silently passing or failing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Rule:
    """A named verdict. ``gating`` rules make up the all-pass verdict; ``fail_name`` labels its failure count."""

    name: str
    expr: Column
    gating: bool
    fail_name: str


def valid_coords(ra="RA_peak_alma", dec="DEC_peak_alma") -> Column:
    """RA in [0, 360] and Dec in [-90, 90], ends included."""
    return _c(ra).between(0.0, 360.0) & _c(dec).between(-90.0, 90.0)


def positive_noise(noise="noise") -> Column:
    return _c(noise) > 0


def sn_consistent(flux="flux_peak", noise="noise", sn="sn", tol: float = 0.5) -> Column:
    """For a detection (flux > 0) the quoted S/N must agree with flux/noise within ``tol``;
    otherwise (null flux included) the noise must be positive. A zero noise gives null."""
    ratio = F.try_divide(_c(flux), _c(noise))
    return F.when(_c(flux) > 0, F.abs(ratio - _c(sn)) < tol).otherwise(_c(noise) > 0)


def separation_ok(sep="separation_prior", beam="beam_maj", pivot: float = 0.25, factor: float = 0.6,
                  fallback: float = 0.2) -> Column:
    """With a resolved beam (> ``pivot``) the peak must lie within ``factor`` beams of the prior;
    otherwise (null beam included) within ``fallback`` arcsec."""
    return F.when(_c(beam) > pivot, _c(sep) < _c(beam) * factor).otherwise(_c(sep) < fallback)


def positive(col) -> Column:
    return _c(col) > 0


def all_true(flags: list[Column]) -> Column:
    """Three-valued AND: false if any is false, else null if any is null, else true."""
    out = flags[0]
    for f in flags[1:]:
        out = out & f
    return out


def observation_rules(sn_tol: float = 0.5, pivot: float = 0.25, factor: float = 0.6,
                      fallback: float = 0.2) -> list[Rule]:
    """The observation rule set; the first four make up ``qc_all_pass``, the last two are informational."""
    return [
        Rule("qc_valid_coords", valid_coords(), True, "fail_coords"),
        Rule("qc_positive_noise", positive_noise(), True, "fail_noise"),
        Rule("qc_sn_consistent", sn_consistent(tol=sn_tol), True, "fail_sn_consistency"),
        Rule("qc_separation", separation_ok(pivot=pivot, factor=factor, fallback=fallback), True, "fail_separation"),
        Rule("qc_eazypy_pass", positive("z_phot_eazy"), False, "fail_eazypy"),
        Rule("qc_zspec", positive("zsp_best_avail"), False, "fail_zspec"),
    ]


ALL_PASS = "qc_all_pass"
