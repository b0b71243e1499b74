"""Per-group helpers for the diameter of a small set of sky positions (run inside Spark tasks).

When all positions lie within a 45 degree cap, the farthest pair (in great-circle distance) lies
on their spherical convex hull: any two members are less than 90 degrees apart, so along a hull
edge the distance from a member is largest at an endpoint. A group can then be reduced to hull
vertices in independent shares (salted groups) and the shares' hulls merged. Positions are
projected gnomonically about their mean direction (great circles become straight lines, so
convexity is kept); a share that does not fit in the cap is kept whole. Final distances are exact
great-circle separations of the original positions.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

from skyforge.functions.sky import ARCSEC_PER_RADIAN

PARTIAL_SCHEMA = "id_new string, ra double, dec double, n long"
DIAMETER_SCHEMA = "id_new string, n_positions long, max_offset_arcsec double"

SALTS = 16


# Largest cap radius (degrees) about the mean direction for which hull pruning is exact.
CAP_DEGREES = 45.0


def _projection(ra: pd.Series, dec: pd.Series):
    """Gnomonic coordinates about the points' mean direction, and whether all points lie within
    ``CAP_DEGREES`` of it (only then may the hull prune points)."""
    import numpy as np

    a, d = np.radians(ra.to_numpy(float)), np.radians(dec.to_numpy(float))
    v = np.stack([np.cos(d) * np.cos(a), np.cos(d) * np.sin(a), np.sin(d)], axis=1)
    m = v.sum(axis=0)
    norm = float(np.linalg.norm(m))
    if norm == 0.0:
        return None, None, False
    m = m / norm
    cosc = v @ m
    if float(cosc.min()) < np.cos(np.radians(CAP_DEGREES)):
        return None, None, False
    east = np.cross([0.0, 0.0, 1.0], m)
    if np.linalg.norm(east) < 1e-12:
        east = np.array([0.0, 1.0, 0.0])
    east = east / np.linalg.norm(east)
    north = np.cross(m, east)
    return (v @ east) / cosc, (v @ north) / cosc, True


def _hull_indices(x, y) -> list[int]:
    """Indices of the convex hull vertices (monotone chain), keeping collinear boundary points."""
    import numpy as np

    order = np.lexsort((y, x))
    if len(order) <= 2:
        return list(order)

    def cross(o, a, b):
        return (x[a] - x[o]) * (y[b] - y[o]) - (y[a] - y[o]) * (x[b] - x[o])

    lower: list[int] = []
    for i in order:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], i) < 0:
            lower.pop()
        lower.append(i)
    upper: list[int] = []
    for i in order[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], i) < 0:
            upper.pop()
        upper.append(i)
    return sorted(set(lower) | set(upper))


def _candidates(pdf: pd.DataFrame) -> pd.DataFrame:
    """The positions that can belong to the farthest pair: the hull vertices when the positions
    fit in the cap, else all of them."""
    x, y, ok = _projection(pdf["ra"], pdf["dec"])
    return pdf.iloc[_hull_indices(x, y)] if ok else pdf


def partial_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    """Candidate positions of one (source, salt) share of distinct positions, plus the share's size."""
    pdf = pdf[["id_new", "ra", "dec"]]
    if pdf.empty:
        return pdf.assign(n=pd.Series(dtype="int64"))
    keep = _candidates(pdf).copy()
    keep["n"] = 0
    keep.iloc[0, keep.columns.get_loc("n")] = len(pdf)
    return keep


def diameter(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest great-circle distance between any two positions of a source."""
    import numpy as np

    n_positions = int(pdf["n"].sum())
    hull = _candidates(pdf.drop_duplicates(["ra", "dec"]))
    a, d = np.radians(hull["ra"].to_numpy(float)), np.radians(hull["dec"].to_numpy(float))
    best = 0.0
    for i in range(len(hull) - 1):
        dl = a[i + 1:] - a[i]
        n1 = np.cos(d[i + 1:]) * np.sin(dl)
        n2 = np.cos(d[i]) * np.sin(d[i + 1:]) - np.sin(d[i]) * np.cos(d[i + 1:]) * np.cos(dl)
        den = np.sin(d[i]) * np.sin(d[i + 1:]) + np.cos(d[i]) * np.cos(d[i + 1:]) * np.cos(dl)
        best = max(best, float(np.max(np.arctan2(np.hypot(n1, n2), den))))
    return pd.DataFrame({"id_new": [pdf["id_new"].iloc[0]], "n_positions": [n_positions],
                         "max_offset_arcsec": [best * ARCSEC_PER_RADIAN]})


# Ship these helpers with the task closures, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
