"""Distributed sky joins: pairs within a radius, nearest neighbour within a radius, and the
unbounded nearest neighbour, all as equi-joins on grid cells (no Cartesian or nested-loop join).

Positions become unit vectors (x, y, z), so RA wrap-around and the poles need no special case,
and the straight-line (chord) distance between unit vectors orders pairs exactly as the angle does.

* **Within a radius** (fixed-radius cell search): cubic cells of side ``2c``, where ``c`` is the
  chord of the radius. Each reference point lies in one cell; each probe, mostly the fewer, is replicated
  into the cells its +/-``c`` box touches (at most 8). An equi-join on the three cell indices then yields
  every pair closer than ``c`` exactly once.
* **Unbounded** (growing radii, then branch and bound over nested grids): each of ``SEARCH_RADII`` is searched for the probes that
  the one before left without enough reference points. Probes that are left after the last
  descend a hierarchy of cells that summarise the reference points by bounding
  box, the cap of the sky around it, and one member point. At each level the angle to the closest member point bounds the
  probe's nearest neighbour from above, and every cell that lies wholly beyond that bound is dropped. Surviving
  cells are equi-joined to their children, and at the finest level to the points themselves.
  The result is exact: the cell holding the true nearest point is never dropped. Bounds are angles, as straight-line
  distances hardly differ on the far side of the sky. The ``k`` nearest are found alike, with the angle within
  which so many points lie for certain as the bound.

``build_sky_index`` writes reference points once, for searches with any number of probe tables; their cells are written when first needed.

Separations are reported as great-circle angles in arcsec (Vincenty formula). Ties between
equidistant reference points go to the smallest reference key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyforge.functions.sky import angular_separation_arcsec, chord_for_arcsec, unit_vector, valid_position
from skyforge.session import materialize

SEPARATION = "separation_arcsec"

# Levels of the cell hierarchy for the unbounded search: 2**L cells per axis over [-1, 1].
# Three or four levels per step (a cell has at most 4096 children, a few hundred on the sphere);
# fewer, wider steps mean fewer stages. Level 17 cells are about 3 arcsec wide.
SEARCH_LEVELS = [4, 8, 11, 14, 17]
# Radii in arcsec of the searches before that. A probe only comes to a radius if few points lie within a quarter of it, so the pairs
# compared per probe don't grow with the crowding of a field.
SEARCH_RADII = [2.0, 8.0, 32.0, 128.0]
# Slack on pruning comparisons, in radians (about 2e-7 arcsec); keeps exact ties.
_EPS = 1e-12


def _prep(df: DataFrame, key: str, ra: str, dec: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(ra), F.col(dec))
    return df.select(
        F.col(key).alias(f"{prefix}k"), F.col(ra).alias(f"{prefix}ra"), F.col(dec).alias(f"{prefix}dec"),
        x.alias(f"{prefix}x"), y.alias(f"{prefix}y"), z.alias(f"{prefix}z"),
    )


def valid_reference_points(priors: DataFrame, key: str, ra: str, dec: str) -> DataFrame:
    """Reference points usable for matching: non-null key and a valid, non-null position."""
    return priors.filter(F.col(key).isNotNull() & valid_position(ra, dec))


def pairs_within_radius(probes: DataFrame, refs: DataFrame | SkyIndex, radius_arcsec: float,
                        probe_key: str = "objid", ref_key: str = "id_new",
                        probe_pos: tuple[str, str] = ("ra", "dec"),
                        ref_pos: tuple[str, str] = ("RA_parent", "DEC_parent")) -> DataFrame:
    """Every (probe, reference) pair closer than ``radius_arcsec``, exactly once.

    Returns ``probe_key``, ``ref_key`` and ``separation_arcsec``. Invalid positions on either
    side, and null reference keys, never pair.
    """
    if probe_key == ref_key:
        raise ValueError("probe and reference keys need different names")
    p = _prep(probes.filter(valid_position(*probe_pos)), probe_key, *probe_pos, "p_")
    r = refs.points if isinstance(refs, SkyIndex) else _prep(valid_reference_points(refs, ref_key, *ref_pos), ref_key, *ref_pos, "r_")
    return _pairs_prepared(p, r, radius_arcsec).select(
        F.col("p_k").alias(probe_key), F.col("r_k").alias(ref_key), SEPARATION)


def _pairs_prepared(p: DataFrame, r: DataFrame, radius_arcsec: float, side_radii: float = 2.0) -> DataFrame:
    """Pairs closer than the radius, between prepared probes (p_*) and references (r_*).

    With cells of 2 radii a probe has 8 copies; with 4, 3.4 on average, but 2.25 times as many pairs are compared."""
    c = chord_for_arcsec(radius_arcsec) * (1.0 + 1e-6) + 1e-15
    side = side_radii * c
    r = r.withColumns({f"c{a}": F.floor(F.col(f"r_{a}") / side) for a in "xyz"}).select("r_k", "r_ra", "r_dec", "cx", "cy", "cz")
    for a in "xyz":
        v = F.col(f"p_{a}")
        p = p.withColumn(f"c{a}", F.explode(F.array_distinct(F.array(F.floor((v - c) / side), F.floor((v + c) / side)))))
    joined = p.select("p_k", "p_ra", "p_dec", "cx", "cy", "cz").join(r, ["cx", "cy", "cz"])
    sep = angular_separation_arcsec("p_ra", "p_dec", "r_ra", "r_dec")
    return joined.select("p_k", "r_k", sep.alias(SEPARATION)).filter(F.col(SEPARATION) < radius_arcsec)


def _nearest_of_pairs(pairs: DataFrame, probe_key: str, ref_key: str) -> DataFrame:
    """Per probe, the pair with the smallest separation, ties to the smallest reference key.
    ``min(struct)`` aggregates partially before the shuffle."""
    best = F.min(F.struct(F.col(SEPARATION).alias("s"), F.col(ref_key).alias("k"))).alias("b")
    return pairs.groupBy(probe_key).agg(best).select(
        probe_key, F.col("b.k").alias(ref_key), F.col("b.s").alias(SEPARATION))


def nearest_within_radius(probes: DataFrame, refs: DataFrame, radius_arcsec: float,
                          probe_key: str = "objid", ref_key: str = "id_new",
                          probe_pos: tuple[str, str] = ("ra", "dec"),
                          ref_pos: tuple[str, str] = ("RA_parent", "DEC_parent")) -> DataFrame:
    """Per probe with at least one reference point closer than the radius: the nearest one."""
    pairs = pairs_within_radius(probes, refs, radius_arcsec, probe_key, ref_key, probe_pos, ref_pos)
    return _nearest_of_pairs(pairs, probe_key, ref_key)


def _cell_index(v: Column, level: int) -> Column:
    n = 2 ** level
    return F.least(F.greatest(F.floor((v + 1.0) * (n / 2.0)), F.lit(0)), F.lit(n - 1)).cast("long")


def _cell_key(ix: Column, iy: Column, iz: Column, level: int) -> Column:
    n = 2 ** level
    return (ix * (n * n) + iy * n + iz).cast("long")


def _root_key(cell_index: Column) -> Column:
    """The key of the single root cell (always 0), computed from a column so that the first
    level stays a hash equi-join instead of being folded into a nested-loop join."""
    return F.shiftright(cell_index, 40).cast("long")


def _cell_summaries(refs: DataFrame, levels: list[int]) -> DataFrame:
    """Bounding box and one member point (the one nearest the cell centre, for a tight bound) of
    every occupied cell of every level, from one aggregation: each point is tagged with its cell
    at every level, then grouped by (level, cell)."""
    finest = levels[-1]
    ix, iy, iz = (_cell_index(F.col(f"r_{a}"), finest) for a in "xyz")
    tagged = refs.select(ix.alias("ix"), iy.alias("iy"), iz.alias("iz"), "r_x", "r_y", "r_z")
    per_level = []
    for i, level in enumerate(levels):
        shift = finest - level
        cx, cy, cz = (F.shiftright(F.col(c), shift) for c in ("ix", "iy", "iz"))
        if i == 0:
            parent = _root_key(F.col("ix"))
        else:
            up = level - levels[i - 1]
            parent = _cell_key(F.shiftright(cx, up), F.shiftright(cy, up), F.shiftright(cz, up), levels[i - 1])
        half = 1.0 / 2 ** level
        centre_d2 = None
        for c, a in ((cx, "x"), (cy, "y"), (cz, "z")):
            d = F.col(f"r_{a}") - ((c.cast("double") * 2.0 + 1.0) * half - 1.0)
            centre_d2 = d * d if centre_d2 is None else centre_d2 + d * d
        per_level.append(F.struct(F.lit(level).alias("level"), _cell_key(cx, cy, cz, level).alias("cell"),
                                  parent.alias("parent"), centre_d2.alias("d2")))
    exploded = tagged.select(F.explode(F.array(*per_level)).alias("t"), "r_x", "r_y", "r_z")
    return exploded.groupBy(F.col("t.level").alias("level"), F.col("t.cell").alias("cell"),
                            F.col("t.parent").alias("parent")).agg(
        F.min("r_x").alias("lox"), F.max("r_x").alias("hix"), F.min("r_y").alias("loy"),
        F.max("r_y").alias("hiy"), F.min("r_z").alias("loz"), F.max("r_z").alias("hiz"),
        F.min(F.struct(F.col("t.d2").alias("d2"), "r_x", "r_y", "r_z")).alias("rep"), F.count("*").alias("n"),
    )


def _angle(a: list[Column], b: list[Column]) -> Column:
    """Angle in radians between a unit vector and a vector of any length, accurate from tiny angles to opposite directions."""
    cross = [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return F.atan2(F.sqrt(sum(c * c for c in cross)), sum(x * y for x, y in zip(a, b)))


def _cell_bounds(k: int) -> tuple[Column, Column]:
    """Angles from a probe that no point of a cell is nearer than, and that some point (all, for ``k`` above 1) is within."""
    probe, low, high = ([F.col(f"{name}{a}") for a in "xyz"] for name in ("p_", "lo", "hi"))
    radius = F.sqrt(sum(((h - l) / 2) * ((h - l) / 2) for l, h in zip(low, high)))
    # A unit vector within ``radius`` of the box's centre is at most asin(radius) off the centre's direction.
    cap = F.when(radius < 1, F.asin(radius)).otherwise(math.pi)
    centre = _angle(probe, [(l + h) / 2 for l, h in zip(low, high)])
    gaps = [F.greatest(l - p, F.lit(0.0), p - h) for p, l, h in zip(probe, low, high)]
    straight = F.sqrt(sum(g * g for g in gaps))
    near = F.greatest(centre - cap, F.when(straight < 1, 2 * F.asin(straight / 2)).otherwise(0.0))  # straight lines tell more at short range
    return near, _angle(probe, [F.col("rep")[f"r_{a}"] for a in "xyz"]) if k == 1 else centre + cap


@dataclass
class SkyIndex:
    """Reference points and the summaries of their cells, as stored tables."""

    key: str
    points: DataFrame
    levels: list[int]

    @cached_property
    def cells(self) -> DataFrame:
        return materialize(_cell_summaries(self.points, self.levels), "sky_cells")[0]


def build_sky_index(refs: DataFrame, key: str = "id_new", pos: tuple[str, str] = ("RA_parent", "DEC_parent"), levels: list[int] | None = None) -> SkyIndex:
    """Write the valid reference points once; every search over them can then share the result."""
    points, _ = materialize(valid_reference_points(refs, key, *pos).select(key, *pos), "sky_refs")
    return SkyIndex(key, _prep(points, key, *pos, "r_"), levels or SEARCH_LEVELS)


def _compared_pairs(probes: DataFrame, index: SkyIndex, k: int = 1) -> DataFrame:
    """Pairs (p_k, r_k, separation) of prepared probes and reference points, the ``k`` nearest of each probe among them.

    Each round joins on the parent cell twice: first to find how near the best cells are, then to keep those within that bound. So the
    many cells met in a crowded field are dropped where they are met, and only the few that remain are shuffled. Adaptive execution
    picks the kind of join from the sizes it meets."""
    cols = ["p_k", "p_ra", "p_dec", "p_x", "p_y", "p_z"]
    cand = probes.select(*cols, _root_key(_cell_index(F.col("p_x"), index.levels[-1])).alias("cell"))
    w = Window.partitionBy("p_k")
    near, far = _cell_bounds(k)
    for level in index.levels:
        s = index.cells.filter(F.col("level") == level).drop("level").withColumnsRenamed({"cell": "child", "parent": "cell"})
        met = cand.join(s, "cell").select(*cols, "cell", far.alias("far"), "n")
        if k == 1:
            bounded = met.groupBy(*cols, "cell").agg(F.min("far").alias("far")).withColumn("bound", F.min("far").over(w))
        else:  # the best k cells of each parent are enough to count k points
            best = met.withColumn("place", F.row_number().over(Window.partitionBy("p_k", "cell").orderBy("far"))).filter(F.col("place") <= k)
            best = best.withColumn("within", F.sum("n").over(w.orderBy("far")))
            bound = F.coalesce(F.min(F.when(F.col("within") >= k, F.col("far"))).over(w), F.lit(math.inf))
            bounded = best.withColumn("bound", bound).filter(F.col("place") == 1)
        cand = bounded.select(*cols, "cell", "bound").join(s, "cell").filter(near <= F.col("bound") + _EPS).select(*cols, F.col("child").alias("cell"))
    finest = index.levels[-1]
    points = index.points.select(
        _cell_key(_cell_index(F.col("r_x"), finest), _cell_index(F.col("r_y"), finest),
                  _cell_index(F.col("r_z"), finest), finest).alias("cell"),
        "r_k", "r_ra", "r_dec",
    )
    return cand.join(points, "cell").select(
        F.col("p_k"), F.col("r_k"), angular_separation_arcsec("p_ra", "p_dec", "r_ra", "r_dec").alias(SEPARATION))


def _nearest_points(probes: DataFrame, index: SkyIndex, k: int) -> DataFrame:
    """(p_k, r_k, separation, candidate_rank) of the ``k`` nearest reference points of stored, prepared probes, ties by key."""
    own = Window.partitionBy("p_k")

    def ranked(pairs: DataFrame) -> DataFrame:
        rank = F.row_number().over(own.orderBy(SEPARATION, "r_k"))
        return pairs.withColumn("candidate_rank", rank).filter(F.col("candidate_rank") <= k)

    found, left = [], probes
    for radius in SEARCH_RADII:
        near = ranked(_pairs_prepared(left, index.points, radius, 4.0)).withColumn("n", F.count("*").over(own)).filter(F.col("n") == k).drop("n")
        near, _ = materialize(near, "sky_near")
        found.append(near)
        settled = near.filter(F.col("candidate_rank") == k).select(F.col("p_k").alias("m_k"))
        left, n_left = materialize(left.join(settled, F.col("p_k").eqNullSafe(F.col("m_k")), "left_anti"), "sky_left")
        if n_left == 0:
            break
    else:
        found.append(ranked(_compared_pairs(left, index, k)))
    return reduce(DataFrame.unionByName, found)


def nearest_sky_join(probes: DataFrame, refs: DataFrame | SkyIndex, probe_key: str = "objid", ref_key: str = "id_new",
                     probe_pos: tuple[str, str] = ("ra", "dec"),
                     ref_pos: tuple[str, str] = ("RA_parent", "DEC_parent")) -> DataFrame:
    """Every probe row with its nearest reference point's key and separation, however far away.

    ``probe_key`` must be unique among probes (one null key is allowed; joins are null-safe).
    A probe with an invalid position, or with no valid reference points at all, gets null key
    and null separation. Many probes may share a reference point.
    """
    index = refs if isinstance(refs, SkyIndex) else build_sky_index(refs, ref_key, ref_pos)
    # The probes are used several times below; writing them once to the checkpoint folder keeps
    # their upstream work from running again.
    probes, _ = materialize(probes, "sky_probes")
    p = _prep(probes.filter(valid_position(*probe_pos)), probe_key, *probe_pos, "p_")
    out = probes.join(_nearest_points(p, index, 1), F.col(probe_key).eqNullSafe(F.col("p_k")), "left")
    return out.select(*[F.col(f"`{c}`") for c in probes.columns], F.col("r_k").alias(index.key), F.col(SEPARATION))


def nearest_candidates(probes: DataFrame, refs: DataFrame | SkyIndex, k: int, probe_key: str = "objid", ref_key: str = "id_new",
                       probe_pos: tuple[str, str] = ("ra", "dec"), ref_pos: tuple[str, str] = ("RA_parent", "DEC_parent")) -> DataFrame:
    """The ``k`` nearest reference points of every probe however far, with ``candidate_rank`` from 1 (ties by key).

    Keys as in ``nearest_sky_join``. Probes without a valid position have no row; with fewer reference points, each has as many rows."""
    index = refs if isinstance(refs, SkyIndex) else build_sky_index(refs, ref_key, ref_pos)
    placed, _ = materialize(probes.filter(valid_position(*probe_pos)).select(probe_key, *probe_pos), "sky_probes")
    return _nearest_points(_prep(placed, probe_key, *probe_pos, "p_"), index, k).select(F.col("p_k").alias(probe_key), "candidate_rank", F.col("r_k").alias(index.key), SEPARATION)


def crossmatch(probes: DataFrame, refs: DataFrame | SkyIndex, tolerance_arcsec: float = 0.5, **kwargs) -> DataFrame:
    """``nearest_sky_join`` plus ``is_matched``: separation strictly below the tolerance, false when null."""
    nearest = nearest_sky_join(probes, refs, **kwargs)
    return nearest.withColumn("is_matched", F.coalesce(F.col(SEPARATION) < tolerance_arcsec, F.lit(False)))
