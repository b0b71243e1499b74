"""Named jobs over the spectra editions: primary-spectrum selection, strict typing with a
quarantine, selection funnels, tie audits and edition-to-edition changes.
Each job takes (spark, folder of tables); ``*_SQL`` constants state results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.functions.text import is_unreadable_bool
from skyforge.operators.changes import diff_by_key, pair_changes
from skyforge.operators.groups import top_per_key
from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.session import new_work_root
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore

DEFAULT_EDITION = "v4.6"

# DuckDB statement of silver spectra for one edition (placeholder {edition}).
SILVER_SPECTRA_SQL_TEMPLATE = """
WITH typed AS (
  SELECT CASE WHEN CAST(objid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE objid END AS objid,
    CASE WHEN CAST(ra AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ra END AS ra, CASE WHEN CAST(dec AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE dec END AS dec,
    file, root,
    CASE WHEN lower(trim(valid)) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(valid)) IN ('false','f','no','n','0') THEN false END AS valid,
    CAST(trunc(CASE WHEN CAST(grade AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE grade END) AS INTEGER) AS grade,
    CASE WHEN CAST(zgrade AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE zgrade END AS zgrade,
    CASE WHEN CAST(effexptm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE effexptm END AS effexptm,
    grating, obs_time, release AS catalogue_version
  FROM spectra_releases WHERE release = '{edition}'
), secure AS (SELECT * FROM typed WHERE grade = 3), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY objid) AS n_rows_per_objid,
    row_number() OVER (PARTITION BY objid ORDER BY effexptm DESC NULLS LAST, file ASC) AS rn
  FROM secure)
SELECT objid, ra, dec, file, root, valid, grade, zgrade, effexptm, grating, obs_time, catalogue_version,
  n_rows_per_objid, n_rows_per_objid > 1 AS has_multiple_rows, CAST(rn AS INTEGER) AS row_rank_within_objid
FROM ranked WHERE rn = 1
"""
SILVER_SPECTRA_SQL = SILVER_SPECTRA_SQL_TEMPLATE.format(edition=DEFAULT_EDITION)


def silver_spectra_job(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Write silver spectra for one edition (one secure spectrum per object) and return the table."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "silver_spectra"))
    store.write(cat.stamped_edition(edition), P.BRONZE_SPECTRA)
    M.run_silver_spectra(store)
    return store.read(P.SILVER_SPECTRA)


QUARANTINE_BAD_SPECTRA_SQL = f"""
SELECT file, release, valid FROM spectra_releases
WHERE release = '{DEFAULT_EDITION}' AND valid IS NOT NULL AND trim(valid) <> ''
  AND lower(trim(valid)) NOT IN ('true','t','yes','y','1','false','f','no','n','0')
"""


def quarantine_bad_spectra(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Strict typing of an edition: rows whose validity text cannot be read go to a quarantine
    table with the raw value; only the good rows continue into silver spectra."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "quarantine"))
    raw = cat.stamped_edition(edition)
    bad = is_unreadable_bool(F.col("valid"))
    store.write(raw.filter(bad).select("file", F.col("catalogue_version").alias("release"), "valid"), P.QUARANTINE)
    store.write(raw.filter(~bad), P.BRONZE_SPECTRA)
    M.run_silver_spectra(store)
    return store.read(P.QUARANTINE)


def _funnel(stamped: DataFrame) -> DataFrame:
    """All, grade-3 and primary rows per edition, in one pass: primary rows are the distinct
    (edition, object) pairs among grade-3 rows, null object as one value."""
    typed = M.type_spectra(stamped)
    per_obj = typed.groupBy("catalogue_version", "objid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("grade") == P.SECURE_GRADE).alias("n3"))
    return per_obj.groupBy(F.col("catalogue_version").alias("release")).agg(
        F.sum("n").alias("all_rows"), F.sum("n3").alias("grade3_rows"),
        F.count_if(F.col("n3") > 0).alias("primary_rows"))


SPECTRA_FUNNEL_SQL = f"""
SELECT '{DEFAULT_EDITION}' AS release, count(*) AS all_rows,
  count(*) FILTER (WHERE grade = 3) AS grade3_rows,
  (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN CAST(objid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE objid END
     FROM spectra_releases WHERE release = '{DEFAULT_EDITION}' AND grade = 3)) AS primary_rows
FROM spectra_releases WHERE release = '{DEFAULT_EDITION}'
"""


def spectra_funnel(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Rows of one edition at each selection step: all, grade 3, and primary (one per object)."""
    f = _funnel(CatalogueFolder(spark, sf_dir).stamped_edition(edition))
    # A global aggregate: an edition without rows gets a row of zeros.
    return f.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("all_rows", "grade3_rows", "primary_rows")]).select(
        F.lit(edition).alias("release"), "all_rows", "grade3_rows", "primary_rows")


FUNNEL_BY_RELEASE_SQL = """
WITH t AS (SELECT release, CASE WHEN CAST(objid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE objid END AS objid, grade FROM spectra_releases)
SELECT release, count(*) AS all_rows, count(*) FILTER (WHERE grade = 3) AS grade3_rows,
  count(DISTINCT objid) FILTER (WHERE grade = 3)
    + CASE WHEN count(*) FILTER (WHERE grade = 3 AND objid IS NULL) > 0 THEN 1 ELSE 0 END AS primary_rows
FROM t GROUP BY release
"""


def funnel_by_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The selection funnel for every edition, from one aggregation over all editions."""
    return _funnel(CatalogueFolder(spark, sf_dir).all_editions_stamped()).select(
        "release", "all_rows", "grade3_rows", "primary_rows")


AMBIGUOUS_OBJECT_COUNT_SQL = f"""
WITH t AS (SELECT CASE WHEN CAST(objid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE objid END AS objid FROM spectra_releases
           WHERE release = '{DEFAULT_EDITION}' AND grade = 3),
g AS (SELECT objid, count(*) AS n FROM t GROUP BY objid)
SELECT '{DEFAULT_EDITION}' AS release, count(*) AS n_objects, count(*) FILTER (WHERE n > 1) AS n_ambiguous FROM g
"""


def ambiguous_object_count(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Objects with a grade-3 spectrum, and those with more than one (repeats count as rows)."""
    typed = M.type_spectra(CatalogueFolder(spark, sf_dir).stamped_edition(edition))
    per_obj = typed.filter(F.col("grade") == P.SECURE_GRADE).groupBy("objid").agg(F.count(F.lit(1)).alias("n"))
    return per_obj.agg(F.count(F.lit(1)).alias("n_objects"), F.count_if(F.col("n") > 1).alias("n_ambiguous")) \
        .select(F.lit(edition).alias("release"), "n_objects", "n_ambiguous")


PRIMARY_TIE_AUDIT_SQL = f"""
WITH t AS (
  SELECT DISTINCT CASE WHEN CAST(objid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE objid END AS objid, file,
    CASE WHEN CAST(effexptm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE effexptm END AS effexptm
  FROM spectra_releases WHERE release = '{DEFAULT_EDITION}' AND grade = 3),
m AS (SELECT objid, max(effexptm) AS mx FROM t GROUP BY objid)
SELECT t.objid, m.mx AS effexptm, count(DISTINCT t.file) AS n_tied, min(t.file) AS chosen_file
FROM t JOIN m ON t.objid IS NOT DISTINCT FROM m.objid AND t.effexptm = m.mx
GROUP BY t.objid, m.mx HAVING count(DISTINCT t.file) >= 2
"""


def primary_tie_audit(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Objects whose primary spectrum was decided by the file-name tie-break: the longest exposure
    is shared by two or more distinct files. One aggregation per object: (max exposure, files at
    it) is merged pairwise, so a hot object never has to be gathered in one task."""
    typed = M.type_spectra(CatalogueFolder(spark, sf_dir).stamped_edition(edition))
    secure = typed.filter((F.col("grade") == P.SECURE_GRADE) & F.col("effexptm").isNotNull())
    files = secure.select("objid", "effexptm", "file").distinct()
    top = files.groupBy(F.col("objid").alias("top_objid")).agg(F.max("effexptm").alias("mx"))
    at_top = files.join(top, F.col("objid").eqNullSafe(F.col("top_objid")) & (F.col("effexptm") == F.col("mx")))
    return at_top.groupBy("objid", "effexptm").agg(
        F.count(F.lit(1)).alias("n_tied"), F.min("file").alias("chosen_file")).filter(F.col("n_tied") >= 2)


_DIFF_COLUMNS = ["objid", "ra", "dec", "root", "valid", "grade", "zgrade", "effexptm", "grating", "obs_time"]

RELEASE_DIFF_SQL = """
WITH a AS (SELECT DISTINCT * EXCLUDE (release) FROM spectra_releases WHERE release = 'v4.4'),
b AS (SELECT DISTINCT * EXCLUDE (release) FROM spectra_releases WHERE release = 'v4.5')
SELECT coalesce(b.file, a.file) AS file,
  CASE WHEN b.file IS NULL THEN 'removed' WHEN a.file IS NULL THEN 'added' ELSE 'revised' END AS change,
  CASE WHEN b.file IS NOT NULL THEN b.objid ELSE a.objid END AS objid
FROM a FULL OUTER JOIN b ON a.file = b.file
WHERE a.file IS NULL OR b.file IS NULL
  OR a.objid IS DISTINCT FROM b.objid OR a.ra IS DISTINCT FROM b.ra OR a.dec IS DISTINCT FROM b.dec
  OR a.root IS DISTINCT FROM b.root OR a.valid IS DISTINCT FROM b.valid OR a.grade IS DISTINCT FROM b.grade
  OR a.zgrade IS DISTINCT FROM b.zgrade OR a.effexptm IS DISTINCT FROM b.effexptm
  OR a.grating IS DISTINCT FROM b.grating OR a.obs_time IS DISTINCT FROM b.obs_time
"""


def release_diff(spark: SparkSession, sf_dir: str, a: str = "v4.4", b: str = "v4.5") -> DataFrame:
    """Spectra added, withdrawn or revised between two editions, by file (repeats collapse)."""
    cat = CatalogueFolder(spark, sf_dir)
    ea = cat.edition(a).dropDuplicates(["file"])
    eb = cat.edition(b).dropDuplicates(["file"])
    return diff_by_key(ea, eb, "file", _DIFF_COLUMNS, carry="objid")


PRIMARY_SPECTRUM_CHANGES_SQL = (
    "WITH a AS (" + SILVER_SPECTRA_SQL_TEMPLATE.format(edition="v4.5") + "), b AS ("
    + SILVER_SPECTRA_SQL_TEMPLATE.format(edition="v4.6") + """)
SELECT CASE WHEN b.catalogue_version IS NOT NULL THEN b.objid ELSE a.objid END AS objid,
  a.file AS file_a, b.file AS file_b, a.zgrade AS zgrade_a, b.zgrade AS zgrade_b
FROM a FULL OUTER JOIN b ON a.objid IS NOT DISTINCT FROM b.objid
WHERE a.catalogue_version IS NULL OR b.catalogue_version IS NULL
  OR a.file IS DISTINCT FROM b.file OR a.zgrade IS DISTINCT FROM b.zgrade
""")


def primary_spectrum_changes(spark: SparkSession, sf_dir: str, a: str = "v4.5", b: str = "v4.6") -> DataFrame:
    """Objects whose primary spectrum, or its redshift, changed between two editions."""
    cat = CatalogueFolder(spark, sf_dir)
    sa = M.silver_spectra(cat.stamped_edition(a))
    sb = M.silver_spectra(cat.stamped_edition(b))
    return pair_changes(sa, sb, "objid", ["file", "zgrade"])


def silver_spectra_all_editions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver spectra of every edition at once, keyed by (edition, object)."""
    typed = M.type_spectra(CatalogueFolder(spark, sf_dir).all_editions_stamped())
    secure = typed.filter(F.col("grade") == P.SECURE_GRADE)
    best = top_per_key(secure, ["catalogue_version", "objid"], [("effexptm", "desc"), ("file", "asc")],
                       count_col="n_rows_per_objid")
    return best.withColumns({"has_multiple_rows": F.col("n_rows_per_objid") > 1,
                             "row_rank_within_objid": F.lit(1).cast("int")})
