"""Quality flags, their summaries, and the gate that stops a job on bad data.

Every summary is a single aggregation (partial aggregates merged once), so flag counts never
re-read the data per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge.functions.quality import ALL_PASS, Rule, all_true


class QualityGateError(ValueError):
    """Raised when the share of rows passing every gating rule is below the threshold. Carries the verdict."""

    def __init__(self, verdict: dict):
        self.verdict = verdict
        rate, threshold = verdict["pass_rate"], verdict["threshold"]
        super().__init__("quality gate failed: " + ("the table is empty" if rate is None else f"pass rate {rate:.4f} is below threshold {threshold:.2f}"))


def apply_rules(df: DataFrame, rules: list[Rule], all_pass: str = ALL_PASS) -> DataFrame:
    """Add one Boolean column per rule and the three-valued AND of the gating rules; drops no row.
    The all-pass column is placed after the gating rules."""
    cols: dict[str, Column] = {}
    gating = [r for r in rules if r.gating]
    for r in gating:
        cols[r.name] = r.expr
    out = df.withColumns(cols)
    out = out.withColumn(all_pass, all_true([F.col(r.name) for r in gating]))
    rest = {r.name: r.expr for r in rules if not r.gating}
    return out.withColumns(rest) if rest else out


def _count_true(flag: Column) -> Column:
    return F.count_if(F.coalesce(flag, F.lit(False)))


def _count_false(flag: Column) -> Column:
    return F.count_if(F.coalesce(~flag, F.lit(False)))


def _pct(part: Column, total: Column) -> Column:
    return F.when(total > 0, F.lit(100.0) * part / total)


def qc_summary(df: DataFrame, all_pass: str = ALL_PASS) -> DataFrame:
    """Total, passed and failed rows with percentages; a null verdict counts as failed."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), _count_true(F.col(all_pass)).alias("passed"))
    return agg.select(
        "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
        _pct(F.col("passed"), F.col("total")).alias("pct_passed"),
        _pct(F.col("total") - F.col("passed"), F.col("total")).alias("pct_failed"),
    )


def failure_counts(rules: list[Rule]) -> list[Column]:
    """Per-rule count of rows where the verdict is false (null verdicts are not failures)."""
    return [_count_false(F.col(r.name)).alias(r.fail_name) for r in rules]


def qc_failure_breakdown(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return df.agg(*failure_counts(rules))


def qc_failures_by(df: DataFrame, key: str, rules: list[Rule], all_pass: str = ALL_PASS) -> DataFrame:
    """Rows, passes and per-rule failures per group (null key as one group); one partial-aggregated shuffle."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), _count_true(F.col(all_pass)).alias("n_passed"), *failure_counts(rules)
    )


def quality_verdict(df: DataFrame, threshold: float = 0.90, all_pass: str = ALL_PASS) -> DataFrame:
    """One row: total, pass rate (null on empty input), threshold, and whether the rate reaches it."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), _count_true(F.col(all_pass)).alias("n_pass"))
    rate = F.when(F.col("total") > 0, F.col("n_pass") / F.col("total"))
    return agg.select(
        "total", rate.alias("pass_rate"), F.lit(float(threshold)).alias("threshold"),
        F.coalesce(rate >= F.lit(float(threshold)), F.lit(False)).alias("passed"),
    )


def enforce_gate(verdict: dict) -> dict:
    """The verdict, as in ``quality_verdict``, if it is good; else the error that stops the job."""
    if not verdict["passed"]:
        raise QualityGateError(verdict)
    return verdict


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bronze and silver row counts side by side and whether they agree; never raises."""
    tagged = before.select(F.lit(0).alias("side")).unionByName(after.select(F.lit(1).alias("side")))
    counts = tagged.agg(F.count_if(F.col("side") == 0).alias("bronze_rows"),
                        F.count_if(F.col("side") == 1).alias("silver_rows"))
    return counts.withColumn("counts_match", F.col("bronze_rows") == F.col("silver_rows"))


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max per column, one row per column.
    All columns are profiled in one aggregation, then unpivoted."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))
