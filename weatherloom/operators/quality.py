"""Declarative data-quality rules and freshness.

A rule is (model, column, kind[, ref_model, ref_column]).  Each kind yields
its violations as a DataFrame and a failure count:

* ``not_null``: rows whose column is NULL (failures are rows);
* ``unique``: non-NULL values held by more than one row (failures are values);
* ``relationships``: child rows whose non-NULL value has no parent (rows).

``run_checks`` evaluates a whole rule table.  All ``not_null`` rules of one
relation share a single aggregate pass; ``unique`` is a partial-then-final
hash aggregate, so a hot value is reduced before the shuffle; a relationship
is a left anti join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.timefmt import instant, seconds_between

REPORT_SCHEMA = "model STRING, column_name STRING, rule STRING, failures BIGINT, passed BOOLEAN"
FRESH_SECONDS = 7200


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Violating rows of a not-null rule."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """(column_name, null_rows, passed) for each column, in one pass over ``df``."""
    cols = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "null_rows")
    return long.select("column_name", F.col("null_rows").cast("long"), (F.col("null_rows") == 0).alias("passed"))


def unique_violations(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def _orphan_keys(child: DataFrame, column: str, parent: DataFrame, ref_column: str) -> DataFrame:
    """Non-NULL values of ``child.column`` that no parent row has, with their row count.

    Rows are counted per value before the join, so a value shared by very
    many rows reaches it as one row.
    """
    parents = parent.select(F.col(ref_column).alias(column)).where(F.col(column).isNotNull())
    keys = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return keys.join(parents, column, "left_anti")


def relationship_orphans(child: DataFrame, column: str, parent: DataFrame, ref_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent.ref_column``."""
    return child.join(_orphan_keys(child, column, parent, ref_column), column, "left_semi").select(*child.columns)


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, ref_column: str) -> DataFrame:
    """One row with the number of such child rows."""
    total = F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")
    return _orphan_keys(child, column, parent, ref_column).agg(total)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def run_checks(relations: Mapping[str, DataFrame], rules: DataFrame | Iterable[Mapping]) -> DataFrame:
    """Evaluate every enabled rule; one report row per rule.

    ``rules`` is a rule table (model, column_name, rule, ref_model, ref_column,
    enabled) or an iterable of such mappings.  The rule table is
    configuration of bounded size, so it is read to build the plan; the data
    itself stays distributed.
    """
    if isinstance(rules, DataFrame):
        rows = [r.asDict() for r in rules.where(F.col("enabled")).collect()]
    else:
        rows = [dict(r) for r in rules if r.get("enabled", True)]
    spark = next(iter(relations.values())).sparkSession
    parts: list[DataFrame] = []
    by_model: dict[str, list[str]] = {}
    for r in rows:
        if r["rule"] == "not_null":
            by_model.setdefault(r["model"], []).append(r["column_name"])
    for model, columns in by_model.items():
        distinct_cols = list(dict.fromkeys(columns))
        counts = null_counts(relations[model], distinct_cols)
        parts.append(
            counts.select(
                F.lit(model).alias("model"),
                "column_name",
                F.lit("not_null").alias("rule"),
                F.col("null_rows").alias("failures"),
            )
        )
    for r in rows:
        model, column, kind = r["model"], r["column_name"], r["rule"]
        if kind == "unique":
            failures = _count(unique_violations(relations[model], column))
        elif kind == "relationships":
            failures = relationship_failures(relations[model], column, relations[r["ref_model"]], r["ref_column"])
        elif kind == "not_null":
            continue
        else:
            raise ValueError(f"unknown rule kind: {kind}")
        parts.append(
            failures.select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(kind).alias("rule"), "failures"
            )
        )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(
        "model", "column_name", "rule", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed")
    )


def require_pass(report: DataFrame) -> None:
    """Raise when any rule of a report failed."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['rule']} ({r['failures']})" for r in failed)
        raise AssertionError(f"quality checks failed: {names}")


def freshness_status(age_seconds: Column, max_age_seconds: int = FRESH_SECONDS) -> Column:
    """'fresh' when strictly younger than the limit (future times included),
    'stale' otherwise, 'no data' without a last run."""
    return (
        F.when(age_seconds.isNull(), F.lit("no data"))
        .when(age_seconds < max_age_seconds, F.lit("fresh"))
        .otherwise(F.lit("stale"))
    )


def freshness(
    df: DataFrame, ts_col: str, as_of: str | datetime, max_age_seconds: int = FRESH_SECONDS
) -> DataFrame:
    """One row: newest non-NULL ``ts_col``, its age at ``as_of`` and a status."""
    last = df.agg(F.max(ts_col).alias("last_run"))
    age = seconds_between(F.col("last_run"), instant(as_of))
    return last.select(
        F.col("last_run").cast("timestamp_ntz").alias("last_run"),
        age.alias("age_seconds"),
        freshness_status(age, max_age_seconds).alias("status"),
    )


def freshness_by_key(
    keys: DataFrame,
    df: DataFrame,
    key_col: str,
    ts_col: str,
    as_of: str | datetime,
    max_age_seconds: int = FRESH_SECONDS,
) -> DataFrame:
    """Freshness per distinct key of ``keys`` (exact match), 'no data' when unseen.

    ``df`` is aggregated per key before the join, so only one row per key is
    shuffled into it.
    """
    wanted = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    latest = df.where(F.col(ts_col).isNotNull()).groupBy(key_col).agg(F.max(ts_col).alias("last_run"))
    joined = wanted.join(latest, key_col, "left")
    age = seconds_between(F.col("last_run"), instant(as_of))
    return joined.select(
        key_col,
        F.col("last_run").cast("timestamp_ntz").alias("last_run"),
        age.alias("age_seconds"),
        freshness_status(age, max_age_seconds).alias("status"),
    )


def stale_periods(
    keys: DataFrame,
    df: DataFrame,
    key_col: str,
    ts_col: str,
    as_of: str | datetime,
    max_age_seconds: int = FRESH_SECONDS,
) -> DataFrame:
    """Every period before ``as_of`` in which a key's newest time was ``max_age_seconds`` old or older.

    Times that share a slot of that length cannot be so far apart, so each key
    and slot is reduced to its first and last time (a partial aggregate) and
    only those neighbours are compared.  A key brings at most one row per slot
    to the comparison, however many rows it has.
    """
    until = instant(as_of)
    wanted = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    seen = df.select(key_col, F.col(ts_col).alias("at")).where(F.col("at") <= until)
    slot = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at")) / max_age_seconds)
    slots = seen.groupBy(key_col, slot.alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy(key_col).orderBy("slot"))
    gaps = slots.join(wanted, key_col, "left_semi").select(key_col, F.col("last").alias("last_run"), following.alias("next_run"))
    stale_from = F.col("last_run") + F.make_dt_interval(secs=F.lit(max_age_seconds))
    stale_until = F.coalesce(F.col("next_run"), until)
    return gaps.where(stale_until > stale_from).select(
        key_col,
        "last_run",
        stale_from.alias("stale_from"),
        stale_until.alias("stale_until"),
        (F.timestamp_diff("MICROSECOND", stale_from, stale_until) / 3.6e9).alias("stale_hours"),
        F.col("next_run").isNotNull().alias("ended"),
    )
