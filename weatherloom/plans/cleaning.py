"""A warehouse refresh that dirty rows cannot block.

Staging and the marts are built one after the other, each from the cleaned
relations before it.  Rows that break a quality rule are set aside with the
rules they break; the others are published.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.quality import relationship_orphans, require_pass, run_checks
from weatherloom.plans import models
from weatherloom.plans.warehouse import MART_NAMES
from weatherloom.session import configure_session, scratch_path
from weatherloom.sources.published import publish_together

# Of rows that share a value that must be unique, the one with the smallest key stays.
KEYS = {
    "stg_weather": ["id"],
    "dim_cities": ["city_id"],
    "dim_time": ["timestamp"],
    "fact_weather": ["weather_id", "city_id"],
}
# The columns that name a row set aside.
NAMED_BY = {**KEYS, "dim_time": ["time_id"]}
ROW = "row_number"


def broken_rules(
    numbered: DataFrame, key: Sequence[str], rules: Sequence[Row], cleaned: Mapping[str, DataFrame]
) -> DataFrame | None:
    """``row_number, rule_id`` for every rule that a row breaks; None without rules.

    ``numbered`` has a unique ``row_number``, which also decides between rows
    with equal keys.  Rows that lack a value or a parent break those rules
    only; uniqueness is judged among the others.
    """

    def of_kind(kind: str) -> list[Row]:
        return [rule for rule in rules if rule["rule"] == kind]

    found = []
    if of_kind("not_null"):
        missing = [F.when(F.col(rule["column_name"]).isNull(), F.lit(rule["rule_id"])) for rule in of_kind("not_null")]
        found.append(numbered.select(ROW, F.explode(F.array_compact(F.array(*missing))).alias("rule_id")))
    for rule in of_kind("relationships"):
        if rule["ref_model"] not in cleaned:
            raise ValueError(f"rule {rule['rule_id']} refers to {rule['ref_model']}, which is built later")
        orphans = relationship_orphans(numbered, rule["column_name"], cleaned[rule["ref_model"]], rule["ref_column"])
        found.append(orphans.select(ROW, F.lit(rule["rule_id"]).alias("rule_id")))
    complete = numbered.join(reduce(DataFrame.union, found).select(ROW), ROW, "left_anti") if found else numbered
    for rule in of_kind("unique"):
        value = F.col(rule["column_name"]).alias("value")
        holders = complete.select(value, ROW, F.struct(*key, ROW).alias("place")).where("value IS NOT NULL")
        first = holders.groupBy("value").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
        repeated = holders.join(first, "value").where(F.col("place") != F.col("first"))
        found.append(repeated.select(ROW, F.lit(rule["rule_id"]).alias("rule_id")))
    return reduce(DataFrame.union, found) if found else None


def publish_clean_marts(
    spark: SparkSession,
    raw: DataFrame,
    seed: DataFrame,
    rules: DataFrame,
    warehouse_path: str,
    database: str = "analytics",
) -> DataFrame:
    """Build, clean, check and publish the marts; returns the rows set aside.

    One row per row set aside: ``model``, ``row_key`` and the ids of its
    ``broken_rules``.  The whole rows lie under ``_quarantine`` in the
    version's folder.  Disabled rules set nothing aside.
    """
    configure_session(spark)
    version_path = f"{warehouse_path}/marts/v-{uuid.uuid4().hex[:12]}"
    enabled = rules.where("enabled").collect()  # configuration of bounded size
    builders = {
        "stg_weather": lambda: models.stg_weather(raw),
        "dim_cities": lambda: models.dim_cities(seed, cleaned["stg_weather"]),
        "dim_time": lambda: models.dim_time(cleaned["stg_weather"]),
        "fact_weather": lambda: models.fact_weather(cleaned["stg_weather"], cleaned["dim_cities"]),
    }
    cleaned: dict[str, DataFrame] = {}
    set_aside = []
    for name, build in builders.items():
        # Row numbers are written with the rows, so that a lost task cannot change them.
        built = _written(build().withColumn(ROW, F.monotonically_increasing_id()), scratch_path(spark, f"built-{name}"))
        found = broken_rules(built, KEYS[name], [rule for rule in enabled if rule["model"] == name], cleaned)
        if found is None:
            cleaned[name] = _written(built.drop(ROW), f"{version_path}/{name}")
            continue
        broken = found.groupBy(ROW).agg(F.sort_array(F.collect_set("rule_id")).alias("broken_rules"))
        broken = _written(broken, scratch_path(spark, f"broken-{name}"))
        cleaned[name] = _written(built.join(broken, ROW, "left_anti").drop(ROW), f"{version_path}/{name}")
        aside = _written(built.join(broken, ROW).drop(ROW), f"{version_path}/_quarantine/{name}")
        row_key = F.concat_ws("/", *NAMED_BY[name]) if len(NAMED_BY[name]) > 1 else F.col(NAMED_BY[name][0]).cast("string")
        set_aside.append(aside.select(F.lit(name).alias("model"), row_key.alias("row_key"), "broken_rules"))
    require_pass(run_checks(cleaned, [rule.asDict() for rule in enabled]))
    publish_together(spark, database, version_path, {name: cleaned[name] for name in MART_NAMES}, f"{warehouse_path}/{database}.db")
    if not set_aside:
        return spark.createDataFrame([], "model STRING, row_key STRING, broken_rules ARRAY<BIGINT>")
    return reduce(DataFrame.union, set_aside)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
