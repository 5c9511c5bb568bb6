"""Generic data-quality checks.

A check yields violations; an empty result passes. The suite evaluator turns
a list of declared checks into one small report DataFrame with one row per
check. Row-level checks (not-null, accepted values) of one table are fused
into a single aggregate, so each table is scanned once for all of them; the
key-uniqueness and relationship checks each need their own shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "status"]


# Single checks returning violating rows ------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values found on more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside the list (compared exactly), with their counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).count())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    parent_keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parent_keys.distinct(), column, "left_anti")


# Suite evaluation ------------------------------------------------------------

def _status(failures: F.Column) -> F.Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _report(table: str, check: str, column: str | None, failures: F.Column) -> list[F.Column]:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            failures.cast("long").alias("failures")]


def row_level_report(df: DataFrame, table: str, not_null: Sequence[str],
                     accepted: dict[str, Sequence]) -> DataFrame:
    """Not-null and accepted-value failure counts of one table from one aggregate."""
    aggs, labels = [], []
    for col in not_null:
        aggs.append(F.count(F.when(F.col(col).isNull(), F.lit(1))).alias(f"nn{len(aggs)}"))
        labels.append(("not_null", col))
    for col, values in accepted.items():
        outside = F.when(F.col(col).isNotNull() & ~F.col(col).isin(list(values)), F.col(col))
        aggs.append(F.count_distinct(outside).alias(f"av{len(aggs)}"))
        labels.append(("accepted_values", col))
    if not aggs:
        return None
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{check}', '{col}', {alias}"
                      for (check, col), alias in zip(labels, wide.columns))
    return wide.selectExpr(
        f"stack({len(labels)}, {stack}) as (check_name, column_name, failures)"
    ).select(F.lit(table).alias("table_name"), "check_name", "column_name",
             F.col("failures").cast("long").alias("failures"))


def unique_report(df: DataFrame, table: str, column: str) -> DataFrame:
    failures = check_unique(df, column).agg(F.count(F.lit(1)).alias("f"))
    return failures.select(*_report(table, "unique", column, F.col("f")))


def relationship_report(child: DataFrame, table: str, column: str,
                        parent: DataFrame, field: str) -> DataFrame:
    """Count of child rows whose key has no parent.

    The child is first reduced to (key, rows) with map-side aggregation, so
    the anti join shuffles distinct keys rather than every child row.
    """
    per_key = (child.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("_rows")))
    parent_keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = per_key.join(parent_keys, column, "left_anti")
    failures = missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("f"))
    return failures.select(*_report(table, "relationships", column, F.col("f")))


def count_report(violations: DataFrame, table: str, check: str, column: str | None = None) -> DataFrame:
    failures = violations.agg(F.count(F.lit(1)).alias("f"))
    return failures.select(*_report(table, check, column, F.col("f")))


def finish_report(parts: Sequence[DataFrame]) -> DataFrame:
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("status", _status(F.col("failures"))).select(*REPORT_COLUMNS)


def freshness(df: DataFrame, loaded_at: str, as_of, warn_after_seconds: int,
              error_after_seconds: int) -> DataFrame:
    """One row: newest load time, its age at ``as_of`` and pass / warn / error.

    Ages compare at microsecond precision; a table with no load time is an error.
    """
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    as_of_col = F.lit(as_of).cast("timestamp")
    age_micros = F.unix_micros(as_of_col) - F.unix_micros(F.col("max_loaded_at"))
    status = (F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
              .when(age_micros > F.lit(error_after_seconds * 1_000_000), F.lit("error"))
              .when(age_micros > F.lit(warn_after_seconds * 1_000_000), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return newest.select(
        "max_loaded_at", as_of_col.alias("as_of"),
        F.call_function("div", age_micros, F.lit(1_000_000)).alias("age_seconds"),
        status.alias("status"))
