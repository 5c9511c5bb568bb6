"""What late rows change: corrections that staging misses, and months restated after their close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import exact_sum, net_amount
from ridelake.functions.expressions import MICROS_PER_HOUR, coalesce_zero, month_start_utc
from ridelake.operators.staging import dedup_keep_first, typed_projection, valid_key_filter
from ridelake.plans import models as m
from ridelake.schemas import LOADED_AT, STAGE_SPECS

CLOSE_HOUR = 1


def _completed_fare(status: str, fare: str) -> Column:
    return F.when(F.col(status) == F.lit(m.COMPLETED), coalesce_zero(fare)).otherwise(F.lit(0)).cast("decimal(38,9)")


def trip_corrections_missed(trips_raw: DataFrame) -> DataFrame:
    """Trips whose last version differs in status or fare from the one that staging keeps."""
    newest = [F.col(c).desc_nulls_last() for c in ("updated_at", LOADED_AT, "status", "actual_fare")]
    last = dedup_keep_first(valid_key_filter(trips_raw, "trip_id"), "trip_id", newest).select(
        "trip_id", F.col("status").alias("latest_status"), F.col("actual_fare").cast("decimal(38,9)").alias("latest_fare"))
    both = m.stg_trips(trips_raw).select(
        "trip_id", "city_id", "requested_at", F.col("status").alias("staged_status"),
        F.col("actual_fare").alias("staged_fare")).join(last, "trip_id")
    changed = ~(F.col("staged_status").eqNullSafe(F.col("latest_status"))
                & F.col("staged_fare").eqNullSafe(F.col("latest_fare")))
    return both.where(changed).select(
        "trip_id", "city_id", "requested_at", "staged_status", "latest_status", "staged_fare", "latest_fare",
        net_amount(_completed_fare("latest_status", "latest_fare"), _completed_fare("staged_status", "staged_fare"))
        .alias("completed_fare_change"))


def _closed(month: str) -> Column:
    """When a month is closed: with the daily build on the first day of the next."""
    day = F.unix_date(F.add_months(month, 1)).cast("long")
    return F.timestamp_micros((day * 24 + CLOSE_HOUR) * F.lit(MICROS_PER_HOUR))


def _staged_at_close(rows: DataFrame, entity: str) -> DataFrame:
    """The staged version per key and ``month`` among the rows that had landed by the month's close."""
    spec = STAGE_SPECS[entity]
    typed = typed_projection(rows.where(F.col(LOADED_AT) < _closed("month")), [*spec.columns, ("month", "date")])
    return dedup_keep_first(typed, [spec.key, "month"], spec.tie_order)


def _at_close(trips_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """(city_id, month, net_revenue) of the completed trips that each month's close reported.

    Only a month in which some version of a trip was requested can report it, so
    a trip is staged again for that month alone, and a payment for the months of
    the trips that any of its versions names.
    """
    trips = valid_key_filter(trips_raw, "trip_id")
    months = (trips.where(F.col("requested_at").isNotNull())
              .select("trip_id", month_start_utc("requested_at").alias("month")).distinct())
    staged = _staged_at_close(trips.join(months, "trip_id"), "trips").where(
        (F.col("status") == F.lit(m.COMPLETED)) & (month_start_utc("requested_at") == F.col("month")))
    payments = valid_key_filter(payments_raw, "payment_id")
    named = payments.join(months, "trip_id").select("payment_id", "month").distinct()
    success = F.col("payment_status") == F.lit(m.SUCCESS)
    paid = (_staged_at_close(payments.join(named, "payment_id"), "payments").where(success)
            .groupBy("trip_id", "month").agg(exact_sum(net_amount("amount", "fee")).alias("net_revenue")))
    return staged.join(paid, ["trip_id", "month"], "left").select("city_id", "month", "net_revenue")


def revenue_restatement_month(trips_raw: DataFrame, payments_raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Each city's completed trips and revenue per month, as closed and as known now."""
    now = facts.where((F.col("status") == F.lit(m.COMPLETED)) & F.col("requested_at").isNotNull()).select(
        "city_id", month_start_utc("requested_at").alias("month"), "net_revenue", F.lit(True).alias("now"))
    both = now.unionByName(_at_close(trips_raw, payments_raw).withColumn("now", F.lit(False)))

    def revenue(of: Column) -> Column:
        return coalesce_zero(exact_sum(F.when(of, F.col("net_revenue")))).cast("decimal(38,9)")

    return both.groupBy("city_id", F.col("month").alias("month_start")).agg(
        F.count(F.when(~F.col("now"), 1)).alias("reported_trips"), F.count(F.when(F.col("now"), 1)).alias("latest_trips"),
        revenue(~F.col("now")).alias("reported_revenue"), revenue(F.col("now")).alias("latest_revenue")) \
        .withColumn("restatement", net_amount("latest_revenue", "reported_revenue"))


def changed_facts(trips_raw: DataFrame, payments_raw: DataFrame, stored: DataFrame, since) -> DataFrame:
    """Rows of the trip fact that rows landed from ``since`` on have added or changed.

    Only trips with such a row, or with a payment that has one, are built again,
    from all their rows. ``changed_columns`` names what differs from ``stored``.
    """
    new = F.col(LOADED_AT) >= F.lit(since)
    payments = payments_raw.where(F.col("trip_id").isNotNull())
    resent = payments_raw.where(new).select("payment_id").distinct()
    touched = (trips_raw.where(new).select("trip_id")
               .unionByName(payments.join(resent, "payment_id", "left_semi").select("trip_id")).distinct())
    named = payments.join(touched, "trip_id", "left_semi").select("payment_id").distinct()
    facts = m.facts_trips(m.int_trips_enriched(
        m.int_trips(m.stg_trips(trips_raw.join(touched, "trip_id", "left_semi"))),
        m.int_payments(m.stg_payments(payments_raw.join(named, "payment_id", "left_semi")))))
    values = sorted(set(m.FACT_COLUMNS) - {"trip_id"})
    old = stored.select(F.col("trip_id").alias("_trip"), *[F.col(c).alias(f"_{c}") for c in values])
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in values]))
    added = F.col("_trip").isNull()
    return (facts.join(old, F.col("trip_id") == F.col("_trip"), "left")
            .withColumn("changed_columns", F.when(added, F.array().cast("array<string>")).otherwise(differing))
            .where(added | (F.size("changed_columns") > 0))
            .select(F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change_type"),
                    "changed_columns", *m.FACT_COLUMNS))
