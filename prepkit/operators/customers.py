"""Customers across sources: one summary row each, retention by signup month, rider churn.

Customer ids are compared without surrounding spaces and in lowercase. Every source is reduced
to partial sums or distinct (customer, month) pairs first, so a shared account with a large
part of all rows is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.codes import normalise_user_id
from prepkit.functions.times import parse_ride_time
from prepkit.operators.purchases import distinct_purchases
from prepkit.operators.rides import distinct_trips


def _month(day) -> F.Column:
    return F.trunc(F.to_date(day), "MM")


def _owned_rides(rides: DataFrame, ride_accounts: DataFrame) -> DataFrame:
    """``rides`` (one row per trip id) with the usable account behind each."""
    owner = ride_accounts.select("trip_id", normalise_user_id("user_id").alias("user_id"))
    return rides.join(owner.where("user_id is not null").distinct(), "trip_id")


def customer_table(
    accounts: DataFrame, purchases: DataFrame, baskets: DataFrame, trips: DataFrame, ride_accounts: DataFrame
) -> DataFrame:
    """Per customer: current status, purchases, amount spent, baskets and rides."""
    user = normalise_user_id("user_id").alias("user_id")
    bought = distinct_purchases(purchases, "user_id", "purchase_amount")
    parts = [
        accounts.groupBy(user).agg(F.max(F.struct("updated_at", "status")).alias("account")),
        bought.groupBy(user).agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchase_amount").alias("amount_total")),
        baskets.select("basket_id", user).distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("baskets")),
        _owned_rides(trips.select("trip_id").distinct(), ride_accounts).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("rides")
        ),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("purchases", "amount_total", "baskets", "rides")]
    table = rows.where("user_id is not null").groupBy("user_id").agg(F.max("account").alias("account"), *totals)
    return table.select("user_id", "account.status", "purchases", "amount_total", "baskets", "rides")


def cohort_retention(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per signup month and later month: customers who bought, as a share of all who signed up."""
    user = normalise_user_id("user_id").alias("user_id")
    signups = accounts.groupBy(user).agg(_month(F.min("updated_at")).alias("signup_month")).where("user_id is not null")
    active = purchases.select(user, _month("purchased_at").alias("purchase_month")).distinct()
    buyers = (
        active.join(signups, "user_id").where("purchase_month > signup_month")
        .groupBy("signup_month", "purchase_month").agg(F.count(F.lit(1)).alias("buyers"))
    )
    cohorts = signups.groupBy("signup_month").agg(F.count(F.lit(1)).alias("customers"))
    return buyers.join(cohorts, "signup_month").select(
        "signup_month", "purchase_month", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("share")
    )


def rider_monthly_churn(trips: DataFrame, ride_accounts: DataFrame) -> DataFrame:
    """Per rider type and month with rides: accounts that rode, that also rode in the month
    before, and that rode in the month before only.

    Each active month of an account also reports to the month after it, so both months meet in
    one aggregate instead of a self-join.
    """
    rides = distinct_trips(trips, "usertype", "starttime").select(
        "trip_id", "usertype", _month(parse_ride_time("starttime")).alias("month")
    ).where("month is not null")
    active = _owned_rides(rides, ride_accounts).select("usertype", "user_id", "month").distinct()
    marks = F.array(
        F.struct(F.col("month"), F.lit(True).alias("now"), F.lit(False).alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now"), F.lit(True).alias("before")),
    )
    months = active.select("usertype", "user_id", F.inline(marks)).groupBy("usertype", "user_id", "month").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    return months.groupBy("usertype", "month").agg(
        F.count_if("now").alias("riders"),
        F.count_if(F.col("now") & F.col("before")).alias("returning"),
        F.count_if(~F.col("now")).alias("lost"),
    ).where("riders > 0")
