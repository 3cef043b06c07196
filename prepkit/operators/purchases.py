"""Purchase analytics: totals, frequent customers, ranking, validation and late data.

Purchases are keyed by ``purchase_id``; rows with equal ids are re-delivered copies.
Operators that say "each purchase once" drop copies with a shuffle on ``purchase_id``,
which is uniformly distributed, before grouping by customer. Grouping by customer always
aggregates partially first, so the shared account that makes a few percent of all
purchases is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.codes import normalise_user_id
from prepkit.functions.times import seconds_between
from prepkit.operators.accounts import current_active_flag, latest_user_status


def distinct_purchases(df: DataFrame, *columns: str, key: str = "purchase_id") -> DataFrame:
    """Each purchase once; with ``columns``, whole-row distinct over the key and those columns
    (copies are identical), which hash-aggregates only the needed columns."""
    if columns:
        return df.select(key, *[c for c in dict.fromkeys(columns) if c != key]).distinct()
    return df.dropDuplicates([key])


def customer_totals(df: DataFrame, user_col: str = "user_id", amount_col: str = "purchase_amount") -> DataFrame:
    """``txn_count`` (all rows, NULL amounts too) and ``total_purchase`` (non-NULL sum) per id."""
    return df.groupBy(user_col).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(amount_col).alias("total_purchase")
    )


def frequent_customer_totals(
    df: DataFrame, user_col: str = "user_id", amount_col: str = "purchase_amount",
    min_count: int = 3, min_total: float = 1000,
) -> DataFrame:
    """Totals of the ids with more than ``min_count`` rows and more than ``min_total`` spent."""
    totals = customer_totals(df, user_col, amount_col)
    return totals.where((F.col("txn_count") > min_count) & (F.col("total_purchase") > min_total))


def frequent_customers(
    df: DataFrame, user_col: str = "user_id", amount_col: str = "purchase_amount",
    min_count: int = 3, min_total: float = 1000,
) -> DataFrame:
    """Ids with more than ``min_count`` purchases totalling more than ``min_total``,
    ascending with NULL first."""
    kept = frequent_customer_totals(df, user_col, amount_col, min_count, min_total)
    return kept.select(user_col).orderBy(F.col(user_col).asc_nulls_first())


def customer_spend_rank(df: DataFrame, top: int = 100) -> DataFrame:
    """Customers whose competition rank by total spend is at most ``top``.

    The rank cut-off is found with a distributed top-k. The ranking window then runs over the
    different totals above it, ``top`` at most, so customers with equal totals stay spread.
    """
    spent = (
        distinct_purchases(df, "user_id", "purchase_amount")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("purchase_amount").alias("total"))
        .where(F.col("total").isNotNull())
    )
    cutoff = spent.orderBy(F.col("total").desc()).limit(top).select(F.min("total")).scalar()
    leaders = spent.where(F.col("total") >= cutoff)
    above = Window.orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = leaders.groupBy("total").agg(F.count(F.lit(1)).alias("n")).select(
        "total", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("spend_rank")
    )
    return leaders.join(ranks, "total").select("user_id", "total", F.col("spend_rank").cast("int"))


def user_first_purchase(df: DataFrame) -> DataFrame:
    """Per id: the earliest purchase (ties by smaller id), its amount, and the purchase count."""
    first = F.min(F.struct("purchased_at", "purchase_id", "purchase_amount")).alias("f")
    agg = (
        distinct_purchases(df, "user_id", "purchased_at", "purchase_amount")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(first, F.count(F.lit(1)).alias("purchases"))
    )
    return agg.select(
        "user_id",
        F.col("f.purchase_id").alias("first_purchase_id"),
        F.col("f.purchased_at").alias("first_purchased_at"),
        F.col("f.purchase_amount").alias("first_amount"),
        "purchases",
    )


def daily_channel_sales(df: DataFrame) -> DataFrame:
    """Per calendar day and channel: purchases, refunds (negative amounts) and net amount."""
    return (
        distinct_purchases(df, "purchased_at", "channel", "purchase_amount")
        .groupBy(F.to_date("purchased_at").alias("day"), "channel")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if(F.col("purchase_amount") < 0).alias("refunds"),
            F.coalesce(F.sum("purchase_amount"), F.lit(0)).cast("bigint").alias("amount_total"),
        )
    )


def late_arrivals(
    df: DataFrame, order_cols: list[str], event_col: str = "purchased_at",
    max_delay_seconds: float = 3600.0, chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Rows whose event time is more than ``max_delay_seconds`` behind the newest event time
    of all rows before them in arrival order.

    ``order_cols`` give the arrival order; the last one must be a row position within the
    first ones (for example file path and row index). The running maximum is computed as a
    distributed scan: rows are cut into chunks of ``chunk_rows`` positions, each chunk's
    maximum is found in parallel, an exclusive prefix maximum runs over the small chunk
    table, and each chunk finishes its own running maximum. No task ever holds more than
    one chunk.
    """
    *outer, pos = order_cols
    chunked = df.withColumn("_chunk", F.floor(F.col(pos) / chunk_rows))
    chunk_keys = [*outer, "_chunk"]
    chunk_max = chunked.groupBy(*chunk_keys).agg(F.max(event_col).alias("_chunk_max"))
    before = Window.orderBy(*chunk_keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*chunk_keys, F.max("_chunk_max").over(before).alias("_carry"))
    within = Window.partitionBy(*chunk_keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    high = F.greatest(F.max(event_col).over(within), F.col("_carry"))
    scanned = chunked.join(carried, chunk_keys, "left").withColumn("_high", high)
    lateness = seconds_between(F.col(event_col), F.col("_high"))
    return (
        scanned.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > max_delay_seconds)
        .drop("_chunk", "_carry", "_high")
    )


def purchase_sessions(df: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each customer: purchases that follow each other by less than ``gap``.

    Session windows run per customer and day, so the purchases of a busy account spread over its
    days. Visits that midnight cut in two are joined afterwards, from one row per visit; an account has
    no more visits than its time span has gaps.
    """
    uid = normalise_user_id("user_id").alias("user_id")
    rows = distinct_purchases(df, "user_id", "purchased_at", "purchase_amount").select(
        uid, "purchased_at", "purchase_amount"
    ).where(F.col("user_id").isNotNull())
    # A session window also takes in a row that stands exactly one gap after the last.
    window = F.session_window("purchased_at", F.lit(f"{gap} -1 microseconds"))
    parts = rows.groupBy("user_id", F.to_date("purchased_at").alias("day"), window).agg(
        F.min("purchased_at").alias("started_at"), F.max("purchased_at").alias("ended_at"),
        F.count(F.lit(1)).alias("purchases"), F.sum("purchase_amount").alias("amount_total"),
    )
    in_order = Window.partitionBy("user_id").orderBy("started_at")
    follows = F.col("started_at") < F.lag("ended_at").over(in_order) + F.expr(f"INTERVAL '{gap}'")
    numbered = parts.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("visit", F.sum("new").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("amount_total"), F.lit(0)).cast("bigint").alias("amount_total"),
    ).drop("visit")


def validate_purchases(df: DataFrame) -> DataFrame:
    """One row per purchase id with the normalised id and the first failing check."""
    uid = normalise_user_id("user_id")
    reason = (
        F.when(uid.isNull(), F.lit("missing_user"))
        .when(F.col("purchase_amount").isNull(), F.lit("missing_amount"))
    )
    return distinct_purchases(df).select(
        "purchase_id", uid.alias("user_id"), "purchase_amount", "purchased_at", "channel",
        reason.alias("reason"),
    )


def amount_quantiles(
    df: DataFrame, group_col: str = "channel", value_col: str = "purchase_amount",
    qs=(0.5, 0.95, 0.999), accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (rank error ~ n/accuracy)."""
    sketch = F.percentile_approx(value_col, list(qs), accuracy).alias("v")
    agg = df.where(F.col(value_col).isNotNull()).groupBy(group_col).agg(sketch)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("x"))
    return agg.select(group_col, F.inline(pairs)).withColumnRenamed("x", "amount")


def frequent_active_customers(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Frequent customers whose newest account version is active."""
    frequent = frequent_customer_totals(purchases.where(F.col("user_id").isNotNull()))
    active = current_active_flag(accounts).where("is_active").select("user_id")
    return frequent.join(active, "user_id", "left_semi")


def spend_by_account_status(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spend and buyers per current account status; unmatched purchases count as unknown.

    Purchases are reduced to one row per user before the join, so the join moves one row
    per customer and the skewed shared account costs nothing extra.
    """
    per_user = (
        distinct_purchases(purchases, "user_id", "purchase_amount")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("purchase_amount").alias("amt"))
    )
    status = latest_user_status(accounts).select("user_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    joined = per_user.join(status, "user_id", "left")
    group = (
        F.when(F.col("user_id").isNull() | F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("_status").isNull(), F.lit("none"))
        .otherwise(F.col("_status"))
    )
    return joined.groupBy(group.alias("status_group")).agg(
        F.count("user_id").alias("buyers"),
        F.sum("n").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("bigint").alias("amount_total"),
    )


def customer_channel_mix(df: DataFrame, channels=("web", "app", "store")) -> DataFrame:
    """Per normalised customer id: purchases, total spend and spend per sales channel.

    One aggregation computes every column (per-channel spend as conditional sums), so the
    purchases are grouped once. A NULL or unlisted channel is reported as ``other``.
    Purchases without a usable id are left out."""
    uid = normalise_user_id("user_id")
    rows = distinct_purchases(df, "user_id", "purchase_amount", "channel").select(
        uid.alias("user_id"),
        F.when(F.col("channel").isin(*channels), F.col("channel")).otherwise(F.lit("other")).alias("ch"),
        "purchase_amount",
    ).where(F.col("user_id").isNotNull())
    amount = F.col("purchase_amount")

    def spent(c: F.Column | None = None) -> F.Column:
        total = F.sum(amount if c is None else F.when(c, amount))
        return F.coalesce(total, F.lit(0)).cast("bigint")

    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        spent().alias("amount_total"),
        *[spent(F.col("ch") == name).alias(f"{name}_amount") for name in (*channels, "other")],
    )
