"""Account change log: current state per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = ("user_id", "name", "status", "email", "updated_at")


def version_order(prefix: str = "") -> F.Column:
    """Struct that orders account versions: updated_at, then status, name, email.

    Spark compares structs field by field with NULL lowest and strings in UTF-8 byte order,
    which is code point order.
    """
    return F.struct(
        F.col(f"{prefix}updated_at").alias("updated_at"),
        F.col(f"{prefix}status").alias("status"),
        F.col(f"{prefix}name").alias("name"),
        F.col(f"{prefix}email").alias("email"),
    )


def latest_user_status(accounts: DataFrame, key: str = "user_id") -> DataFrame:
    """The newest version of every user.

    A ``max`` over the ordering struct is an ordinary aggregate, so it combines partially on
    the map side; a user with very many versions never lands whole in one task.
    """
    newest = accounts.groupBy(key).agg(F.max(version_order()).alias("v"))
    return newest.select(key, "v.name", "v.status", "v.email", "v.updated_at")


def current_active_flag(accounts: DataFrame, key: str = "user_id", value: str = "active") -> DataFrame:
    """``(user_id, is_active)``: whether any row at the user's greatest updated_at has
    status exactly ``value``. The boolean rides as the second struct field, so the max
    picks TRUE among the newest rows whenever one of them is active."""
    flag = F.coalesce(F.col("status") == F.lit(value), F.lit(False))
    newest = accounts.groupBy(key).agg(F.max(F.struct("updated_at", flag.alias("a"))).alias("v"))
    return newest.select(key, F.col("v.a").alias("is_active"))


def account_history(accounts: DataFrame, key: str = "user_id") -> DataFrame:
    """Every account version with the time it was valid: from its ``updated_at`` to the user's next
    one (NULL for the newest). Of several versions at one moment the greatest counts."""
    versions = accounts.groupBy(key, "updated_at").agg(F.max(version_order()).alias("v"))
    later = F.lead("updated_at").over(Window.partitionBy(key).orderBy("updated_at"))
    return versions.select(
        key, "v.name", "v.status", "v.email", F.col("updated_at").alias("valid_from"), later.alias("valid_to")
    )
