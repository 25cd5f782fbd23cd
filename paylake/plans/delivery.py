"""Food-delivery marts from landed records of users, outlets, orders and ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.columns import hmac_sha256_hex
from paylake.plans.defaults import AS_OF
from paylake.plans.privacy import DEMO_MASKING_SECRET
from paylake.sources.tables import read_table


def _current(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The last landed state of every record of a kind: a closed order replaces its open state."""
    rows = read_table(spark, root, "delivery_records").where(F.col("kind") == kind)
    order = [F.col("loaded_at").desc(), F.col("delivered_at").desc_nulls_last(), F.col("order_status").asc_nulls_last()]
    return rows.withColumn("_n", F.row_number().over(Window.partitionBy("record_id").orderBy(*order))).where("_n = 1").drop("_n")


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating an order: the mean of each mark given."""
    return _current(spark, root, "RATING").groupBy(F.col("order_id").alias("record_id")).agg(
        F.avg("food_rating").alias("food_rating"), F.avg("rider_rating").alias("rider_rating")
    )


def delivery_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its cuisine, the minutes from pick-up and from placement
    to delivery, and its ratings, 0 where not rated."""
    outlets = _current(spark, root, "OUTLET").select(F.col("record_id").alias("outlet_id"), F.initcap("cuisine_type").alias("cuisine_type"), "city")

    def minutes(since: str):
        return F.round(F.timestamp_diff("SECOND", F.col(since), F.col("delivered_at")) / 60, 2)

    orders = _current(spark, root, "ORDER").select(
        "record_id", "user_id", "outlet_id", "rider_id", "placed_at", "order_status", "payment_method", "item_total", "delivery_fee",
        "platform_discount", "final_amount_paid", minutes("picked_up_at").alias("pickup_to_delivery_min"), minutes("placed_at").alias("placed_to_delivery_min"),
    )
    marks = [F.coalesce(m, F.lit(0.0)).alias(m) for m in ("food_rating", "rider_rating")]
    joined = orders.join(outlets, "outlet_id", "left").join(_ratings(spark, root), "record_id", "left")
    return joined.select(F.col("record_id").alias("order_id"), *orders.columns[1:], "cuisine_type", "city", *marks)


def user_order_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """What each user orders: count, mean value, last order, outlets, usual
    payment, mean hour, cancellations, discounts and the food rating given."""
    orders = _current(spark, root, "ORDER").where("user_id is not null").drop("food_rating", "rider_rating").join(_ratings(spark, root), "record_id", "left")
    # Counting per payment method first keeps a very busy user out of one task.
    pays = orders.where("payment_method is not null").groupBy("user_id", "payment_method").agg(F.count(F.lit(1)).alias("n"))
    usual = pays.groupBy("user_id").agg(F.max_by("payment_method", F.struct("n", "payment_method")).alias("usual_payment"))
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.avg("final_amount_paid"), 2).alias("mean_value"),
        F.max("placed_at").alias("last_order_at"),
        F.count_distinct("outlet_id").alias("outlets"),
        F.round(F.avg(F.hour("placed_at")), 2).alias("mean_hour"),
        F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled"),
        F.coalesce(F.sum("platform_discount"), F.lit(0)).cast("decimal(18,2)").alias("discounts"),
        F.round(F.avg("food_rating"), 2).alias("mean_food_rating"),
    ).join(usual, "user_id", "left")


def user_dimension(spark: SparkSession, root: str, as_of: date = AS_OF, secret: str = DEMO_MASKING_SECRET) -> DataFrame:
    """Every user with account age, age and order behaviour; contact data only as keyed hashes."""
    phone = F.substring(F.regexp_replace("mobile_number", "[^0-9]", ""), -10, 10)
    users = _current(spark, root, "USER").select(
        F.col("record_id").alias("user_id"), "is_premium", "preferred_payment",
        F.date_diff(F.lit(as_of), "signup_date").alias("account_age_days"),
        F.floor(F.months_between(F.lit(as_of), "date_of_birth") / 12).alias("age"),
        hmac_sha256_hex(F.lower(F.trim("registered_email")), secret).alias("email_hash"),
        hmac_sha256_hex(phone, secret).alias("mobile_hash"),
    )
    behaviour = user_order_behaviour(spark, root)
    return users.join(behaviour, "user_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
