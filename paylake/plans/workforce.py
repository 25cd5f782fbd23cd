"""Staff marts: headcount, employees and payroll, from landed staff records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.columns import hmac_sha256_hex
from paylake.plans.defaults import AS_OF
from paylake.plans.privacy import DEMO_MASKING_SECRET
from paylake.sources.tables import read_table


def _years(since: str, as_of: date):
    return F.round(F.months_between(F.lit(as_of), F.col(since)) / 12, 2)


def _latest(records: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last landed state of every key; equal copies collapse."""
    ordered = [F.col(c).desc_nulls_last() for c in order]
    ranked = records.withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy(*ordered)))
    return ranked.where("_n = 1").drop("_n")


def workforce_headcount(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Heads, active staff, mean tenure in years and contractors per department,
    location, employment type and grade. People still to be hired don't count."""
    staff = read_table(spark, root, "workforce").where(F.col("hire_date").isNull() | (F.col("hire_date") <= F.lit(as_of)))
    return staff.groupBy(F.initcap("department").alias("department"), "location", "employment_type", "grade_band").agg(
        F.count(F.lit(1)).alias("heads"),
        F.count_if("is_active").alias("active"),
        F.round(F.avg(_years("hire_date", as_of)), 2).alias("mean_tenure_years"),
        F.count_if(F.col("employment_type") == "CONTRACT").alias("contractors"),
    )


def people_dimension(spark: SparkSession, root: str, as_of: date = AS_OF, secret: str = DEMO_MASKING_SECRET) -> DataFrame:
    """Every employee with the latest review, age and tenure; contact data only as keyed hashes."""
    reviews = read_table(spark, root, "staff_records").where("kind = 'REVIEW' and review_cycle is not null")
    last = _latest(reviews, ["employee_id"], ["review_cycle", "loaded_at", "record_id"]).select(
        "employee_id", "review_cycle", "final_rating", "promotion_recommended"
    )
    people = read_table(spark, root, "workforce").select(
        "employee_id", F.initcap("department").alias("department"), "location", "employment_type", "grade_band", "is_active",
        F.when(F.col("birth_date") <= F.lit(as_of), F.floor(F.months_between(F.lit(as_of), "birth_date") / 12)).alias("age"),
        F.when(F.col("hire_date") <= F.lit(as_of), _years("hire_date", as_of)).alias("tenure_years"),
        hmac_sha256_hex(F.lower(F.trim("personal_email")), secret).alias("email_hash"),
        hmac_sha256_hex(F.upper(F.trim("tax_id")), secret).alias("tax_id_hash"),
    )
    return people.join(last, "employee_id", "left")


def payroll_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The last state of every payroll line of a known employee, with department
    and the grade in effect on the payment date (none before the first terms)."""
    records = read_table(spark, root, "staff_records")
    lines = _latest(records.where("kind = 'PAYROLL'"), ["record_id"], ["loaded_at", "payment_status", "net_pay"]).select(
        "record_id", "employee_id", "payroll_month", "gross_earnings", "tax_deducted", "fund_deducted",
        F.coalesce("performance_bonus", F.lit(0)).cast("decimal(18,2)").alias("performance_bonus"), "net_pay", "payment_status", "payment_date",
    )
    terms = records.where("kind = 'TERMS'").select(F.col("employee_id").alias("_employee"), "effective_from", "loaded_at", "grade_band")
    due = (F.col("employee_id") == F.col("_employee")) & (F.col("effective_from") <= F.col("payment_date"))
    grade = lines.join(terms, due).groupBy("record_id").agg(F.max_by("grade_band", F.struct("effective_from", "loaded_at", "grade_band")).alias("effective_grade"))
    people = read_table(spark, root, "workforce").select("employee_id", F.initcap("department").alias("department"))
    return lines.join(people, "employee_id").join(grade, "record_id", "left")
