"""Personal-data detection over whole values, sensitivity classification,
masking by plan and redaction inside free text.

Detection scans every row (no sampling): all columns of a table are unpivoted
into (column, value) pairs and each pattern's matches are counted in one
aggregate per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.columns import hmac_sha256_hex
from paylake.functions.patterns import (
    CARD_IN_TEXT,
    EMAIL_IN_TEXT,
    PHONE_IN_TEXT,
    PII_CLASSES,
    PII_PATTERNS,
    TIERS,
)


def _whole(p: str) -> str:
    return f"^(?:{p})\\z"


def _guard(pii_type: str, v: Column) -> Column:
    """A cheap necessary condition of each pattern, so the regular expression
    runs only on values that could match it."""
    n = F.length(v)
    guards = {
        "pan_number": n == 10,
        "aadhaar_number": n.between(12, 14),
        "phone_number": n.between(10, 13),
        "email_address": v.contains("@"),
        "account_number": n.between(9, 18),
        "credit_card": n.between(16, 19),
        "full_name": v.contains(" "),
        "ip_address": n.between(7, 15) & v.contains("."),
    }
    return guards.get(pii_type, F.lit(True))


def pattern_rates(df: DataFrame, columns: Sequence[str] | None = None, patterns=PII_PATTERNS,
                  threshold: float = 0.2) -> DataFrame:
    """Per column, one pass: the match rate of every pattern over trimmed
    non-NULL values, and ``_first``, the order of the first pattern whose
    rate is above ``threshold`` (NULL when none is)."""
    cols = list(columns or df.columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").select("column_name", F.trim("value").alias("value"))
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("_values"),
        *[F.count_if(F.when(_guard(t, F.col("value")), F.col("value").rlike(_whole(p))).otherwise(F.lit(False)))
          .alias(f"_m{i}") for i, (t, p) in enumerate(patterns)])
    rate = F.array(*[F.struct(F.lit(i).alias("order"), F.lit(t).alias("pii_type"),
                              F.when(F.col("_values") > 0, F.col(f"_m{i}") / F.col("_values")).otherwise(0.0)
                              .alias("match_rate")) for i, (t, _) in enumerate(patterns)])
    first = F.try_element_at(F.filter(rate, lambda x: x["match_rate"] > threshold), F.lit(1))["order"]
    return agg.select("column_name", first.alias("_first"), F.inline(rate))


def detect_pii(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.2,
               high: float = 0.5) -> DataFrame:
    """Every (column, pattern) rate; the first pattern in order above
    ``threshold`` is the detected type (high confidence above ``high``)."""
    out = pattern_rates(df, columns, threshold=threshold)
    hit = F.coalesce(F.col("order") == F.col("_first"), F.lit(False))
    conf = F.when(hit, F.when(F.col("match_rate") > high, "high").otherwise("medium"))
    return out.select("column_name", "pii_type", "match_rate", hit.alias("detected"), conf.alias("confidence"))


def detected_columns(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.2) -> DataFrame:
    d = detect_pii(df, columns, threshold)
    return d.where("detected").select("column_name", "pii_type", "match_rate")


def _class_map(idx: int) -> Column:
    return F.create_map(*[x for t, v in PII_CLASSES.items() for x in (F.lit(t), F.lit(v[idx]))])


def classify_sensitivity(detected: DataFrame) -> DataFrame:
    """Category, tier and masking per detected column, and the dataset's
    highest tier (Public when nothing is detected)."""
    rank = F.create_map(*[x for i, t in enumerate(TIERS) for x in (F.lit(t), F.lit(i))])
    out = detected.select(
        "column_name", "pii_type",
        _class_map(0)[F.col("pii_type")].alias("category"),
        _class_map(1)[F.col("pii_type")].alias("tier"),
        _class_map(2)[F.col("pii_type")].alias("masking"),
    )
    from pyspark.sql import Window

    top = F.max(rank[F.col("tier")]).over(Window.partitionBy())
    tiers = F.array(*[F.lit(t) for t in TIERS])
    out = out.withColumn("dataset_tier", F.element_at(tiers, F.coalesce(top, F.lit(0)) + 1))
    return out.withColumn("load_restricted", F.col("dataset_tier") == "Restricted")


def pii_surface(tables: dict[str, DataFrame], threshold: float = 0.2) -> DataFrame:
    """Detected personal-data columns across tables, with tier and per-table totals."""
    parts = None
    for name, df in tables.items():
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not strings:
            continue
        d = detected_columns(df, strings, threshold).withColumn("table_name", F.lit(name))
        parts = d if parts is None else parts.unionByName(d)
    from pyspark.sql import Window

    out = parts.withColumn("tier", _class_map(1)[F.col("pii_type")])
    out = out.withColumn("table_pii_columns", F.count(F.lit(1)).over(Window.partitionBy("table_name")))
    return out.select("table_name", "column_name", "pii_type", "tier", "match_rate", "table_pii_columns")


def _token_chars(text: Column, h: Column) -> Column:
    """Shape-preserving token: letters become other letters, digits other digits
    and anything else '#' (a '#' becomes '*'), moved on by the keyed hash."""
    def one(i):
        ch = F.substring(text, i, 1)
        byte = F.conv(F.substring(h, F.pmod((i - 1) * 2, F.lit(64)) + 1, 2), 16, 10).cast("int")
        letter, digit = F.ascii(F.upper(ch)) - 65, F.ascii(ch) - 48
        return (F.when(ch.rlike("[A-Za-z]"), F.chr(F.lit(65) + F.pmod(letter + 1 + F.pmod(byte, F.lit(25)), F.lit(26))))
                .when(ch.rlike("[0-9]"), F.chr(F.lit(48) + F.pmod(digit + 1 + F.pmod(byte, F.lit(9)), F.lit(10))))
                .otherwise(F.when(ch == "#", F.lit("*")).otherwise(F.lit("#"))))
    idx = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    chars = F.transform(idx, one)
    return F.when(F.length(text) > 0, F.array_join(chars, ""))


def mask_customers(df: DataFrame, secret: str) -> DataFrame:
    """Masks customer personal data by plan; every output is one-way keyed."""
    def h(c: Column) -> Column:
        return hmac_sha256_hex(c, secret)

    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    phone = F.when(F.length(digits) >= 4, F.concat(F.lit("XXXXXX"), F.substring(digits, -4, 4)))
    e = F.trim("email")
    at = F.length(e) - F.locate("@", F.reverse(e)) + 1
    local, domain = F.substring(e, F.lit(1), at - 1), F.substring(e, at + 1, 1 << 30)
    email = F.when(e.contains("@"), F.concat(F.substring(h(local), 1, 16), F.lit("@"), domain)).otherwise(
        F.substring(h(e), 1, 16))
    pan = F.trim("pan_number")
    pseudo = F.concat(F.lit("CUST-"), F.substring(h(F.col("customer_id")), 1, 12))
    pseudo = F.when(F.col("customer_id").isNotNull(),
                    F.when(pseudo == F.col("full_name"), F.concat(pseudo, F.lit("*"))).otherwise(pseudo))
    return df.select(
        "customer_id",
        pseudo.alias("name_pseudonym"),
        email.alias("email_masked"),
        phone.alias("phone_masked"),
        _token_chars(pan, h(pan)).alias("pan_token"),
        h(F.trim("account_number")).alias("account_token"),
    )


def redact_text(df: DataFrame, column: str = "text", key: str = "doc_id") -> DataFrame:
    """Replaces e-mails, then card numbers, then phone numbers with tags,
    counting the replacements of each."""
    t0 = F.col(column)
    emails = F.regexp_count(t0, F.lit(EMAIL_IN_TEXT))
    t1 = F.regexp_replace(t0, EMAIL_IN_TEXT, "[EMAIL]")
    cards = F.regexp_count(t1, F.lit(CARD_IN_TEXT))
    t2 = F.regexp_replace(t1, CARD_IN_TEXT, "[CARD]")
    phones = F.regexp_count(t2, F.lit(PHONE_IN_TEXT))
    t3 = F.regexp_replace(t2, PHONE_IN_TEXT, "[PHONE]")
    return df.select(key, t3.alias("redacted_text"),
                     F.coalesce(emails, F.lit(0)).cast("int").alias("emails"),
                     F.coalesce(cards, F.lit(0)).cast("int").alias("cards"),
                     F.coalesce(phones, F.lit(0)).cast("int").alias("phones"))
