"""Column builders shared by every job.

All parsing of landed text goes through ``try_`` functions so that a bad value
becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# The only accepted date shape for landed text.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty and space-only text."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def trimmed_or_null(c: str | Column) -> Column:
    """Trimmed text, with empty results turned into NULL."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def is_plain_number(c: str | Column) -> Column:
    return F.coalesce(F.trim(col(c)).rlike(PLAIN_NUMBER), F.lit(False))


def plain_number(c: str | Column, dtype: str = MONEY) -> Column:
    """Trimmed text read as a number when it is a plain decimal, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(dtype))


def iso_date(c: str | Column) -> Column:
    """Date when the text is exactly ``yyyy-MM-dd`` and a real calendar day."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half up; NULL when the denominator is 0 or NULL."""
    num, den = col(num), col(den)
    ratio = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return F.round(ratio, scale)


def ratio_money(num: str | Column, den: str | Column) -> Column:
    """Money divided by a count, rounded half up to cents; NULL on a zero count."""
    num, den = col(num), col(den)
    q = F.when(den != 0, num.cast("decimal(20,2)") / den.cast("decimal(20,0)"))
    return F.round(q, 2).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum of money that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def sum_if(cond: Column, value: str | Column) -> Column:
    return money_sum(F.when(cond, col(value)))


def hex_sha256(c: str | Column) -> Column:
    return F.sha2(col(c).cast("string"), 256)


def hmac_sha256_hex(c: str | Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 text, keyed by ``secret``.

    Built from two SHA-256 passes (RFC 2104) so it stays inside the JVM.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    text = F.encode(col(c), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), text), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)
