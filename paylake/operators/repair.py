"""Column-level repairs shared by the upload, ledger and feed jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylake.functions.columns import MONEY, is_blank, iso_date, plain_number
from paylake.operators.quality import with_scalars
from paylake.operators.ranking import exact_median


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strips surrounding whitespace from string columns; NULL stays NULL."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(c), r"^\s+|\s+$", "") for c in cols})


def mark_invalid_dates(df: DataFrame, column: str, marker: str = "INVALID_DATE") -> DataFrame:
    """Non-NULL values that are not real ``yyyy-MM-dd`` dates become ``marker``."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isNotNull() & iso_date(c).isNull(), F.lit(marker)).otherwise(c))


def impute_median(df: DataFrame, column: str, by: Sequence[str] = (), tiebreak: Sequence[str] = ()) -> DataFrame:
    """Fills NULL or empty amounts with the exact median of all parseable
    values (per ``by`` group), negatives and outliers included; adds
    ``<column>_value`` as money."""
    vals = df.select(*by, *tiebreak, plain_number(column, "decimal(38,10)").alias("_v"))
    med = exact_median(vals, "_v", by, tiebreak).withColumnRenamed("median", "_median")
    out = df.join(med, list(by), "left") if by else with_scalars(df, med)
    value = F.when(is_blank(column), F.round("_median", 2)).otherwise(plain_number(column))
    return out.withColumn(f"{column}_value", value.cast(MONEY)).drop("_median")


def repair_fields(df: DataFrame, renames: dict[str, str], date_cols: Sequence[str]) -> DataFrame:
    """Restores a column from its alternative name when it is NULL and
    reorders day-first ``dd-MM-yyyy`` dates to ISO by shape; adds
    ``_renamed`` and ``_dates_fixed`` flags for counting the fixes."""
    shape = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"
    pairs = [(t, a) for t, a in renames.items() if a in df.columns]
    renamed = F.lit(False)
    for target, alt in pairs:
        missing = F.col(target).isNull() if target in df.columns else F.lit(True)
        renamed = renamed | (missing & F.col(alt).isNotNull())
    fixed = F.lit(False)
    for c in date_cols:
        fixed = fixed | F.coalesce(F.col(c).rlike(shape), F.lit(False))
    out = df.withColumns({"_renamed": renamed, "_dates_fixed": fixed})
    fixes = {t: (F.coalesce(F.col(t), F.col(a)) if t in df.columns else F.col(a)) for t, a in pairs}
    fixes.update({c: F.regexp_replace(F.col(c), shape, "$3-$2-$1") for c in date_cols})
    return out.withColumns(fixes)
