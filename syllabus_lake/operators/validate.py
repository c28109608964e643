"""Row validation that splits a load into accepted rows and a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "_reason"


@dataclass
class Checked:
    """A validated load: ``good`` rows in the input's columns, ``quarantine`` with keys and reason."""

    good: DataFrame
    quarantine: DataFrame


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check in list order, NULL when all pass.

    A check whose condition evaluates to NULL counts as failing.
    """
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks], F.lit(None).cast("string"))


def tag(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """The input with a ``_reason`` column; one pass decides both outputs."""
    return df.withColumn(REASON, first_failure(checks))


def split(df: DataFrame, checks: list[tuple[str, Column]], keys: list[str]) -> Checked:
    tagged = tag(df, checks)
    good = tagged.where(F.col(REASON).isNull()).drop(REASON)
    bad = tagged.where(F.col(REASON).isNotNull()).select(*keys, F.col(REASON).alias("reason"))
    return Checked(good, bad)
