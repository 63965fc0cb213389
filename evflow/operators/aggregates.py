"""Aggregate expressions built from Spark's mergeable built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evflow.functions.time import floor_avg


def weighted_avg(value: Column, weight: Column) -> Column:
    """``floor(sum(value * weight) / sum(weight))`` as BIGINT.

    Products and sums are decimal(38, 0), so 64-bit overflow cannot occur;
    null when the weights total 0. Partial sums merge across tasks.
    """
    num = F.sum(value.cast("decimal(38,0)") * weight.cast("decimal(38,0)"))
    den = F.sum(F.when(value.isNotNull(), weight).cast("decimal(38,0)"))
    return F.when(den != 0, floor_avg(num, den))


def integer_mean(value: Column) -> Column:
    """``floor(avg(value))`` as BIGINT, exact for any row count."""
    return floor_avg(F.sum(value.cast("decimal(38,0)")), F.count(value))
