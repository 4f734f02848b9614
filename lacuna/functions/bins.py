"""Histogram binning at round widths (1, 2 or 5 times a power of ten)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nice_width(raw: Column) -> Column:
    """The smallest 1, 2 or 5 times a power of ten that is at least ``raw`` (> 0)."""
    e = F.floor(F.log10(raw))

    def scaled(c: float) -> Column:
        return F.when(e >= 0, F.lit(c) * F.pow(F.lit(10.0), e)).otherwise(
            F.lit(c) / F.pow(F.lit(10.0), -e))

    return (F.when(scaled(1.0) >= raw, scaled(1.0))
            .when(scaled(2.0) >= raw, scaled(2.0))
            .when(scaled(5.0) >= raw, scaled(5.0))
            .otherwise(scaled(10.0)))


def bin_layout(lo: Column, hi: Column, n_bins_hint: Column) -> tuple[Column, Column, Column]:
    """(start, width, bin count) for values in [lo, hi] and a target bin count."""
    width = nice_width((hi - lo) / n_bins_hint)
    start = F.floor(lo / width) * width
    count = F.greatest(F.lit(1), F.ceil(hi / width) - F.floor(lo / width)).cast("int")
    return start, width, count


def edge(start: Column, width: Column, i: Column) -> Column:
    return start + i * width


def bin_of(x: Column, start: Column, width: Column, n_bins: Column) -> Column:
    """Right-closed bin number from 1; the first bin also holds its lower edge.

    The arithmetic guess is corrected against the edges as they are
    computed, so a value on an edge lands in the lower bin.
    """
    guess = F.ceil((x - start) / width)
    fixed = (F.when(x <= edge(start, width, guess - 1), guess - 1)
             .when(x > edge(start, width, guess), guess + 1)
             .otherwise(guess))
    return F.least(F.greatest(fixed, F.lit(1)), n_bins).cast("int")
