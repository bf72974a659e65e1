"""Trend and seasonality terms of the forecast model, as column expressions.

The model is the additive trend-plus-seasonality model of Taylor and Letham,
"Forecasting at Scale" (The American Statistician 72(1), 2018):

- trend: an intercept, the scaled time ``t`` in [0, 1] over the training span,
  and one hinge ``max(t - knot, 0)`` per changepoint, the knots spaced evenly
  over the first part of the span;
- seasonality: Fourier pairs ``sin(2πk·d/P), cos(2πk·d/P)`` for ``k = 1..K``,
  where ``d`` is fractional days since 1970-01-01 and ``P`` the period in days.

Every term is a built-in arithmetic expression, so design rows are computed
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400e6
SECONDS_PER_DAY = 86_400.0

# Standard seasonalities: (name, period in days, Fourier order).
DAILY = ("daily", 1.0, 4)
WEEKLY = ("weekly", 7.0, 3)
YEARLY = ("yearly", 365.25, 10)
# Yearly terms are used only on series spanning at least two years.
YEARLY_MIN_SPAN_DAYS = 730.0

N_KNOTS = 25
KNOT_RANGE = 0.8


def days_since_epoch(ts: Column, tz: str | None = None) -> Column:
    """Fractional days since 1970-01-01T00:00 on the UTC clock, or on ``tz``'s clock."""
    if tz is not None:
        ts = F.to_utc_timestamp(F.from_utc_timestamp(ts, tz), "UTC")
    return F.unix_micros(ts) / F.lit(MICROS_PER_DAY)


def fourier_terms(d: Column, period: float, order: int) -> list[Column]:
    """``sin(2πk·d/P)`` then ``cos(2πk·d/P)`` for ``k = 1..order``."""
    out = []
    for k in range(1, order + 1):
        angle = d * F.lit(2.0 * math.pi * k / period)
        out += [F.sin(angle), F.cos(angle)]
    return out


def knots(n_knots: int = N_KNOTS, knot_range: float = KNOT_RANGE) -> list[float]:
    """Changepoint positions ``knot_range·j/n_knots`` for ``j = 1..n_knots``."""
    return [knot_range * j / n_knots for j in range(1, n_knots + 1)]


def hinge_terms(t: Column, n_knots: int = N_KNOTS, knot_range: float = KNOT_RANGE) -> list[Column]:
    return [F.greatest(t - F.lit(k), F.lit(0.0)) for k in knots(n_knots, knot_range)]


def scaled_time(ts: Column, first: Column, last: Column) -> Column:
    """``(ts - first) / (last - first)`` on instants, 0 when the span is empty."""
    span = F.unix_micros(last) - F.unix_micros(first)
    return F.when(span > 0, (F.unix_micros(ts) - F.unix_micros(first)) / span.cast("double")).otherwise(F.lit(0.0))


def seasonal_array(d: Column, period: float, order: int, active: Column | None = None) -> Column:
    """The Fourier terms as one array, zeros where ``active`` is false."""
    terms = fourier_terms(d, period, order)
    if active is not None:
        terms = [F.when(active, c).otherwise(F.lit(0.0)) for c in terms]
    return F.array(*terms)
