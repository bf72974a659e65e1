"""Fitting and scoring trend-and-seasonality forecasts for many series at once.

Model (per series): ``y/scale = Xβ + ε`` with the design terms of
:mod:`tarmac.functions.terms`, plus optional holiday indicators, conditional
seasonalities and standardised outside drivers. Coefficients get Gaussian
priors, so the fit is a series of ridge solves,
where rows far from the previous solve weigh less (Huber weights ``W``):

    (XᵀWX + σ²·diag(1/s²)) β = XᵀWy

An hourly series has 8,760 rows a year, however large the data: more data means
more series. So one task can hold a series, and Spark spreads the series:

1. one grouped aggregate gives each series' span, scale and median;
2. the rows (series, time, value) are shuffled once, by series, and get their
   design terms after it, in the JVM;
3. one Arrow step per series runs all solves.

The model table has one row per series; scoring is a join of the grid to the
model rows and a dot product in built-in array functions, so prediction never
leaves the JVM. Intervals are ``ŷ ± z·sqrt(σ² + 2·S·λ²·h³/3)`` (scaled
units), where ``S`` is the number of changepoints, ``λ`` their mean absolute
rate change and ``h`` the scaled time past the training span: the variance of
the future trend changes the paper simulates, in closed form.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.terms import (
    DAILY, KNOT_RANGE, N_KNOTS, WEEKLY, YEARLY, YEARLY_MIN_SPAN_DAYS,
    days_since_epoch, fourier_terms, hinge_terms,
)
from tarmac.operators.common import join_on_keys, key_list
from tarmac.session import work_dir

SIGMA2_FLOOR = 1e-10
#: Distance from the fit, in deviations, from which a row's weight falls.
HUBER = 1.345
#: Mean square of a normal value that is limited to ``HUBER``.
HUBER_VARIANCE = 1 - 2 * (HUBER * NormalDist().pdf(HUBER) + (1 - HUBER**2) * (1 - NormalDist().cdf(HUBER)))

# Functions of this module run in Python workers; shipping them by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Seasonality:
    """A Fourier seasonality; ``condition`` names a boolean column outside which it is zero."""

    name: str
    period_days: float
    order: int
    condition: str | None = None


@dataclass(frozen=True)
class ModelSpec:
    """What a model contains and how strongly each part is regularised.

    ``yearly='auto'`` turns yearly terms on only for series whose training
    span reaches ``yearly_min_span_days``; a series below it keeps the yearly
    columns at zero, so every model has one layout. ``phase_tz`` is the clock
    of the seasonal phase (UTC when None). ``holidays`` are the names or
    numbers that the frame lists in ``holiday_col`` on their dates.
    """

    daily: bool = True
    weekly: bool = True
    yearly: str | bool = "auto"
    extra: tuple[Seasonality, ...] = ()
    holidays: tuple[int | str, ...] = ()
    holiday_col: str = "holiday_names"
    regressors: tuple[str, ...] = ()
    n_knots: int = N_KNOTS
    knot_range: float = KNOT_RANGE
    trend_prior: float = 5.0
    knot_prior: float = 0.05 * math.sqrt(2.0)
    seasonality_prior: float = 10.0
    holiday_prior: float = 10.0
    regressor_prior: float = 10.0
    interval: float = 0.95
    yearly_min_span_days: float = YEARLY_MIN_SPAN_DAYS
    phase_tz: str | None = None
    step_seconds: float = 3600.0
    seasonalities: tuple[Seasonality, ...] = field(init=False)

    def __post_init__(self):
        base = []
        if self.daily:
            base.append(Seasonality(*DAILY))
        if self.weekly:
            base.append(Seasonality(*WEEKLY))
        if self.yearly:
            base.append(Seasonality(*YEARLY))
        object.__setattr__(self, "seasonalities", tuple(base) + tuple(self.extra))

    @property
    def n_terms(self) -> int:
        return 2 + self.n_knots + sum(2 * s.order for s in self.seasonalities) + len(self.holidays) + len(
            self.regressors
        )

    def prior_scales(self) -> np.ndarray:
        scales = [self.trend_prior, self.trend_prior] + [self.knot_prior] * self.n_knots
        for s in self.seasonalities:
            scales += [self.seasonality_prior] * (2 * s.order)
        scales += [self.holiday_prior] * len(self.holidays)
        scales += [self.regressor_prior] * len(self.regressors)
        return np.asarray(scales, dtype=float)

    @property
    def z(self) -> float:
        return NormalDist().inv_cdf(0.5 + self.interval / 2.0)


HOURLY = ModelSpec()
# Daily counts: no daily seasonality, one step per day.
DAILY_COUNTS = ModelSpec(daily=False, step_seconds=86_400.0)


# Columns of the model table beyond the series keys.
MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("first_ds", T.TimestampType()),
    T.StructField("last_ds", T.TimestampType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("sigma2_scaled", T.DoubleType()),
    T.StructField("knot_rate", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("yearly_on", T.BooleanType()),
    T.StructField("reg_mean", T.ArrayType(T.DoubleType())),
    T.StructField("reg_std", T.ArrayType(T.DoubleType())),
]


def model_table_schema(key_fields: list[T.StructField]) -> T.StructType:
    """Schema of a model table with the given series key fields."""
    return T.StructType(list(key_fields) + MODEL_FIELDS + [T.StructField("trained_at", T.TimestampType())])


def _instant(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return c.cast("timestamp")
    return c


def design_vector(spec: ModelSpec, ds: Column, first: Column, last: Column, yearly_on: Column,
                  reg_mean: Column | None = None, reg_std: Column | None = None) -> Column:
    """The model's design row as ``array<double>`` for an instant ``ds``.

    ``first`` and ``last`` are the series' training span; ``yearly_on`` zeroes
    the yearly block for short series.
    """
    span = F.unix_micros(last) - F.unix_micros(first)
    t = F.when(span > 0, (F.unix_micros(ds) - F.unix_micros(first)) / span.cast("double")).otherwise(F.lit(0.0))
    d = days_since_epoch(ds, spec.phase_tz)
    terms = [F.lit(1.0), t] + hinge_terms(t, spec.n_knots, spec.knot_range)
    for s in spec.seasonalities:
        fs = fourier_terms(d, s.period_days, s.order)
        active = None
        if s.name == "yearly" and spec.yearly == "auto":
            active = yearly_on
        if s.condition is not None:
            active = F.col(s.condition) if active is None else (active & F.col(s.condition))
        if active is not None:
            fs = [F.when(active, c).otherwise(F.lit(0.0)) for c in fs]
        terms += fs
    for name in spec.holidays:
        terms.append(F.when(F.array_contains(F.col(spec.holiday_col), F.lit(name)), F.lit(1.0)).otherwise(F.lit(0.0)))
    for i, name in enumerate(spec.regressors):
        value = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        terms.append((value - reg_mean[i]) / reg_std[i])
    return F.array(*[c.cast("double") for c in terms])


def series_spans(series: DataFrame, keys: Sequence[str], spec: ModelSpec, ds: str = "ds", y: str = "y") -> DataFrame:
    """Per series: training rows, span, scale and regressor moments (one aggregate)."""
    ds_i = _instant(F.col(ds), series.schema[ds].dataType)
    has_y = F.col(y).isNotNull() & ~F.isnan(F.col(y).cast("double"))
    aggs = [
        F.count_if(has_y).alias("n_rows"),
        F.min(F.when(has_y, ds_i)).alias("first_ds"),
        F.max(F.when(has_y, ds_i)).alias("last_ds"),
        F.median(F.when(has_y, F.col(y).cast("double"))).alias("_median"),
        F.median(F.when(has_y & (F.col(y) != 0), F.abs(F.col(y).cast("double")))).alias("_size"),
    ]
    for r in spec.regressors:
        v = F.when(has_y, F.coalesce(F.col(r).cast("double"), F.lit(0.0)))
        aggs += [F.avg(v).alias(f"_rm_{r}"), F.stddev_pop(v).alias(f"_rs_{r}")]
    spans = series.groupBy(*keys).agg(*aggs)
    span_days = (F.unix_micros("last_ds") - F.unix_micros("first_ds")) / F.lit(86_400e6)
    if spec.yearly == "auto":
        yearly_on = F.coalesce(span_days >= F.lit(spec.yearly_min_span_days), F.lit(False))
    else:
        yearly_on = F.lit(bool(spec.yearly))
    reg_mean = F.array(*[F.coalesce(F.col(f"_rm_{r}"), F.lit(0.0)) for r in spec.regressors])
    reg_std = F.array(*[
        F.when(F.coalesce(F.col(f"_rs_{r}"), F.lit(0.0)) > 0, F.col(f"_rs_{r}")).otherwise(F.lit(1.0))
        for r in spec.regressors
    ])
    return spans.select(
        *keys, "n_rows", "first_ds", "last_ds",
        F.coalesce("_size", F.lit(1.0)).alias("y_scale"), "_median",
        yearly_on.alias("yearly_on"),
        reg_mean.cast("array<double>").alias("reg_mean"), reg_std.cast("array<double>").alias("reg_std"),
        (F.col("first_ds") < F.col("last_ds")).alias("_fit"),
    )


def with_spans(rows: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row beside its series' span.

    Hours compress so well that Spark may take millions of rows for a small table and send
    them through the driver. The hint keeps them on the executors.
    """
    return join_on_keys(rows, spans.hint("shuffle_hash"), keys)


def _solve_series(keys: list[str], spec: ModelSpec, passes: int):
    """A function from one series' rows to its coefficients and the variance that its interval needs."""
    prior_precision = np.diag(1.0 / spec.prior_scales() ** 2)

    def solve(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_ds", "ascending"), ("_ys", "ascending")]).combine_chunks()
        x = rows.column("_x").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        y = rows.column("_ys").to_numpy()
        beta, s2 = np.append(rows.column("_level")[0].as_py(), np.zeros(x.shape[1] - 1)), 1.0
        for _ in range(passes):
            r, limit = np.abs(y - x @ beta), HUBER * math.sqrt(s2)
            xw = x * np.where(r > limit, limit / np.maximum(r, limit), 1.0)[:, None]
            s2 = max(np.mean(np.minimum(r, limit) ** 2) / HUBER_VARIANCE, SIGMA2_FLOOR)
            lhs = xw.T @ x + s2 * prior_precision
            try:
                beta = np.linalg.solve(lhs, xw.T @ y)
            except np.linalg.LinAlgError:
                beta = np.linalg.lstsq(lhs, xw.T @ y, rcond=None)[0]
        widest = np.quantile(np.abs(y - x @ beta), spec.interval, method="inverted_cdf")
        solved = {"coefficients": pa.array([beta.tolist()]), "sigma2_scaled": pa.array([max((widest / spec.z) ** 2, SIGMA2_FLOOR)])}
        return pa.table({**{k: rows.column(k).slice(0, 1) for k in keys}, **solved})

    return solve


def _dot(x: Column, beta: Column) -> Column:
    return F.aggregate(F.zip_with(x, beta, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from the shared folder, so that its size is known and small tables are broadcast."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_models(series: DataFrame, keys: str | Sequence[str], spec: ModelSpec = HOURLY, ds: str = "ds",
               y: str = "y", trained_at: Column | None = None, passes: int = 6) -> DataFrame:
    """Fit one model per series; one model-table row per series key.

    ``status`` is ``'ok'`` for series with at least two distinct training
    times and ``'failed'`` otherwise (a row, not a job failure). Every row with
    a value counts, null ``y`` rows are ignored. Starting from the median, each of
    ``passes`` solves weighs rows by their distance from the previous fit (Huber
    weights), so isolated spikes (a counter glitch reporting 100,000 passengers)
    hardly bend the curve. Intervals hold the share ``spec.interval`` of all training
    rows. The coefficients are the same for the same input. The models are written to the
    shared folder, so that using them again reads neither the series nor fits them.
    """
    keys = key_list(keys)
    single = not keys
    if single:
        series = series.withColumn("_series", F.lit(0))
        keys = ["_series"]
    ds_type = series.schema[ds].dataType
    spans = series_spans(series, keys, spec, ds, y)
    fit_spans = spans.where("_fit").select(*keys, "first_ds", "last_ds", "y_scale", "_median", "yearly_on", "reg_mean", "reg_std")
    ds_i = _instant(F.col(ds), ds_type)
    cols = [*keys, ds_i.alias("_ds"), F.col(y).cast("double").alias("_y")]
    cols += [F.col(c) for c in {spec.holiday_col} if spec.holidays]
    cols += [F.col(s.condition) for s in spec.seasonalities if s.condition]
    cols += [F.col(r) for r in spec.regressors]
    train = series.select(*cols).where(F.col("_y").isNotNull() & ~F.isnan("_y"))
    # Shuffled before the design terms are added, which are sixty times as wide.
    train = with_spans(train, fit_spans, keys).repartition(*keys)
    x = design_vector(spec, F.col("_ds"), F.col("first_ds"), F.col("last_ds"), F.col("yearly_on"), F.col("reg_mean"), F.col("reg_std"))
    scaled = [(F.col(c) / F.col("y_scale")).alias(name) for c, name in (("_y", "_ys"), ("_median", "_level"))]
    schema = T.StructType([*(series.schema[k] for k in keys), T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("sigma2_scaled", T.DoubleType())])
    sigma = train.select(*keys, "_ds", x.alias("_x"), *scaled).groupBy(*keys).applyInArrow(_solve_series(keys, spec, passes), schema)
    knots = F.slice("coefficients", 3, spec.n_knots) if spec.n_knots else F.array(F.lit(0.0))
    rate = F.aggregate(knots, F.lit(0.0), lambda total, c: total + F.abs(c)) / F.lit(max(spec.n_knots, 1))
    solved = sigma.withColumn("knot_rate", rate)
    models = join_on_keys(spans, solved, keys, "left")
    clock = trained_at if trained_at is not None else F.current_timestamp()
    out = models.select(
        *keys,
        F.when(F.col("_fit"), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "first_ds", "last_ds",
        F.when(F.col("_fit"), F.col("coefficients")).alias("coefficients"),
        F.when(F.col("_fit"), F.sqrt("sigma2_scaled") * F.col("y_scale")).alias("sigma"),
        "sigma2_scaled", "knot_rate", "y_scale", "yearly_on", "reg_mean", "reg_std",
        clock.cast("timestamp").alias("trained_at"),
    )
    if single:
        out = out.drop("_series")
    return _written(out, "models")


def future_grid(series: DataFrame, keys: str | Sequence[str], periods: int, ds: str = "ds",
                step: str = "1 hour") -> DataFrame:
    """Every distinct ``ds`` of each series, plus ``periods`` steps after its last one.

    ``is_future`` marks the added rows; ``periods=0`` gives the history only.
    """
    keys = key_list(keys)
    history = series.select(*keys, ds).distinct().withColumn("is_future", F.lit(False))
    if periods <= 0:
        return history
    last = series.groupBy(*keys).agg(F.max(ds).alias("_last"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k"), "_last",
    ).select(*keys, (F.col("_last") + F.expr(f"INTERVAL {step}") * F.col("_k")).alias(ds),
             F.lit(True).alias("is_future"))
    return history.unionByName(future)


def predict(grid: DataFrame, models: DataFrame, keys: str | Sequence[str], spec: ModelSpec = HOURLY,
            ds: str = "ds", keep: Sequence[str] = ()) -> DataFrame:
    """Point forecast and interval for every grid row of a series with an ``'ok'`` model.

    Returns ``keys…, ds, yhat, yhat_lower, yhat_upper`` plus ``keep`` columns
    of the grid. Scoring the same models twice gives the same values.
    """
    keys = key_list(keys)
    single = not keys
    if single:
        grid = grid.withColumn("_series", F.lit(0))
        models = models.withColumn("_series", F.lit(0))
        keys = ["_series"]
    ok = models.where(F.col("status") == "ok").select(
        *keys, "first_ds", "last_ds", "coefficients", "sigma2_scaled", "knot_rate", "y_scale", "yearly_on",
        "reg_mean", "reg_std",
    )
    scored = join_on_keys(grid, ok, keys)
    ds_i = _instant(F.col(ds), grid.schema[ds].dataType)
    x = design_vector(spec, ds_i, F.col("first_ds"), F.col("last_ds"), F.col("yearly_on"),
                      F.col("reg_mean"), F.col("reg_std"))
    dot = _dot(x, F.col("coefficients"))
    span = (F.unix_micros("last_ds") - F.unix_micros("first_ds")).cast("double")
    t = F.when(span > 0, (F.unix_micros(ds_i) - F.unix_micros("first_ds")) / span).otherwise(F.lit(0.0))
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    var = F.col("sigma2_scaled") + F.lit(2.0 * spec.n_knots / 3.0) * F.col("knot_rate") ** 2 * h ** 3
    half = F.lit(spec.z) * F.sqrt(var)
    out = scored.select(
        *keys, ds, *keep,
        (dot * F.col("y_scale")).alias("yhat"),
        ((dot - half) * F.col("y_scale")).alias("yhat_lower"),
        ((dot + half) * F.col("y_scale")).alias("yhat_upper"),
    )
    if single:
        out = out.drop("_series")
    return out


def forecast_columns(pred: DataFrame, ds: str = "ds") -> DataFrame:
    """Rename forecaster output to the names the output checks and exports use."""
    return pred.withColumnsRenamed(
        {ds: "timestamp", "yhat": "forecast", "yhat_lower": "lower_bound", "yhat_upper": "upper_bound"}
    )


def forecast_tail(forecast: DataFrame, keys: str | Sequence[str], n: int = 5, ts: str = "timestamp") -> DataFrame:
    """The ``n`` latest rows of each series' forecast (a top-n per key)."""
    from pyspark.sql import Window

    keys = key_list(keys)
    if not keys:
        return forecast.orderBy(F.col(ts).desc()).limit(n)
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return forecast.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def forecast_horizons(pred_future: DataFrame, keys: Sequence[str], last: DataFrame,
                      horizons: Sequence[tuple[str, int]], ds: str = "ds") -> DataFrame:
    """Tag future forecast rows with every named horizon that contains them.

    ``pred_future`` holds one forecast for each future step up to the longest
    horizon; a row with step ``k`` belongs to each horizon of at least ``k``
    hours. The same hour therefore has the same values in every horizon.
    """
    keys = key_list(keys)
    joined = join_on_keys(pred_future, last, keys)
    step = ((F.unix_micros(_instant(F.col(ds), pred_future.schema[ds].dataType))
             - F.unix_micros(_instant(F.col("_last"), last.schema["_last"].dataType))) / F.lit(3_600e6)).cast("int")
    tags = F.array(*[F.struct(F.lit(name).alias("horizon"), F.lit(hours).alias("hours")) for name, hours in horizons])
    return joined.withColumn("step", step).select(
        *keys, F.explode(F.filter(tags, lambda h: F.col("step") <= h["hours"])).alias("_h"), "step", ds,
        "yhat", "yhat_lower", "yhat_upper",
    ).select(*keys, F.col("_h.horizon").alias("horizon"), "step", ds, "yhat", "yhat_lower", "yhat_upper")


def retrain_candidates(series: DataFrame, models: DataFrame, as_of: Column, keys: str | Sequence[str],
                       min_days: int = 30, max_age_hours: float = 6.0, ds: str = "ds", y: str = "y") -> DataFrame:
    """Series due for training: ``min_days`` UTC dates with data and no model, or one ``max_age_hours`` old.

    A model exactly ``max_age_hours`` old, or with no training time, is stale.
    Models of keys without series rows are ignored.
    """
    keys = key_list(keys)
    days = series.where(F.col(y).isNotNull()).groupBy(*keys).agg(F.count_distinct(F.to_date(ds)).alias("days"))
    known = models.select(*keys, "trained_at").withColumn("_has_model", F.lit(True))
    j = join_on_keys(days.where(F.col("days") >= min_days), known, keys, "left")
    stale = F.col("trained_at").isNull() | (
        F.col("trained_at") <= as_of - F.make_dt_interval(hours=F.lit(0), mins=F.lit(int(max_age_hours * 60)))
    )
    reason = F.when(F.col("_has_model").isNull(), F.lit("no_model")).when(stale, F.lit("stale"))
    return j.select(
        *keys, F.col("days").cast("bigint").alias("days"), F.col("trained_at").alias("last_trained"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
