"""Forecast jobs: features, fitting, scoring, options, exports and comparisons.

The standard model is fitted per counter on the gap-free hourly series of the
warehouse history (see :mod:`tarmac.operators.forecast`). Jobs that reuse a
fitted model or a forecast several times cut the lineage with a reliable
``checkpoint()`` in the session's shared checkpoint folder, so a lost
executor never forces a refit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.terms import (
    DAILY, WEEKLY, YEARLY, YEARLY_MIN_SPAN_DAYS, days_since_epoch, hinge_terms, scaled_time, seasonal_array,
)
from tarmac.functions.times import instant_literal, local_date
from tarmac.operators import alerts as A
from tarmac.operators import forecast as FC
from tarmac.operators import movements as M
from tarmac.operators import quality as Q
from tarmac.operators import rollups as R
from tarmac.operators import series as S
from tarmac.operators.common import join_on_keys, key_list
from tarmac.plans import REFERENCE_CLOCK
from tarmac.plans.operations import traffic_series
from tarmac.session import checkpoint_dir, work_dir
from tarmac.sources import sinks
from tarmac.sources.tables import Tables

KEY = "counter_id"
PERIODS = 72
HORIZONS = (("short", 24), ("medium", 72), ("long", 168))
LOCAL_TZ = "America/New_York"
FORECAST_OUT = ["counter_id", "timestamp", "forecast", "lower_bound", "upper_bound"]


def _clock(as_of: str | None) -> Column:
    return instant_literal(as_of) if as_of else F.current_timestamp()


# Features -----------------------------------------------------------------


def seasonal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and yearly Fourier terms per counter hour; yearly zero on spans under two years."""
    series = traffic_series(spark, tables_dir)
    span = series.groupBy(KEY).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    rows = join_on_keys(series.select(KEY, "ds"), span, [KEY])
    span_days = (F.unix_micros(F.col("_last").cast("timestamp")) - F.unix_micros(F.col("_first").cast("timestamp"))) / 86_400e6
    d = days_since_epoch(F.col("ds").cast("timestamp"))
    return rows.select(
        KEY, "ds",
        seasonal_array(d, DAILY[1], DAILY[2]).alias("daily"),
        seasonal_array(d, WEEKLY[1], WEEKLY[2]).alias("weekly"),
        seasonal_array(d, YEARLY[1], YEARLY[2], span_days >= F.lit(YEARLY_MIN_SPAN_DAYS)).alias("yearly"),
    )


def trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled time over each counter's series span and the 25 changepoint hinges."""
    series = traffic_series(spark, tables_dir)
    span = series.groupBy(KEY).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    rows = join_on_keys(series.select(KEY, "ds"), span, [KEY])
    t = scaled_time(F.col("ds").cast("timestamp"), F.col("_first").cast("timestamp"), F.col("_last").cast("timestamp"))
    return rows.select(KEY, "ds", t.alias("t"), F.array(*hinge_terms(t)).alias("hinges"))


# Fit and score --------------------------------------------------------------


def forecast_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly series of the history, built once per job.

    A forecast job reads its series several times (spans, the fit and its
    passes, the grid, the last hours). Checkpointing the hourly series,
    which is small next to the raw history, means the history is scanned and
    aggregated once, and a lost executor recomputes from the checkpoint.
    """
    checkpoint_dir(spark)
    return traffic_series(spark, tables_dir).checkpoint()


def fit_counters(series: DataFrame, as_of: str | None = REFERENCE_CLOCK, spec: FC.ModelSpec = FC.HOURLY,
                 keys=KEY) -> DataFrame:
    return FC.fit_models(series, keys, spec, trained_at=_clock(as_of))


def model_rows(models: DataFrame, keys=KEY) -> DataFrame:
    """The model table as users read it (naive UTC times, as the series)."""
    return models.select(
        *key_list(keys), "status", "n_rows", F.col("first_ds").cast("timestamp_ntz").alias("first_ds"),
        F.col("last_ds").cast("timestamp_ntz").alias("last_ds"), "coefficients", "sigma", "trained_at",
    )


def forecast_fit(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                 as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Fit one model per counter and write the model table, replacing earlier models of those counters."""
    checkpoint_dir(spark)
    models = fit_counters(forecast_series(spark, tables_dir), as_of).checkpoint()
    sinks.replace_rows_by_key(spark, models, model_path or work_dir(spark, "models"), [KEY])
    return model_rows(models)


def future_grid(spark: SparkSession, tables_dir: str, periods: int = PERIODS) -> DataFrame:
    """Each counter's series hours plus ``periods`` hours after its last one."""
    return FC.future_grid(traffic_series(spark, tables_dir), KEY, periods)


def counter_forecast(spark: SparkSession, tables_dir: str, periods: int = PERIODS,
                     as_of: str | None = REFERENCE_CLOCK, series: DataFrame | None = None) -> DataFrame:
    """Point forecast and interval per counter over its history plus ``periods`` hours (forecaster names)."""
    series = series if series is not None else forecast_series(spark, tables_dir)
    models = fit_counters(series, as_of)
    return FC.predict(FC.future_grid(series, KEY, periods), models, KEY)


def forecast_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each counter's model on its grid: ``yhat`` and the 95% interval."""
    return counter_forecast(spark, tables_dir).select(KEY, "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_frame(spark: SparkSession, tables_dir: str, periods: int = PERIODS,
                   series: DataFrame | None = None) -> DataFrame:
    """The hourly forecast under the names the checks and exports use."""
    return FC.forecast_columns(counter_forecast(spark, tables_dir, periods, series=series)).select(*FORECAST_OUT)


def future_forecast(series: DataFrame, periods: int = PERIODS, as_of: str | None = REFERENCE_CLOCK) -> DataFrame:
    """The forecast of only the ``periods`` hours after each counter's last one."""
    grid = FC.future_grid(series, KEY, periods).where("is_future")
    return FC.forecast_columns(FC.predict(grid, fit_counters(series, as_of), KEY)).select(*FORECAST_OUT)


def hourly_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """The forecast job: validate input, fit per counter, forecast 72 hours, validate output, export.

    Writes below ``out_dir``: the input verdicts, the model table, the output
    verdicts, the CSV export and the run's partition of the forecast fact
    table. Input verdicts are kept and never stop fitting.
    """
    checkpoint_dir(spark)
    out = (out_dir or work_dir(spark, "hourly-forecast")).rstrip("/")
    t = Tables(spark, tables_dir)
    verdicts = Q.validate_forecast_input(t.traffic_history, "timestamp", "passenger_count", KEY)
    verdicts.write.mode("overwrite").parquet(f"{out}/input_verdicts")
    series = forecast_series(spark, tables_dir)
    models = fit_counters(series, as_of).checkpoint()
    sinks.replace_rows_by_key(spark, models, f"{out}/models", [KEY])
    forecast = FC.forecast_columns(FC.predict(FC.future_grid(series, KEY, PERIODS), models, KEY)).select(
        *FORECAST_OUT
    ).checkpoint()
    Q.validate_forecast_output(forecast, KEY).write.mode("overwrite").parquet(f"{out}/output_verdicts")
    sinks.export_forecast_csv(forecast, f"{out}/csv")
    sinks.write_run_partitions(forecast.withColumn("run_ts", _clock(as_of)), f"{out}/fact")
    return forecast


def forecast_horizons(spark: SparkSession, tables_dir: str, as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Short, medium and long forecasts from one fit: the longest horizon is scored once and tagged."""
    series = forecast_series(spark, tables_dir)
    models = fit_counters(series, as_of)
    longest = max(h for _, h in HORIZONS)
    grid = FC.future_grid(series, KEY, longest).where("is_future")
    pred = FC.predict(grid, models, KEY)
    last = series.groupBy(KEY).agg(F.max("ds").alias("_last"))
    return FC.forecast_horizons(pred, [KEY], last, HORIZONS)


def validate_forecast_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter: output checks of the hourly forecast."""
    return Q.validate_forecast_output(forecast_frame(spark, tables_dir), KEY)


def output_check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each output check of the hourly forecast per counter as its own row."""
    return Q.output_check_rows(forecast_frame(spark, tables_dir), KEY)


def forecast_interval_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly forecast with its interval width added."""
    return Q.interval_width(forecast_frame(spark, tables_dir))


def forecast_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five forecast rows per counter."""
    return FC.forecast_tail(future_forecast(forecast_series(spark, tables_dir)), KEY, 5)


# Options ------------------------------------------------------------------


def numbered_holidays(holidays: DataFrame) -> DataFrame:
    """The calendar's named dates with ``number``, the place of the name among all names, from 0."""
    names = holidays.select("holiday").where("holiday is not null").distinct()
    names = names.withColumn("number", F.row_number().over(Window.orderBy("holiday")) - 1)
    return holidays.join(names, "holiday")


def with_holidays(rows: DataFrame, holidays: DataFrame, ds: str = "ds", tz: str = LOCAL_TZ) -> DataFrame:
    """Add ``holiday_names`` and ``holiday_numbers`` of the holidays on the row's local date (empty if none)."""
    by_date = holidays.groupBy("holiday_date").agg(
        F.array_sort(F.collect_set("holiday")).alias("_names"), F.collect_set("number").alias("_numbers"))
    rows = rows.withColumn("_local", local_date(F.col(ds).cast("timestamp"), tz))
    out = rows.join((by_date), F.col("_local") == F.col("holiday_date"), "left")
    return out.withColumn("holiday_names", F.coalesce("_names", F.array().cast("array<string>"))).withColumn(
        "holiday_numbers", F.coalesce("_numbers", F.array().cast("array<int>"))
    ).drop("_local", "holiday_date", "_names", "_numbers")


def forecast_holidays(spark: SparkSession, tables_dir: str, as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Hourly forecast with one effect per holiday name on its US Eastern dates."""
    t = Tables(spark, tables_dir)
    holidays = numbered_holidays(t.holidays)
    spec = FC.ModelSpec(holidays=tuple(range(holidays.select("number").distinct().count())), holiday_col="holiday_numbers")
    series = with_holidays(forecast_series(spark, tables_dir), holidays)
    models = fit_counters(series, as_of, spec)
    grid = with_holidays(FC.future_grid(series, KEY, PERIODS), holidays)
    pred = FC.predict(grid, models, KEY, spec, keep=("holiday_names",))
    return FC.forecast_columns(pred).select(
        *FORECAST_OUT, F.array_min("holiday_names").alias("holiday")
    )


def scheduled_seats(schedule: DataFrame) -> DataFrame:
    """Seats of flights not cancelled per terminal and UTC hour of the scheduled time."""
    return schedule.where(F.col("status") != "cancelled").groupBy(
        "terminal", F.date_trunc("hour", "scheduled_time").alias("_hour")
    ).agg(F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("_seats"))


def with_seats(rows: DataFrame, counter_terminal: DataFrame, seats: DataFrame, ds: str = "ds") -> DataFrame:
    r = join_on_keys(rows, counter_terminal, [KEY], "left").withColumn("_hour", F.col(ds).cast("timestamp"))
    out = join_on_keys(r, seats, ["terminal", "_hour"], "left")
    return out.withColumn("seats", F.coalesce("_seats", F.lit(0)).cast("bigint")).drop("_hour", "_seats", "terminal")


def forecast_regressors(spark: SparkSession, tables_dir: str, as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Hourly forecast with scheduled seats of the counter's terminal as a known outside driver."""
    t = Tables(spark, tables_dir)
    counter_terminal = t.traffic_history.groupBy(KEY).agg(F.max("terminal").alias("terminal"))
    seats = scheduled_seats(t.flight_schedule)
    spec = FC.ModelSpec(regressors=("seats",))
    series = with_seats(forecast_series(spark, tables_dir), counter_terminal, seats)
    models = fit_counters(series, as_of, spec)
    grid = with_seats(FC.future_grid(series, KEY, PERIODS), counter_terminal, seats)
    pred = FC.predict(grid, models, KEY, spec, keep=("seats",))
    return FC.forecast_columns(pred).select(
        "counter_id", "timestamp", "seats", "forecast", "lower_bound", "upper_bound"
    )


def with_weekend(rows: DataFrame, ds: str = "ds", tz: str = LOCAL_TZ) -> DataFrame:
    """Add ``weekend`` (Saturday or Sunday on the ``tz`` clock) and its complement ``weekday``."""
    wk = F.weekday(F.from_utc_timestamp(F.col(ds).cast("timestamp"), tz)) >= 5
    return rows.withColumn("weekend", wk).withColumn("weekday", ~wk)


WEEKEND_SPEC = FC.ModelSpec(extra=(
    FC.Seasonality("weekend_daily", 1.0, 4, "weekend"),
    FC.Seasonality("weekday_daily", 1.0, 4, "weekday"),
))


def forecast_custom_seasonality(spark: SparkSession, tables_dir: str, as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Hourly forecast with separate daily shapes for weekends and weekdays beside the standard terms."""
    series = with_weekend(forecast_series(spark, tables_dir))
    models = fit_counters(series, as_of, WEEKEND_SPEC)
    grid = with_weekend(FC.future_grid(series, KEY, PERIODS))
    pred = FC.predict(grid, models, KEY, WEEKEND_SPEC, keep=("weekend",))
    return FC.forecast_columns(pred).select(
        "counter_id", "timestamp", "weekend", "forecast", "lower_bound", "upper_bound"
    )


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per counter, vehicle entries per lot and mean wait per terminal|checkpoint, hourly."""
    t = Tables(spark, tables_dir)
    passengers = traffic_series(spark, tables_dir).select(
        F.lit("passenger_count").alias("metric"), F.col(KEY).alias("entity"),
        F.col("ds").cast("timestamp").alias("ds"), "y",
    )
    vehicles = S.fill_series(
        R.vehicle_hourly_traffic(t.vendor_bookings).select(
            F.col("lot_id").alias("entity"), F.col("hour").alias("ds"), F.col("vehicles").cast("double").alias("y")
        ),
        ["entity"], fill=F.lit(0.0),
    ).select(F.lit("vehicle_throughput").alias("metric"), "entity", "ds", "y")
    waits = S.fill_series(
        R.checkpoint_hourly_load(t.checkpoint_metrics).select(
            F.concat_ws("|", F.coalesce("terminal", F.lit("")), F.coalesce("checkpoint", F.lit(""))).alias("entity"),
            F.col("hour").alias("ds"), F.col("mean_wait").alias("y"),
        ),
        ["entity"],
    ).select(F.lit("wait_time_minutes").alias("metric"), "entity", "ds", "y")
    return passengers.unionByName(vehicles).unionByName(waits)


def forecast_metrics(spark: SparkSession, tables_dir: str, as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Passengers, vehicle entries and checkpoint wait forecast together, one series per metric and entity."""
    keys = ["metric", "entity"]
    checkpoint_dir(spark)
    series = metric_series(spark, tables_dir).checkpoint()
    models = fit_counters(series, as_of, keys=keys)
    return FC.predict(FC.future_grid(series, keys, PERIODS), models, keys).select(
        "metric", "entity", "ds", "yhat", "yhat_lower", "yhat_upper"
    )


def daily_flight_forecast(spark: SparkSession, tables_dir: str, days: int = 14,
                          as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Daily arrivals and departures for ``days`` days after the last local date with movements."""
    counts = M.daily_flight_counts(Tables(spark, tables_dir).flight_movements)
    span = counts.agg(F.min("local_date").alias("_first"), F.max("local_date").alias("_last"))
    dates = span.select(F.explode(F.sequence("_first", "_last")).alias("local_date"))
    kinds = F.explode(F.array(F.lit("arrivals"), F.lit("departures"))).alias("kind")
    grid = dates.select("local_date", kinds)
    long = counts.select(
        "local_date",
        F.explode(F.array(
            F.struct(F.lit("arrivals").alias("kind"), F.col("arrivals").alias("n")),
            F.struct(F.lit("departures").alias("kind"), F.col("departures").alias("n")),
        )).alias("_k"),
    ).select("local_date", "_k.kind", "_k.n")
    checkpoint_dir(spark)
    # One row per day and direction, read by the fit, its passes, the grid and the final join:
    # checkpointed so the movement plan over all events runs once.
    series = grid.join(long, ["local_date", "kind"], "left").select(
        "kind", F.col("local_date").cast("timestamp").alias("ds"),
        F.coalesce("n", F.lit(0)).cast("double").alias("y"),
    ).checkpoint()
    models = fit_counters(series, as_of, FC.DAILY_COUNTS, keys="kind")
    fgrid = FC.future_grid(series, "kind", days, step="1 day")
    pred = FC.predict(fgrid, models, "kind", FC.DAILY_COUNTS)
    out = pred.join(series, ["kind", "ds"], "left")
    return out.select(
        "kind", F.to_date("ds").alias("local_date"), F.col("y").cast("bigint").alias("actual"),
        F.col("yhat").alias("forecast"), F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
    )


def forecast_backtest(spark: SparkSession, tables_dir: str, holdout_hours: int = 168,
                      as_of: str = REFERENCE_CLOCK) -> DataFrame:
    """Per counter: fit on all but the last week, score the held-out week (error, bias, coverage)."""
    series = forecast_series(spark, tables_dir)
    last = series.groupBy(KEY).agg(F.max("ds").alias("_last"))
    tagged = join_on_keys(series, last, [KEY]).withColumn(
        "_held", F.col("ds") > F.col("_last") - F.make_dt_interval(hours=F.lit(holdout_hours))
    )
    models = fit_counters(tagged.where(~F.col("_held")).select(KEY, "ds", "y"), as_of)
    held = tagged.where("_held").select(KEY, "ds", "y")
    pred = FC.predict(held, models, KEY, keep=("y",))
    err = F.col("y") - F.col("yhat")
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    per = pred.groupBy(KEY).agg(
        F.count("y").alias("scored"),
        F.avg(F.when(F.col("y").isNotNull(), F.abs(err))).alias("mae"),
        F.avg(F.when(F.col("y").isNotNull(), err)).alias("bias"),
        F.avg(F.when(F.col("y").isNotNull(), inside.cast("double"))).alias("coverage"),
    )
    return per.select(KEY, F.col("scored").cast("bigint").alias("scored"), "mae", "bias", "coverage")


# Exports --------------------------------------------------------------------


def export_forecast_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the hourly forecast to CSV (header, no index column) and read it back as written."""
    path = path or work_dir(spark, "forecast-csv")
    sinks.export_forecast_csv(forecast_frame(spark, tables_dir), path)
    text = sinks.read_forecast_csv_text(spark, path)
    return text.select(
        "counter_id", "timestamp", *[F.col(c).cast("double").alias(c) for c in FORECAST_OUT[2:]]
    )


def export_forecast_parquet(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the hourly forecast to Parquet partitioned by UTC forecast date and read it back."""
    path = path or work_dir(spark, "forecast-parquet")
    frame = forecast_frame(spark, tables_dir).withColumn("forecast_date", F.to_date("timestamp"))
    sinks.export_forecast_parquet(frame, path)
    return spark.read.schema(frame.schema).parquet(path).select(*FORECAST_OUT, "forecast_date")


def write_forecast_fact(spark: SparkSession, tables_dir: str, path: str | None = None,
                        run_ts: str = REFERENCE_CLOCK) -> DataFrame:
    """Write the run into the fact table twice and a run one hour later; each run appears once."""
    checkpoint_dir(spark)
    path = path or work_dir(spark, "forecast-fact")
    forecast = forecast_frame(spark, tables_dir).checkpoint()
    first = instant_literal(run_ts)
    for clock in (first, first, first + F.expr("INTERVAL 1 HOUR")):
        sinks.write_run_partitions(forecast.withColumn("run_ts", clock), path)
    schema = forecast.withColumn("run_ts", first).schema
    return spark.read.schema(schema).parquet(path).select("run_ts", *FORECAST_OUT)


# Comparisons and alerts -------------------------------------------------------


def forecast_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual hourly traffic beside its forecast with the difference and its percentage."""
    series = forecast_series(spark, tables_dir)
    return A.forecast_variance(series, forecast_frame(spark, tables_dir, series=series), KEY)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual hours outside their forecast interval."""
    series = forecast_series(spark, tables_dir)
    return A.detect_anomalies(series, forecast_frame(spark, tables_dir, series=series), KEY)


def passenger_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = forecast_series(spark, tables_dir)
    return A.alert_passenger_spike(future_forecast(series), S.seasonal_baseline(series, KEY), KEY)


def alert_passenger_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future forecast hours reaching 150% of the normal level for their hour of week."""
    return passenger_spikes(spark, tables_dir)


# Scheduled refresh ------------------------------------------------------------


def refresh_forecasts(spark: SparkSession, series: DataFrame, model_path: str, fact_path: str,
                      as_of: str = REFERENCE_CLOCK, keys=KEY, periods: int = PERIODS,
                      verdict_path: str | None = None) -> DataFrame:
    """The recurring forecast job over a stored model table.

    Refits the series that :func:`~tarmac.operators.forecast.retrain_candidates`
    lists (no model, or one at least six hours old) with ``trained_at = as_of``
    and replaces only their model rows; every other model stays untouched.
    Then scores every ``'ok'`` model on its series hours plus ``periods``
    hours, validates the output and writes the run into the fact table.
    """
    checkpoint_dir(spark)
    keys = key_list(keys)
    clock = instant_literal(as_of)
    key_fields = [series.schema[k] for k in keys]
    stored = sinks.read_if_exists(spark, model_path)
    if stored is None:
        stored = spark.createDataFrame([], FC.model_table_schema(key_fields))
    due = FC.retrain_candidates(series, stored, clock, keys).select(*keys).checkpoint()
    refit = FC.fit_models(join_on_keys(series, due, keys, "left_semi"), keys, trained_at=clock)
    sinks.replace_rows_by_key(spark, refit, model_path, keys)
    current = sinks.read_if_exists(spark, model_path)
    current = stored if current is None else current
    pred = FC.predict(FC.future_grid(series, keys, periods), current, keys)
    flagged = join_on_keys(pred, due.withColumn("retrained", F.lit(True)), keys, "left")
    run = FC.forecast_columns(flagged).select(
        clock.alias("run_ts"), *keys, "timestamp", "forecast", "lower_bound", "upper_bound",
        F.coalesce("retrained", F.lit(False)).alias("retrained"),
    ).checkpoint()
    verdicts = Q.validate_forecast_output(run, keys)
    verdicts.write.mode("overwrite").parquet(verdict_path or work_dir(spark, "refresh-verdicts"))
    sinks.write_run_partitions(run, fact_path)
    return run
