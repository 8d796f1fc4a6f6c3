"""Run a Python model on every series, isolating per-series failures.

Packed series are passed to Python in Arrow batches of many series, so the overhead per fit is just slicing
two arrays. Series are small but compute-heavy, so the partition count is based on their number, not their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from spendcast.functions.series_ids import series_key
from spendcast.functions.sql import literal, with_columns
from spendcast.models.base import History, Model
from spendcast.operators.panels import resample
from spendcast.schema import SERIES_KEYS

_SERIES_PER_RESULT_BATCH = 256
_MIN_SERIES_PER_TASK = 32

# Forecast dates, values (one row per model output) and error message for a single fit.
_FitResult = tuple[np.ndarray, np.ndarray, str | None]


def run_per_series(
    series: DataFrame,
    model: Model,
    extra_cols: Sequence[str] = (),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Resample packed series to the model's grain and fit each one independently.

    Returns the keys, ``cutoff`` and ``extra_cols`` of each series, with sorted ``forecast_dates``,
    an array for each model output, ``error`` and ``model_name``. If the model raises or
    returns anything but finite values, the arrays are empty and ``error`` holds the reason.

    The input is counted first, so it should be materialized to avoid recomputation.
    """
    series = series.repartition(compute_num_fit_tasks(series, model), *keys)
    passthrough_cols = [*keys, "cutoff", *extra_cols]
    panel = (resample(series, model.grain) if model.grain else series).selectExpr(
        *passthrough_cols,
        f"{series_key(keys)} AS _id",
        "dates AS _dates",
        "CAST(amounts AS ARRAY<DOUBLE>) AS _amounts",
    )
    schema = StructType(
        [
            *panel.schema.fields[: len(passthrough_cols)],
            StructField("forecast_dates", ArrayType(DateType())),
            *(StructField(name, ArrayType(DoubleType())) for name in model.outputs),
            StructField("error", StringType()),
        ]
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SERIES_PER_RESULT_BATCH):
                chunk = batch.slice(start, _SERIES_PER_RESULT_BATCH)
                fits = [_try_fit(model, history) for history in _iter_histories(chunk)]
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *_to_arrow_columns(fits)],
                    schema.names,
                )

    return with_columns(
        panel.mapInArrow(fit_batches, schema), model_name=literal(model.name)
    )


def compute_num_fit_tasks(series: DataFrame, model: Model) -> int:
    """Return enough tasks to use the available cores and stay within ``model.series_per_task``."""
    num_series = series.count()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(num_series / model.series_per_task),
        min(num_series // _MIN_SERIES_PER_TASK, num_cores),
        1,
    )


def filter_successful_fits(fits: DataFrame) -> DataFrame:
    """Return the series that were fitted without error."""
    return fits.filter("error IS NULL")


def get_failed_series(fits: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the series whose fit failed, each with its ``log_line`` for the failure log."""
    return fits.filter("error IS NOT NULL").selectExpr(
        *keys,
        "model_name",
        f"{series_key(keys)} AS unique_id",
        f"concat({series_key(keys)}, ', ', model_name) AS log_line",
        "error",
    )


def _try_fit(model: Model, history: History) -> _FitResult:
    try:
        result = model.predict(history)
        dates = np.asarray(result["period_end"]).astype("datetime64[D]")
        values = np.array([result[name] for name in model.outputs], dtype=float)
        if values.shape != (len(model.outputs), len(dates)):
            raise ValueError("the model must return one value of each output per date")
        if np.isnat(dates).any() or not np.isfinite(values).all():
            raise ValueError("the model returned missing or infinite values")
    except Exception as error:
        empty_forecast = np.empty(0, "datetime64[D]"), np.empty((len(model.outputs), 0))
        return *empty_forecast, f"{type(error).__name__}: {error}"
    sort_indices = np.argsort(dates, kind="stable")
    return dates[sort_indices], values[:, sort_indices], None


def _to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False, writable=True)


def _to_numpy_arrays(array: pa.Array) -> list[np.ndarray]:
    return np.split(
        _to_numpy(array.flatten()), np.cumsum(_to_numpy(array.value_lengths()))[:-1]
    )


def _iter_histories(batch: pa.RecordBatch) -> Iterator[History]:
    dates = _to_numpy_arrays(batch["_dates"])
    amounts = _to_numpy_arrays(batch["_amounts"])
    return map(
        History, batch["_id"].to_pylist(), dates, amounts, _to_numpy(batch["cutoff"])
    )


def _to_arrow_columns(fits: list[_FitResult]) -> list[pa.Array]:
    dates, values, errors = zip(*fits)
    offsets = pa.array(np.cumsum([0, *map(len, dates)]), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, flat_values)
        for flat_values in (np.concatenate(dates), *np.hstack(values))
    ]
    return [*list_arrays, pa.array(errors, pa.string())]
