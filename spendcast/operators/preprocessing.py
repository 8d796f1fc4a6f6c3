"""Imputation, one-hot encoding and scaling of tabular features.

Fitting runs a few aggregations over the training data. Categorical levels stay in a table regardless of
cardinality, and only one summary per column is collected to the driver. Transforming looks up each level in
that table, so it also works on streaming DataFrames. Spark ML's stages are not used because they compute an
approximate median and the sample standard deviation, and cannot impute strings.

Features are either a dense array or a sparse struct of ``size``, ascending ``indices`` and ``values``.
A sparse row has one entry per input column, regardless of cardinality.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField, StructType

from spendcast.concurrency import run_concurrently
from spendcast.functions import encoding
from spendcast.functions.amounts import finite_or_null
from spendcast.functions.sql import (
    identifier,
    literal,
    literals,
    named_columns,
    with_columns,
)
from spendcast.operators.joins import join_lookup
from spendcast.operators.levels import (
    LEVELS_TYPE,
    LevelSummary,
    LevelTable,
    store_levels,
    summarise_levels,
)
from spendcast.operators.quantiles import exact_medians
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.sinks import write_table
from spendcast.sources.sizes import with_size_estimate
from spendcast.sources.staging import materialize, new_staging_path

_STATISTICS_SCHEMA = """feature_position INT, column_name STRING, level STRING, fill_number DOUBLE, fill_level STRING,
    center DOUBLE, scale DOUBLE"""
# Parquet readers ignore files with a leading underscore. This one is written last, so it is also the success marker.
_SUMMARY_FILE = "_columns.json"
_FEATURE_STRUCT = "struct(feature_position, scale)"
# Lookup overhead per level, excluding its text. For up to a few dozen levels, an inline array is faster than a join.
_BYTES_PER_LEVEL = 40
_MAX_INLINE_BYTES = 1024


class NumericFit(NamedTuple):
    """Imputation and scaling parameters for a numeric column. Dates are treated as days since the Unix epoch."""

    column_name: str
    median: float
    center: float
    scale: float


ColumnFit = NumericFit | LevelSummary


@dataclass(frozen=True)
class Preprocessor:
    """Fitted column parameters in feature order, plus the level table stored at ``path``."""

    numbers: tuple[NumericFit, ...]
    categories: tuple[LevelSummary, ...]
    levels: LevelTable
    path: str

    @property
    def columns(self) -> tuple[ColumnFit, ...]:
        return *self.numbers, *self.categories

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.numbers) + sum(column.width for column in self.categories)

    @property
    def statistics(self) -> DataFrame:
        """One row per feature: its position, column, level, fill value, centre and scale."""
        schema = StructType.fromDDL(_STATISTICS_SCHEMA)
        numeric_structs = (
            f"struct({literals([position, fit.column_name, None, fit.median, None, fit.center, fit.scale])})"
            for position, fit in enumerate(self.numbers)
        )
        levels_df = with_columns(self._level_features(self.categories), center="0D").to(
            schema
        )
        numeric_array = f"CAST(array({', '.join(numeric_structs)}) AS ARRAY<{schema.simpleString()}>)"
        return levels_df.sparkSession.sql(f"SELECT inline({numeric_array})").union(
            levels_df
        )

    def save(self, path: str) -> None:
        """Save the preprocessor to the directory ``path``. The level table is not rewritten if it is already there."""
        if path != self.path:
            write_table(self.levels.stored, path)
        summary = {
            "numbers": [fit._asdict() for fit in self.numbers],
            "categories": [column._asdict() for column in self.categories],
            "range_starts": self.levels.range_starts,
        }
        HadoopPath(
            self.levels.stored.sparkSession, f"{path}/{_SUMMARY_FILE}"
        ).write_text(json.dumps(summary, indent=2))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return HadoopPath(spark, f"{path}/{_SUMMARY_FILE}").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a saved preprocessor without running a Spark job."""
        summary = json.loads(HadoopPath(spark, f"{path}/{_SUMMARY_FILE}").read_text())
        return cls(
            tuple(NumericFit(**fit) for fit in summary["numbers"]),
            tuple(LevelSummary(**column) for column in summary["categories"]),
            LevelTable.read(spark, path, summary["range_starts"]),
            path,
        )

    def lookup(self, column: LevelSummary) -> DataFrame:
        """Return one column's ``_level`` to ``_feature`` lookup table, with a size estimate for that column only."""
        lookup_df = self._level_features([column]).selectExpr(
            "level AS _level", f"{_FEATURE_STRUCT} AS _feature"
        )
        return with_size_estimate(lookup_df, lambda: _estimate_lookup_bytes(column))

    @functools.cached_property
    def few_levels(self) -> dict[LevelSummary, dict[str, Row]]:
        """Level-to-feature mappings for the columns that are small enough to inline in a query."""
        inline_columns = {
            column.column_name: column
            for column in self.categories
            if _estimate_lookup_bytes(column) <= _MAX_INLINE_BYTES
        }
        mappings = {column: {} for column in inline_columns.values()}
        features_df = self._level_features(list(mappings)).selectExpr(
            "column_name", "level", _FEATURE_STRUCT
        )
        for name, level, feature in features_df.collect():
            mappings[inline_columns[name]][level] = feature
        return mappings

    def _level_features(self, columns: Sequence[LevelSummary]) -> DataFrame:
        names = f"CAST(array({literals(column.column_name for column in self.categories)}) AS ARRAY<STRING>)"

        def summary_field_sql(field: str, data_type: str) -> str:
            values = literals(getattr(column, field) for column in self.categories)
            return f"element_at(CAST(array({values}) AS ARRAY<{data_type}>), int(array_position({names}, column_name)))"

        most_frequent = summary_field_sql("commonest", "STRING")
        frequency = f"((uses + IF(level = {most_frequent}, {summary_field_sql('gaps', 'BIGINT')}, 0)) / {summary_field_sql('rows', 'BIGINT')})"
        levels_df = self.levels.numbered()
        return with_columns(
            levels_df.filter(
                levels_df.column_name.isin([column.column_name for column in columns])
            ),
            feature_position=f"int(place + {len(self.numbers)})",
            fill_level=most_frequent,
            scale=encoding.indicator_scale(frequency),
        )


def fit_columns(
    train_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> tuple[ColumnFit, ...]:
    """Compute the per-column statistics needed for imputation. Columns with only missing values are skipped."""
    _require_columns(train_df, [*numeric, *categorical])
    numeric_fits, level_summaries = run_concurrently(
        train_df.sparkSession,
        lambda: _fit_numeric_columns(train_df, numeric),
        lambda: summarise_levels(train_df, categorical),
    )
    return *numeric_fits, *level_summaries


def fit_preprocessor(
    train_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    path: str | None = None,
) -> Preprocessor:
    """Fit imputation values, levels and scales, and save them to ``path`` or to a staging path for this run.

    Columns with only missing values produce no features.
    """
    _require_columns(train_df, [*numeric, *categorical])
    path = path or new_staging_path(train_df.sparkSession)
    numeric_fits, (level_summaries, level_table) = run_concurrently(
        train_df.sparkSession,
        lambda: _fit_numeric_columns(train_df, numeric),
        lambda: store_levels(train_df, categorical, path),
    )
    preprocessor = Preprocessor(
        tuple(numeric_fits), tuple(level_summaries), level_table, path
    )
    preprocessor.save(path)
    return preprocessor


def impute(
    df: DataFrame,
    column_fits: Sequence[ColumnFit],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Impute numeric columns with the median and categorical columns with the mode, and add ``filled_count``."""
    imputed_exprs = {
        fit.column_name: _imputed_column_sql(df, fit) for fit in column_fits
    }
    input_exprs = {
        name: finite_or_null(_numeric_column_sql(df, name)) for name in numeric
    }
    input_exprs |= {name: identifier(name) for name in categorical}
    null_flags = [
        f"int({value} IS NULL)"
        for name, value in input_exprs.items()
        if name in imputed_exprs
    ]
    return with_columns(
        df,
        **{**input_exprs, **imputed_exprs},
        filled_count=" + ".join(["0", *null_flags]),
    )


def apply_preprocessor(
    preprocessor: Preprocessor,
    df: DataFrame,
    handle_unknown: Literal["reject", "error"] = "reject",
    reference_df: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Add ``features``, ``accepted`` and ``unseen``, which lists ``(column_name, level)`` pairs not seen in training.

    An unseen level is never encoded as all zeros: ``reject`` gives its row null features, and ``error``
    fails the query. The only shuffles are one per column whose lookup table is too large to broadcast.
    For streaming input, the static ``reference_df`` is used to detect hot keys in those joins.
    """
    feature_names = {
        column: f"_feature_{index}"
        for index, column in enumerate(preprocessor.categories)
    }
    joined_df = _with_level_features(
        preprocessor, df, feature_names, df if reference_df is None else reference_df
    )
    numeric_features = [
        encoding.standardize(_imputed_column_sql(df, fit), fit.center, fit.scale)
        for fit in preprocessor.numbers
    ]
    indicators = [
        encoding.Indicator(
            f"{feature}.feature_position", f"{feature}.scale", column.width
        )
        for column, feature in feature_names.items()
    ]
    features = (encoding.sparse_features if sparse else encoding.dense_features)(
        numeric_features, indicators
    )
    unseen_exprs = (
        f"IF({feature} IS NULL, struct({literal(column.column_name)}, {_imputed_column_sql(df, column)}), NULL)"
        for column, feature in feature_names.items()
    )
    accepted = " AND ".join(
        ["true", *(f"{feature} IS NOT NULL" for feature in feature_names.values())]
    )
    unseen = f"array_compact(CAST(array({', '.join(unseen_exprs)}) AS {LEVELS_TYPE}))"
    on_unseen = {
        "reject": "NULL",
        "error": f"raise_error(concat('unseen levels: ', to_json({unseen})))",
    }[handle_unknown]
    output_columns = named_columns(
        accepted=accepted,
        unseen=unseen,
        features=f"IF({accepted}, {features}, {on_unseen})",
    )
    passthrough_columns = (
        name
        for name in df.columns
        if name.lower() not in ("accepted", "unseen", "features")
    )
    return joined_df.select(*map(identifier, passthrough_columns), *output_columns)


def split_accepted(transformed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``apply_preprocessor`` into accepted rows and rows rejected for an unseen level."""
    return (
        transformed_df.filter("accepted").drop("accepted", "unseen"),
        transformed_df.filter("NOT accepted").drop("accepted", "features"),
    )


def split_features_target(
    transformed_df: DataFrame, target: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the ``carry`` columns, the features and the unscaled target, which is null if missing or non-finite."""
    column = identifier(target)
    return transformed_df.selectExpr(
        *map(identifier, carry), "features", f"{finite_or_null(column)} AS {column}"
    )


def assemble_with_target(features_df: DataFrame, target: str) -> DataFrame:
    """Add ``matrix_row``: the dense or sparse features with the target appended as the last element."""
    target_sql = f"double({identifier(target)})"
    if isinstance(features_df.schema["features"].dataType, StructType):
        return with_columns(
            features_df, matrix_row=encoding.append_sparse("features", target_sql)
        )
    return with_columns(features_df, matrix_row=f"array_append(features, {target_sql})")


def stage_for_ml(features_df: DataFrame) -> DataFrame:
    """Materialize rows with sparse ``features`` and read that column back as Spark ML sparse vectors.

    Estimators make several passes over their input, so materializing it pays off anyway. The vectors are written
    in the ``VectorUDT`` storage format, which avoids both Python workers and a dense copy.
    """
    vector_struct = "IF(features IS NULL, NULL, struct(0Y AS type, features.size, features.indices, features.values))"
    fields = (
        StructField("features", VectorUDT()) if field.name == "features" else field
        for field in features_df.schema
    )
    return materialize(
        with_columns(features_df, features=vector_struct), StructType(list(fields))
    )


def _estimate_lookup_bytes(column: LevelSummary) -> int:
    return column.level_bytes + _BYTES_PER_LEVEL * column.width


def _with_level_features(
    preprocessor: Preprocessor,
    df: DataFrame,
    names: dict[LevelSummary, str],
    reference_df: DataFrame,
) -> DataFrame:
    """Add each column's feature position and scale under its alias in ``names``, or null for an unseen level.

    The largest lookup tables are joined first, so that any shuffles happen while the rows are still narrow.
    """
    result_df, inline_lookups = df, {}
    for column in sorted(names, key=_estimate_lookup_bytes, reverse=True):
        level = _imputed_column_sql(df, column)
        if mapping := preprocessor.few_levels.get(column):
            features = (
                f"struct({position} AS feature_position, {literal(scale)} AS scale)"
                for position, scale in mapping.values()
            )
            level_index = (
                f"int(array_position(array({literals(mapping)}), {level})) - 1"
            )
            inline_lookups[names[column]] = (
                f"get(array({', '.join(features)}), {level_index})"
            )
        else:
            keyed_df, sample_df = (
                with_columns(source_df, _level=level)
                for source_df in (result_df, reference_df)
            )
            joined_df = join_lookup(
                keyed_df,
                preprocessor.lookup(column),
                "_level",
                df.columns,
                "left",
                like=sample_df,
            )
            result_df = joined_df.withColumnRenamed("_feature", names[column])
    return with_columns(result_df, **inline_lookups)


def _numeric_column_sql(df: DataFrame, name: str) -> str:
    return (
        f"unix_date({identifier(name)})"
        if (name, "date") in df.dtypes
        else identifier(name)
    )


def _imputed_column_sql(df: DataFrame, fit: ColumnFit) -> str:
    if isinstance(fit, NumericFit):
        return encoding.impute_median(
            _numeric_column_sql(df, fit.column_name), fit.median
        )
    return encoding.impute_most_frequent(identifier(fit.column_name), fit.commonest)


def _require_columns(train_df: DataFrame, names: Sequence[str]) -> None:
    if missing := [name for name in names if name not in train_df.columns]:
        raise ValueError(f"the training table lacks the column(s) {', '.join(missing)}")


def _fit_numeric_columns(
    train_df: DataFrame, numeric: Sequence[str]
) -> list[NumericFit]:
    if not numeric:
        return []
    numeric_df = train_df.select(
        *named_columns(
            **{
                name: finite_or_null(_numeric_column_sql(train_df, name))
                for name in numeric
            }
        )
    )
    row_count, *summaries = numeric_df.selectExpr(
        "count(*)",
        *(
            f"""struct(count({column}) AS present, avg({column}) AS mean, var_pop({column}) AS variance,
                min({column}) = max({column}) AS constant, approx_count_distinct({column}, 0.2) AS variety)"""
            for column in map(identifier, numeric)
        ),
    ).first()
    non_empty_summaries = {
        name: summary for name, summary in zip(numeric, summaries) if summary.present
    }
    medians = exact_medians(
        numeric_df,
        {name: summary.variety for name, summary in non_empty_summaries.items()},
    )

    fits = []
    for name, summary in non_empty_summaries.items():
        # Derive the imputed column's mean and variance as a mixture of the observed values and the median.
        observed_ratio = summary.present / row_count
        mean_offset = summary.mean - medians[name]
        stddev = (
            0.0
            if summary.constant
            else math.sqrt(
                observed_ratio
                * (summary.variance + (1 - observed_ratio) * mean_offset * mean_offset)
            )
        )
        center = (
            medians[name]
            if summary.constant
            else medians[name] + observed_ratio * mean_offset
        )
        fits.append(NumericFit(name, medians[name], center, stddev or 1.0))
    return fits
