"""Feature engineering jobs. Preprocessing statistics are fitted on the training set only, then applied to all data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from spendcast.concurrency import run_concurrently
from spendcast.functions.dates import month_end, parse_date
from spendcast.functions.sql import literal, named_columns, with_columns
from spendcast.operators import preprocessing
from spendcast.operators.evaluation import TEST_MONTHS
from spendcast.operators.levels import unpivot_levels
from spendcast.operators.preprocessing import Preprocessor
from spendcast.plans.inputs import Purchases
from spendcast.schema import (
    EXAM_FILES,
    EXAM_CATEGORICAL_COLUMNS,
    EXAM_NUMERIC_COLUMNS,
    EXAM_TARGET,
    EXAM_TEST,
    EXAM_TRAIN,
    PURCHASE_CATEGORICAL_COLUMNS,
    build_feature_table_spec,
)
from spendcast.sources.csv_files import read_records, rejected_files
from spendcast.sources.sinks import write_rejected, write_report, write_table
from spendcast.sources.staging import (
    resolve_output_dir,
    materialize,
    materialize_with_metrics,
)
from spendcast.sources.tables import load_files, find_table_path, read_table

# The one-hot columns are collinear with the intercept. A small ridge penalty makes the normal equations solvable.
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class PreparedFeatures:
    """The accepted train and test rows with their features and target, and the path of the saved preprocessor."""

    rows: DataFrame
    preprocessor_path: str


def read_records_table(
    spark: SparkSession,
    path: str,
    numeric: Sequence[str] = EXAM_NUMERIC_COLUMNS,
    categorical: Sequence[str] = EXAM_CATEGORICAL_COLUMNS,
    target: str | None = EXAM_TARGET,
) -> DataFrame:
    """Read a train or test table from Parquet or UTF-8 CSV, adding a ``row_id`` column if it is missing."""
    df = read_table(
        spark, path, build_feature_table_spec("records", numeric, categorical, target)
    )
    return (
        df
        if "row_id" in df.columns
        else materialize(df.selectExpr("monotonically_increasing_id() AS row_id", "*"))
    )


def _read_exam_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_records_table(spark, find_table_path(spark, data_dir, table))
        for table in (EXAM_TRAIN, EXAM_TEST)
    ]


def _union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return train_df.selectExpr("'train' AS split_name", "*").unionByName(
        test_df.selectExpr("'test' AS split_name", "*")
    )


def fit_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric: Sequence[str] = EXAM_NUMERIC_COLUMNS,
    categorical: Sequence[str] = EXAM_CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Fit the imputation values, categorical levels and scaling statistics, and save them as ``preprocessor``."""
    train_df = read_records_table(
        spark,
        find_table_path(spark, data_dir, EXAM_TRAIN),
        numeric,
        categorical,
        target=None,
    )
    path = f"{resolve_output_dir(spark, output_dir, 'fit_preprocessor')}/preprocessor"
    return preprocessing.fit_preprocessor(
        train_df, numeric, categorical, path
    ).statistics


def _prepare_splits(
    records_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    sparse: bool,
    select_output: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> PreparedFeatures:
    """Fit on the train split, transform all records, and write ``preprocessor``, ``features`` and ``rejected_rows``."""
    train_df = records_df.filter("split_name = 'train'")
    preprocessor = preprocessing.fit_preprocessor(
        train_df, numeric, categorical, f"{output_dir}/preprocessor"
    )
    accepted_df, rejected_df = preprocessing.split_accepted(
        preprocessing.apply_preprocessor(preprocessor, records_df, sparse=sparse)
    )
    features_df, rejected_count = run_concurrently(
        records_df.sparkSession,
        lambda: write_table(select_output(accepted_df), f"{output_dir}/features"),
        lambda: write_rejected(
            rejected_df.filter("split_name = 'test'"),
            f"{output_dir}/rejected_rows",
            "test rows",
        ),
    )
    report = {
        "preprocessor": preprocessor.path,
        "features": preprocessor.width,
        "rejected_rows": rejected_count,
    }
    write_report(records_df.sparkSession, output_dir, report)
    return PreparedFeatures(features_df, preprocessor.path)


def run_feature_preparation(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    numeric: Sequence[str] = EXAM_NUMERIC_COLUMNS,
    categorical: Sequence[str] = EXAM_CATEGORICAL_COLUMNS,
    target: str = EXAM_TARGET,
    sparse: bool = False,
) -> PreparedFeatures:
    """Fit a preprocessor on the training table and transform the train and test tables.

    Writes ``preprocessor``, ``features`` and ``rejected_rows``. Each feature row contains ``split_name``,
    ``row_id``, dense or ``sparse`` features and the target.
    """

    def select_output(accepted_df: DataFrame) -> DataFrame:
        return preprocessing.split_features_target(
            accepted_df, target, carry=["split_name", "row_id"]
        )

    train_df, test_df = (
        read_records_table(spark, path, numeric, categorical, target)
        for path in (train_path, test_path)
    )
    return _prepare_splits(
        _union_splits(train_df, test_df),
        numeric,
        categorical,
        sparse,
        select_output,
        output_dir,
    )


def run_purchase_features(
    purchases: Purchases,
    output_dir: str,
    categorical: Sequence[str] = PURCHASE_CATEGORICAL_COLUMNS,
    test_months: int = TEST_MONTHS,
) -> PreparedFeatures:
    """Curate raw purchase lines, split them by date and build features. See ``prepare_purchase_features``."""

    def select_output(accepted_df: DataFrame) -> DataFrame:
        vector_fields = {
            "feature_count": "size",
            "feature_positions": "indices",
            "feature_values": "values",
        }
        feature_columns = named_columns(
            **{name: f"features.{field}" for name, field in vector_fields.items()}
        )
        return accepted_df.select(
            "split_name", "booking_date", *categorical, *feature_columns, "gross_amount"
        )

    date_columns = named_columns(
        booking_date=parse_date("booking_date", purchases.date_formats)
    )
    lines_df, metrics = materialize_with_metrics(
        purchases.curated().select(*date_columns, *categorical, "gross_amount"),
        origin=f"unix_date({month_end('max(booking_date)', -test_months - 1)})",
    )
    split_expr = f"IF(booking_date <= date_from_unix_date({literal(metrics['origin'])}), 'train', 'test')"
    records_df = with_columns(
        lines_df.filter("booking_date IS NOT NULL"), split_name=split_expr
    )
    if records_df.filter("split_name = 'train'").isEmpty():
        records_df = records_df.limit(0)
    return _prepare_splits(
        records_df, ["booking_date"], categorical, True, select_output, output_dir
    )


def prepare_purchase_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categorical: Sequence[str] = PURCHASE_CATEGORICAL_COLUMNS,
    test_months: int = TEST_MONTHS,
) -> DataFrame:
    """Build a sparse feature set for predicting purchase line amounts, and save the preprocessor.

    Lines dated on or before the backtest origin go to ``train``, and later ones to ``test``. The date is scaled,
    and the categorical columns are one-hot encoded with no cardinality limit. Each row stores a sparse vector as
    ``feature_positions`` and ``feature_values``. Test lines with a level not seen in training are reported in
    ``rejected_rows``. The result is empty if there are no training lines.
    """
    resolved_dir = resolve_output_dir(spark, output_dir, "prepare_purchase_features")
    return run_purchase_features(
        Purchases.in_folder(spark, data_dir), resolved_dir, categorical, test_months
    ).rows


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, encode and scale the train and test exam records, and save the preprocessor.

    Test rows with a level not seen in training are rejected and reported rather than encoded as zeros.
    """
    paths = (
        find_table_path(spark, data_dir, table) for table in (EXAM_TRAIN, EXAM_TEST)
    )
    return run_feature_preparation(
        spark, *paths, resolve_output_dir(spark, output_dir, "prepare_features")
    ).rows


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the prepared records as matrix rows with the target last, for estimators that take a single array."""
    matrix_df = preprocessing.assemble_with_target(
        prepare_features(spark, data_dir, output_dir), EXAM_TARGET
    )
    return matrix_df.select("split_name", "row_id", "matrix_row")


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing exam values with the training median or mode, without encoding or scaling."""
    train_df, test_df = _read_exam_tables(spark, data_dir)
    column_stats = preprocessing.fit_columns(
        train_df, EXAM_NUMERIC_COLUMNS, EXAM_CATEGORICAL_COLUMNS
    )
    return preprocessing.impute(
        _union_splits(train_df, test_df).drop(EXAM_TARGET),
        column_stats,
        EXAM_NUMERIC_COLUMNS,
        EXAM_CATEGORICAL_COLUMNS,
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set levels not seen in training, with the number of rows each would cause to be rejected."""
    records_df = _union_splits(*_read_exam_tables(spark, data_dir))
    unpivoted_df = unpivot_levels(
        records_df, EXAM_CATEGORICAL_COLUMNS, ["split_name", "row_id"]
    ).filter("level IS NOT NULL")
    levels_df = unpivoted_df.groupBy("column_name", "level").agg(
        *named_columns(
            trained="bool_or(split_name = 'train')",
            row_count="count(*)",
            first_row_id="min(row_id)",
        )
    )
    levels_df, metrics = materialize_with_metrics(
        levels_df, fitted_columns="collect_set(IF(trained, column_name, NULL))"
    )
    return levels_df.filter(
        ~levels_df.trained & levels_df.column_name.isin(metrics["fitted_columns"])
    ).drop("trained")


def run_saved_preprocessor(
    files_df: DataFrame, preprocessor_path: str, output_dir: str
) -> DataFrame:
    """Transform incoming exam files with a saved preprocessor, and report ``rejected_files`` and ``rejected_rows``."""
    spark = files_df.sparkSession
    table_spec = replace(EXAM_TEST, optional=("row_id", EXAM_TARGET))
    records_df = read_records(files_df, table_spec, [*table_spec.required, EXAM_TARGET])
    transformed_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            preprocessing.apply_preprocessor(
                Preprocessor.load(spark, preprocessor_path), records_df
            )
        ),
        lambda: write_rejected(
            rejected_files(files_df, table_spec),
            f"{output_dir}/rejected_files",
            "exam files",
        ),
    )
    accepted_df, rejected_df = preprocessing.split_accepted(transformed_df)
    write_rejected(
        rejected_df, f"{output_dir}/rejected_rows", "records with unseen levels"
    )
    return preprocessing.split_features_target(
        accepted_df, EXAM_TARGET, carry=["file_path"]
    )


def apply_saved_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preprocessor_path: str | None = None,
) -> DataFrame:
    """Transform new exam files into features with a saved preprocessor, without refitting it.

    If ``preprocessor_path`` is not given, a preprocessor is first fitted on the training table and saved.
    """
    resolved_dir = resolve_output_dir(spark, output_dir, "apply_saved_preprocessor")
    if preprocessor_path is None:
        fit_preprocessor(spark, data_dir, resolved_dir)
    files_df = load_files(spark, data_dir, EXAM_FILES)
    return run_saved_preprocessor(
        files_df, preprocessor_path or f"{resolved_dir}/preprocessor", resolved_dir
    )


def predict_math_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression on the sparse training features, score the test rows and report the RMSE."""
    train_df, test_df = _read_exam_tables(spark, data_dir)
    preprocessor = preprocessing.fit_preprocessor(
        train_df, EXAM_NUMERIC_COLUMNS, EXAM_CATEGORICAL_COLUMNS
    )
    transformed_df = preprocessing.apply_preprocessor(
        preprocessor, _union_splits(train_df, test_df), sparse=True
    )
    accepted_df, _ = preprocessing.split_accepted(transformed_df)
    features_df = preprocessing.stage_for_ml(
        preprocessing.split_features_target(
            accepted_df, EXAM_TARGET, carry=["split_name", "row_id"]
        )
    )
    train_features_df = features_df.filter(
        f"split_name = 'train' AND {EXAM_TARGET} IS NOT NULL"
    )
    test_features_df = features_df.filter("split_name = 'test'")
    target_mean, target_range = train_features_df.selectExpr(
        f"avg({EXAM_TARGET})", f"max({EXAM_TARGET}) - min({EXAM_TARGET})"
    ).first()
    if target_range and preprocessor.columns:
        estimator = LinearRegression(labelCol=EXAM_TARGET, regParam=_RIDGE_PENALTY)
        scored_df = (
            estimator.fit(train_features_df)
            .transform(test_features_df)
            .withColumnRenamed("prediction", "predicted")
        )
    else:
        scored_df = test_features_df.selectExpr(
            "*", f"double({literal(target_mean)}) AS predicted"
        ).filter("predicted IS NOT NULL")
    predictions_df, metrics = materialize_with_metrics(
        scored_df.select("row_id", EXAM_TARGET, "predicted"),
        test_rows="count(*)",
        test_rmse=f"sqrt(avg(pow(predicted - {EXAM_TARGET}, 2)))",
    )
    write_report(
        spark, resolve_output_dir(spark, output_dir, "predict_math_score"), metrics
    )
    return predictions_df
