"""PCA whitening of embeddings: centre them, project onto the principal components and scale to unit variance.

Vectors are deduplicated before fitting, so heavily duplicated documents cannot bias the model. Tasks centre their
vectors before multiplying them, which keeps the scatter matrix accurate even when the mean is far from zero. Only
that matrix (dimension x dimension) is collected to the driver, where ``eigen`` decomposes it. The projection is
broadcast, so rows are whitened without a shuffle.

A vector is *valid* if it is not null or empty and has only finite entries below 1e100. If lengths differ, only
vectors of the most common length are fitted and whitened, with ties going to the shortest length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from spendcast.functions.arrays import let
from spendcast.functions.sql import identifier, literals, named_columns
from spendcast.llm import eigen
from spendcast.llm.batches import sizes_to_offsets, limit_arrow_batch_size
from spendcast.llm.columns import restore_original_columns, nest_original_columns
from spendcast.session import broadcast_with_code
from spendcast.sources.staging import materialize

# Larger entries could overflow the sum of squares.
_MAX_ABS_ENTRY = 1e100
_MAX_QUANTISED_VALUE = 2**62
_INTEGER_VECTOR_TYPES = (
    "array<tinyint>",
    "array<smallint>",
    "array<int>",
    "array<bigint>",
)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors.

    ``sums`` holds the per-dimension sums, which are exact for integer vectors. The mean is ``centre + remainder``:
    a double plus its rounding error. ``components`` holds the unit eigenvectors as rows, and ``variances`` their
    eigenvalues in descending order, using the population covariance. ``identity_error`` is the maximum absolute
    difference between the whitened training vectors' covariance and the identity, computed in a separate pass.
    """

    count: int
    sums: tuple[int | float, ...]
    centre: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (
            (vectors - self.centre - self.remainder)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def quantise(
    df: DataFrame, steps_per_unit: int, zero_point: int = 0, column: str = "embedding"
) -> DataFrame:
    """Replace each entry with the integer ``floor(steps_per_unit * entry) + zero_point``.

    Vectors that differ only by noise are then deduplicated during fitting. Invalid vectors, and vectors whose
    quantised values would overflow, become null.
    """
    scaled_expr = f"transform(original.{identifier(column)}, entry -> {steps_per_unit} * double(entry))"
    floored_expr = f"transform(scaled, entry -> floor(entry) + {zero_point})"
    quantised_expr = let(
        f"IF({_is_valid_vector('scaled', _MAX_QUANTISED_VALUE)}, {floored_expr}, NULL)",
        scaled=scaled_expr,
    )
    # Using a generator stops the optimiser from inlining the expression into every downstream filter.
    quantised_df = nest_original_columns(df).selectExpr(
        "original", f"explode_outer(array({quantised_expr})) AS quantised"
    )
    return restore_original_columns(quantised_df, **{column.lower(): "quantised"})


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on the distinct valid vectors, keeping up to ``components`` principal components.

    Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct vectors yield no
    components. Repeated eigenvalues get an arbitrary orthogonal basis of their eigenspace, shared by all rows.
    """
    vectors_df = df.select(*named_columns(vector=identifier(column))).filter(
        _is_valid_vector("vector")
    )
    distinct_df = materialize(vectors_df.distinct())
    dimension = distinct_df.selectExpr("mode(size(vector), true)").first()[0] or 0
    training_df = distinct_df.filter(f"size(vector) = {dimension}")
    count, sums = _compute_count_and_sums(training_df)
    centre = np.array([total / count for total in sums])
    remainder, covariance = _compute_moments(training_df, centre)
    variances, eigenvectors = eigen.eigendecompose(covariance)
    model = WhiteningModel(
        count,
        sums,
        centre,
        remainder,
        eigenvectors[:components],
        variances[:components],
        covariance.trace(),
    )

    whitened_df = whiten(training_df, model, "vector").selectExpr("whitened AS vector")
    _, whitened_cov = _compute_moments(whitened_df, np.zeros(len(model.variances)))
    return replace(
        model,
        identity_error=float(
            np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0)
        ),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array with one value per component to every row, including duplicates.

    It is null where the vector is invalid or its length does not match the model's input dimension.
    """
    get_model = broadcast_with_code(df.sparkSession, model)
    dimension = len(model.centre)

    @arrow_udf("ARRAY<DOUBLE>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = get_model()
        for vectors in batches:
            projected = local_model.transform(_to_matrix(vectors, dimension))
            sizes = (
                vectors.is_valid().to_numpy(zero_copy_only=False) * projected.shape[1]
            )
            offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, projected.ravel(), mask=vectors.is_null()
            )

    vector = f"original.{identifier(column)}"
    valid_vector = expr(
        f"IF({_is_valid_vector(vector)} AND size({vector}) = {dimension}, {vector}, NULL)"
    )
    return restore_original_columns(
        nest_original_columns(df).withColumn("whitened", project(valid_vector)),
        whitened="whitened",
    )


def scaled_squared_distance(vector: str, model: WhiteningModel) -> str:
    """Return SQL for an integer vector's squared distance from the mean, multiplied by the squared count.

    This is an exact outlier score. It is null on 64-bit overflow.
    """
    sums_expr = f"try_cast(array({literals(model.sums)}) AS ARRAY<BIGINT>)"
    deviations_expr = f"zip_with({vector}, {sums_expr}, (entry, total) -> try_subtract(try_multiply({model.count}L, entry), total))"
    return f"aggregate({deviations_expr}, 0L, (squares, gap) -> try_add(squares, try_multiply(gap, gap)))"


def _is_valid_vector(vector: str, bound: float = _MAX_ABS_ENTRY) -> str:
    """Return a SQL predicate that checks whether a vector is valid.

    Relies on Spark sorting NaN above all numbers, and on ``array_contains`` returning null when the value is
    absent and the array has a null entry.
    """
    within_bounds = (
        f"array_max({vector}) < {bound:e}D AND array_min({vector}) > {-bound:e}D"
    )
    return f"coalesce({within_bounds} AND NOT array_contains({vector}, double('inf')), false)"


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _compute_count_and_sums(
    vectors_df: DataFrame,
) -> tuple[int, tuple[int | float, ...]]:
    sql_type, python_type = (
        ("DECIMAL(28,0)", int)
        if dict(vectors_df.dtypes)["vector"] in _INTEGER_VECTOR_TYPES
        else ("DOUBLE", float)
    )
    by_position = vectors_df.selectExpr("posexplode(vector) AS (place, entry)").groupBy(
        "place"
    )
    stats = sorted(
        by_position.agg(
            *named_columns(vectors="count(*)", total=f"sum(CAST(entry AS {sql_type}))")
        ).collect()
    )
    return stats[0].vectors if stats else 0, tuple(
        python_type(row.total) for row in stats
    )


def _compute_moments(
    vectors_df: DataFrame, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean's offset from ``centre`` and the covariance matrix. ``centre`` must be close to the mean.

    Appending a column of ones lets the same matrix product also yield the count and the sums of the centred
    vectors. Each task emits the upper triangle of its product, and the partial results are summed element-wise.
    """
    dimension = len(centre)
    if not dimension:
        return centre, np.zeros((0, 0))

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            centred = np.column_stack(
                (_to_matrix(batch["vector"], dimension) - centre, np.ones(len(batch)))
            )
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "total": scatter.ravel()[flat_indices]}
        )

    partials_df = vectors_df.mapInArrow(
        compute_partial_scatter, "cell BIGINT, total DOUBLE"
    )
    with limit_arrow_batch_size(vectors_df.sparkSession):
        totals = (
            partials_df.groupBy("cell")
            .agg(*named_columns(total="sum(total)"))
            .toArrow()
        )
    scatter = np.zeros((dimension + 1, dimension + 1))
    scatter.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    moments = (scatter + np.triu(scatter, 1).T) / scatter[-1, -1]
    remainder = moments[-1, :-1]
    return remainder, moments[:-1, :-1] - np.outer(remainder, remainder)
