"""Dominant patterns of wet and dry periods, computed as principal components of the station-by-month matrix.

The matrix X stays distributed. Each pass multiplies X'X by a narrow block of vectors, and only that product,
one short row per month of the calendar, is collected to the driver. The components are extracted from the
block Krylov subspace of those products (Musco and Musco, 2015), which converges in a few passes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeflow.config import DEFAULT_CONFIG, Calendar
from gaugeflow.execution import materialize
from gaugeflow.functions.arrays import array_sum
from gaugeflow.models.anomalies import non_negative_series, with_anomalies
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DOUBLE, INT, record

_MODES_SCHEMA = record(mode_no=INT, explained_share=DOUBLE, pattern=ArrayType(DOUBLE))
_OVERSAMPLING_VECTORS = 29
_STATIONS_PER_BATCH = 1024

# An eigenvector has converged once its residual norm is below this fraction of its eigenvalue.
_TOLERANCE = 5e-3

# A mean square below this is just floating-point error from constant series.
_MIN_VARIANCE = 1e-24


def _multiply_gram_matrix(stations: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute X'X @ block, where each row of X holds a station's `anomalies` beginning at column `start`."""
    n_months, n_vectors = block.shape
    product_cols = [f"product_{index}" for index in range(n_vectors)]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(block)
        for batch in batches:
            for row_offset in range(0, len(batch), _STATIONS_PER_BATCH):
                starts, series = batch.slice(row_offset, _STATIONS_PER_BATCH).columns
                month_offsets = np.arange(n_months) - starts.to_numpy()[:, None]
                dense = np.zeros(month_offsets.shape)
                in_record = (month_offsets >= 0) & (
                    month_offsets < series.value_lengths().to_numpy()[:, None]
                )
                dense[in_record] = series.flatten().fill_null(0.0).to_numpy()
                product += dense.T @ (dense @ block)
        yield pa.record_batch(
            [np.arange(n_months), *product.T], ["month", *product_cols]
        )

    schema = ", ".join(["month long", *(f"{name} double" for name in product_cols)])
    partial_products_df = stations.select("start", "anomalies").mapInArrow(
        multiply_partition, schema
    )
    product_table = (
        partial_products_df.groupBy("month")
        .sum(*product_cols)
        .toArrow()
        .sort_by("month")
    )
    return np.column_stack(product_table.columns[1:])


def _compute_top_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top `count` eigenvalues and eigenvectors of a symmetric matrix using only matrix products."""
    basis = products = np.empty((size, 0))
    block = np.random.default_rng(0).standard_normal(
        (size, count + _OVERSAMPLING_VECTORS)
    )
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = multiply(np.ascontiguousarray(new_basis))
        basis, products = np.hstack([basis, new_basis]), np.hstack([products, block])
        eigenvalues, coefficients = (
            part[..., ::-1][..., :count] for part in np.linalg.eigh(basis.T @ products)
        )
        residuals = np.linalg.norm(
            products @ coefficients - basis @ coefficients * eigenvalues, axis=0
        )
        if basis.shape[1] == size or np.all(
            residuals <= _TOLERANCE * eigenvalues + 1e-12 * eigenvalues[0]
        ):
            return np.maximum(eigenvalues, 0), basis @ coefficients


def dominant_flow_modes(
    years: DataFrame,
    n_modes: int = 3,
    min_values: int = 120,
    calendar: Calendar = DEFAULT_CONFIG.calendar,
) -> DataFrame:
    """Return the leading modes, each with a unit-norm `pattern` over the calendar and its explained variance ratio.

    Missing months count as zero anomalies. Each pattern's sign is chosen so its largest-magnitude element is positive.
    """
    anomalies_df = with_anomalies(
        non_negative_series(years).filter(F.col("n_values") >= min_values)
    )
    sum_squares = array_sum(
        F.transform(F.array_compact("anomalies"), lambda anomaly: anomaly * anomaly)
    )
    start = (F.col("first_month") - calendar.first_month).alias("start")
    stations_df = materialize(
        anomalies_df.select(start, "anomalies", "n_values", sum_squares.alias("energy"))
    )
    total_ss, n_values = stations_df.agg(F.sum("energy"), F.sum("n_values")).first()
    modes = []
    if total_ss is not None and total_ss > _MIN_VARIANCE * n_values:
        variances, patterns = _compute_top_eigenpairs(
            partial(_multiply_gram_matrix, stations_df), calendar.n_months, n_modes
        )
        for mode_no, (variance, pattern) in enumerate(zip(variances, patterns.T), 1):
            modes.append(
                (
                    mode_no,
                    variance / total_ss,
                    pattern * np.sign(pattern[np.abs(pattern).argmax()]),
                )
            )
    return create_literal_df(years.sparkSession, modes, _MODES_SCHEMA)
