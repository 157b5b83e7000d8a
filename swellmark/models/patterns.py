"""Principal component analysis (PCA) of the core weather fields across all stations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.functions.fields import (
    AIR_PRESSURE,
    AIR_TEMPERATURE,
    SEA_TEMPERATURE,
    WIND_GUST,
    WIND_SPEED,
)
from swellmark.functions.statistics import span
from swellmark.operators.readings import pivot_fields

CORE_FIELDS = (WIND_SPEED, WIND_GUST, AIR_PRESSURE, AIR_TEMPERATURE, SEA_TEMPERATURE)
SCHEMA = "component_no int, field_name string, n_samples bigint, loading double, variance_share double"


def principal_components(
    good_readings: DataFrame, fields: Sequence[str] = CORE_FIELDS
) -> DataFrame:
    """Run PCA on the fields' correlation matrix, using only timestamps at which a station has every field.

    Covariances are computed in one aggregation, and only that small matrix is collected to the driver.
    The result is empty if any field is constant.
    """
    columns = {f"field_{index}": field for index, field in enumerate(fields)}
    samples = pivot_fields(good_readings, ["station", "ts"], **columns).dropna()
    covariances = [
        F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
    ]
    min_span = F.array_min(F.array(*[span(F.col(column)) for column in columns]))
    n_samples, all_fields_vary, *upper_triangle = samples.agg(
        F.count("*"), min_span > 0, *covariances
    ).first()
    if not all_fields_vary:
        return good_readings.sparkSession.createDataFrame([], SCHEMA)

    covariance = np.zeros((len(fields), len(fields)))
    covariance[np.triu_indices(len(fields))] = upper_triangle
    stddevs = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    rows = []
    for component_no, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
    ):
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        variance_share = max(float(eigenvalue), 0.0) / len(fields)
        rows += [
            (component_no, field, n_samples, float(loading), variance_share)
            for field, loading in zip(fields, loadings)
        ]
    return good_readings.sparkSession.createDataFrame(rows, SCHEMA)
