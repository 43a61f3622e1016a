"""Linear models fitted with MLlib and returned as column expressions for scoring."""

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.vectors import weighted_sum
from clickloom.scratch import materialize

# A small ridge penalty keeps coefficients finite under collinearity or perfect separation.
RIDGE = 1e-4
# Log odds are clipped to this magnitude so that no probability is exactly 0 or 1.
MAX_LOG_ODDS = 12.0


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    otherwise: Column,
) -> Column:
    """Return the weighted least-squares prediction, or `otherwise` if `train_df` is empty."""
    estimator = LinearRegression(regParam=RIDGE, solver="normal", weightCol="weight")
    return _fit(estimator, train_df, features, label, weight, otherwise)


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability that `label` is true, or 0.5 if `train_df` is empty."""
    estimator = LogisticRegression(regParam=RIDGE)
    log_odds = _fit(
        estimator, train_df, features, label, weight=F.lit(1), otherwise=F.lit(0.0)
    )
    clipped = F.greatest(F.lit(-MAX_LOG_ODDS), F.least(F.lit(MAX_LOG_ODDS), log_odds))
    return 1 / (1 + F.exp(-clipped))


def _fit(
    estimator: Predictor,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    otherwise: Column,
) -> Column:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    columns = {"features": vector, "label": label.cast("double"), "weight": weight}
    assembled_df = materialize(train_df.select(*columns.values()).toDF(*columns))
    if assembled_df.isEmpty():
        return otherwise
    model = estimator.fit(assembled_df)
    return weighted_sum(features, model.coefficients.toArray()) + model.intercept
