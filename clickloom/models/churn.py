"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import with_parsed_date
from clickloom.models.regression import fit_logistic

CHURN_WINDOW_DAYS = 14


def churn_scores(
    detail: DataFrame, as_of: date, span: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Predict churn over the next `span` days for users active in the `span` days up to `as_of`.

    The model is trained on the previous window, whose labels are known by `as_of`. Features use
    distinct active days, so duplicate loads and click floods do not affect them. The `churned`
    output column is the outcome observed after `as_of` and is never a model input.
    """
    user_days = with_parsed_date(detail).select("user_id", "day").distinct()
    recency = F.col("days_idle") / span
    frequency = F.log("active_days")
    # Interaction term: inactivity is a stronger signal for a daily user than for an occasional one.
    features = [recency, frequency, recency * frequency, F.log1p("recent_days")]
    train_df = _build_churn_examples(user_days, as_of - timedelta(days=span), span)
    probability = fit_logistic(train_df, features, F.col("churned"))
    return _build_churn_examples(user_days, as_of, span).select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _build_churn_examples(user_days: DataFrame, as_of: date, span: int) -> DataFrame:
    """Build user features from the window ending at `as_of` and churn labels from the next one."""
    days_ago = F.datediff(F.lit(as_of), "day")
    return (
        user_days.filter(days_ago.between(-span, span - 1))
        .groupBy("user_id")
        .agg(
            F.min(F.when(days_ago >= 0, days_ago)).alias("days_idle"),
            F.count_if(days_ago >= 0).alias("active_days"),
            F.count_if((days_ago >= 0) & (days_ago < span / 2)).alias("recent_days"),
            (F.min(days_ago) >= 0).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
