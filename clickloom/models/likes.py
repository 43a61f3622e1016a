"""Prediction of whether a user who clicks a video also likes it on the same day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import is_action
from clickloom.functions.times import with_parsed_date
from clickloom.models.regression import fit_logistic
from clickloom.operators.joins import lookup_join
from clickloom.scratch import materialize

# Number of pseudo-observations that smooth user and video like rates towards the global rate.
PRIOR_PSEUDOCOUNT = 6

_ENTITY_KEYS = ("user_id", "video_id")


def like_probabilities(detail: DataFrame, trained_until: date) -> DataFrame:
    """Score each (date, user, video) clicked after `trained_until` and include its actual label.

    The model is a logistic regression on the user's and the video's like rates. Cold-start users
    and videos fall back to the global rate.
    """
    examples = materialize(
        with_parsed_date(detail)
        .filter(F.col("video_id").isNotNull() & is_action("click", "like"))
        .groupBy(
            "event_date",
            *_ENTITY_KEYS,
            (F.col("day") <= trained_until).alias("is_known"),
        )
        .agg(
            F.bool_or(is_action("click")).alias("clicked"),
            F.bool_or(is_action("like")).alias("liked"),
        )
        .filter("clicked")
    )
    train_df = examples.filter("is_known")
    total_likes, total_examples = train_df.agg(
        F.count_if("liked"), F.count("*")
    ).first()
    global_rate = (total_likes + 1) / (total_examples + 2)

    for key in _ENTITY_KEYS:
        entity_stats = train_df.groupBy(key).agg(
            F.count_if("liked").alias(f"{key}_likes"),
            F.count("*").alias(f"{key}_cases"),
        )
        examples = lookup_join(examples, entity_stats, [key], "left")

    features = [_leave_one_out_log_odds(key, global_rate) for key in _ENTITY_KEYS]
    probability = fit_logistic(examples.filter("is_known"), features, F.col("liked"))
    return examples.filter(~F.col("is_known")).select(
        "event_date", *_ENTITY_KEYS, "liked", probability.alias("probability")
    )


def _leave_one_out_log_odds(entity_key: str, global_rate: float) -> Column:
    """Return the entity's smoothed like log odds, excluding this row to avoid target leakage."""
    is_train = F.col("is_known")
    like_count = F.zeroifnull(f"{entity_key}_likes") - (is_train & F.col("liked")).cast(
        "int"
    )
    example_count = F.zeroifnull(f"{entity_key}_cases") - is_train.cast("int")
    rate = (like_count + PRIOR_PSEUDOCOUNT * global_rate) / (
        example_count + PRIOR_PSEUDOCOUNT
    )
    return F.log(rate / (1 - rate))
