"""Helpers for the rating scale of 0.5 to 5 stars in half-star increments."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, rint, when

MIN_RATING = 0.5
MAX_RATING = 5.0
MIDPOINT_RATING = (MIN_RATING + MAX_RATING) / 2
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Return true for the ten values on the rating scale and false otherwise, including for null and NaN."""
    rating = col(rating_col)
    half_stars = rating * 2
    return (
        rating.isNotNull()
        & rating.between(MIN_RATING, MAX_RATING)
        & (half_stars == rint(half_stars))
    )


def invalid_rating_reason(rating_col: str = "rating") -> Column:
    """Return the rejection reason ('null_rating' or 'off_scale'), or null if the rating is valid."""
    return when(isnull(rating_col), "null_rating").when(
        ~is_valid_rating(rating_col), "off_scale"
    )


def rating_count_metrics(rating_col: str = "rating") -> dict[str, Column]:
    """Return a count aggregate for each rating value, to be collected as metrics during a table write."""
    return {
        f"stars_{index}": count_if(col(rating_col) == rating)
        for index, rating in enumerate(RATING_SCALE)
    }


def rating_frequencies_from_metrics(metrics: Mapping[str, int]) -> Counter:
    """Convert :func:`rating_count_metrics` results to counts by rating, omitting zero counts."""
    return +Counter(
        {rating: metrics[f"stars_{index}"] for index, rating in enumerate(RATING_SCALE)}
    )


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the bounds of the rating scale."""
    too_low = prediction < MIN_RATING
    too_high = prediction > MAX_RATING
    return when(too_low, MIN_RATING).when(too_high, MAX_RATING).otherwise(prediction)


def prediction_to_rating(prediction: Column) -> Column:
    """Clip a prediction for display, falling back to the scale midpoint if it is null (no training data)."""
    return coalesce(clip_to_scale(prediction), lit(MIDPOINT_RATING))
