"""A series effect fitted before the movie effect, so that a sequel with few ratings benefits from its series.

A movie's series effect is the regularised mean deviation from the global mean of the ratings of the *other* movies in
its series. The movie effect is fitted on the residual, so regularisation shrinks a movie towards its series instead
of the global mean. If no other movie in the series has ratings, the movie effect is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from halfstar.functions.catalogue import series_name
from halfstar.models.effects import EffectModel
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import materialise


def series_shifts(movies: DataFrame, model: EffectModel, lam: float) -> Lookup:
    """Compute the prediction offset ``series_shift`` for each catalogue movie that shares its series with another.

    The offset is the series effect times the movie's shrinkage factor, which is 1 for an unrated movie and close to
    0 for a movie with many ratings.
    """
    with_series = movies.select("movie_id", series_name().alias("series")).filter(
        isnotnull("series")
    )
    effects = with_series.join(
        model.effect_table("movie", effect=lam), "movie_id", "left"
    ).fillna(0, ["reviews", "effect"])
    per_movie = materialise(
        effects.withColumn("deviation", col("effect") * (col("reviews") + lam))
    ).frame
    per_series = per_movie.groupBy("series").agg(
        count("*").alias("parts"),
        F.sum("reviews").alias("all_reviews"),
        F.sum("deviation").alias("all_deviation"),
    )
    members = attach(
        per_movie, Lookup.store(per_series.filter("parts > 1"), "series")
    ).filter(isnotnull("parts"))

    reviews = col("reviews")
    other_reviews = col("all_reviews") - col("reviews")
    effect = when(
        other_reviews > 0,
        (col("all_deviation") - col("deviation")) / (other_reviews + lam),
    ).otherwise(0.0)
    shrinkage = when(reviews > 0, lam / (reviews + lam)).otherwise(1.0)
    return Lookup.store(
        members.select("movie_id", (effect * shrinkage).alias("series_shift")),
        "movie_id",
    )
