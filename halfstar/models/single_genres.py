"""Effects fitted per individual genre, so that rare or unseen genre combinations still get an effect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, explode, expr, lit

from halfstar.functions.catalogue import distinct_genres
from halfstar.functions.sql import double
from halfstar.models.effects import EffectModel
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.summaries import roll_up, totals_by


def fit_single_genres(
    ratings: DataFrame, movies: DataFrame, model: EffectModel, lam: float
) -> Lookup:
    """Compute ``genre_effect``, the mean of its genres' effects, for each catalogue movie with genres, rated or not.

    A genre's effect is the regularised mean residual of the movie and user ``model`` over that genre's ratings, or
    0 if it has none. Only user effects are joined to the ratings; all other joins run on one row per movie.
    """
    residuals = attach(ratings, model.stage("user").table)
    residuals = residuals.withColumn(
        "residual", expr(f"rating - {double(model.mean)}") - model.effect("user", lam)
    )
    per_movie = (
        totals_by(residuals, "movie_id", score="residual")
        .join(model.effect_table("movie", movie_effect=lam).drop("reviews"), "movie_id")
        .join(movies, "movie_id")
        .withColumn("total", expr("total - reviews * movie_effect"))
    )
    genre = explode(distinct_genres()).alias("genre")
    per_genre = roll_up(per_movie.select("reviews", "total", genre), "genre")
    effects = per_genre.select(
        "genre", (col("total") / (col("reviews") + lam)).alias("effect")
    )
    movie_genres = attach(
        movies.select("movie_id", genre), Lookup.store(effects, "genre")
    )
    mean_effects = movie_genres.groupBy("movie_id").agg(
        avg(coalesce("effect", lit(0.0))).alias("genre_effect")
    )
    return Lookup.store(mean_effects, "movie_id")
