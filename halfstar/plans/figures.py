"""Plot data for the study's figures, in a single long-format table usable by any charting tool.

Each figure is identified by a ``dimension`` and a ``measure``:

    rating            reviews                 frequency of each rating value
    movie, user       members, mean_rating    histogram of review counts, and mean rating by review count
    genre             reviews, mean_rating
    time dimensions   reviews, mean_rating
    model_2 to 5      rmse                    test error at each lambda

Each row belongs to a ``layer`` of its figure, with coordinates in ``x`` (``label`` for genres) and ``y``:

    bars, points      observed values; ``members`` counts the movies or users with the same coordinates
    trend             smoothed trend line, with its 95% confidence band from ``y_low`` to ``y_high``
    mean_line         macro average at ``y``; for the rating distribution, the global mean at ``x``
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from halfstar.operators.smoothing import trend_bands
from halfstar.operators.summaries import (
    log_histogram,
    macro_average,
    roll_up,
    aggregate_by_group_size,
    with_mean,
)
from halfstar.plans.dimensions import TIME_DIMENSIONS, group_value
from halfstar.plans.trends import (
    MEMBER_DIMENSIONS,
    TIME_SERIES_KEYS,
    fit_popularity_splines,
    build_time_series,
)

LAYER_VALUE_COLUMNS = {
    "x": "double",
    "label": "string",
    "y": "double",
    "y_low": "double",
    "y_high": "double",
    "members": "bigint",
}


def build_figure_layers(totals: DataFrame) -> DataFrame:
    """Build all layers of the exploratory figures.

    ``totals`` is the materialised output of :func:`~halfstar.plans.dimensions.aggregate_by_dimensions`.
    Groups with a null key, such as ratings with an unknown year, cannot be plotted and are excluded.
    """

    def filter_totals(*dimensions: str) -> DataFrame:
        return totals.filter(
            col("dimension").isin(*dimensions) & group_value().isNotNull()
        )

    macro_means = macro_average(
        filter_totals(*MEMBER_DIMENSIONS, "genre", *TIME_DIMENSIONS), "dimension"
    )
    genre_metrics = with_mean(filter_totals("genre")).unpivot(
        ["dimension", "text"], ["reviews", "mean_rating"], "measure", "value"
    )
    layers = [
        *_build_rating_layers(filter_totals("rating")),
        *_build_popularity_layers(filter_totals(*MEMBER_DIMENSIONS)),
        _build_layer(genre_metrics, col("measure"), "bars", label="text", y="value"),
        *_build_time_layers(filter_totals(*TIME_DIMENSIONS)),
        _build_layer(macro_means, lit("mean_rating"), "mean_line", y="macro_mean"),
    ]
    return reduce(DataFrame.unionByName, layers)


def build_tuning_layers(curves: DataFrame) -> DataFrame:
    """Build the layers that plot test error against lambda, from the ``rmse`` per ``model`` and ``lambda``."""
    labelled_curves = curves.withColumn(
        "dimension", concat_ws("_", lit("model"), "model")
    )
    return _build_layer(labelled_curves, lit("rmse"), "points", x="`lambda`", y="rmse")


def _build_rating_layers(totals: DataFrame) -> list[DataFrame]:
    return [
        _build_layer(totals, lit("reviews"), "bars", x="text", y="reviews"),
        _build_layer(
            with_mean(roll_up(totals, "dimension")),
            lit("reviews"),
            "mean_line",
            x="mean_rating",
        ),
    ]


def _build_popularity_layers(totals: DataFrame) -> list[DataFrame]:
    totals_by_size = aggregate_by_group_size(totals, "dimension")
    points = (
        with_mean(totals)
        .groupBy("dimension", "reviews", "mean_rating")
        .agg(count("*").alias("members"))
    )
    splines = fit_popularity_splines(totals_by_size)
    return [
        _build_layer(
            log_histogram(totals_by_size, "dimension"),
            lit("members"),
            "bars",
            x="centre_reviews",
            y="members",
        ),
        _build_layer(
            points,
            lit("mean_rating"),
            "points",
            x="reviews",
            y="mean_rating",
            members="members",
        ),
        _build_layer(
            splines,
            lit("mean_rating"),
            "trend",
            x="reviews",
            y="fit",
            y_low="band_lower",
            y_high="band_upper",
        ),
    ]


def _build_time_layers(totals: DataFrame) -> list[DataFrame]:
    points = build_time_series(totals)
    bands = trend_bands(points, TIME_SERIES_KEYS, "period", "value")
    return [
        _build_layer(points, col("measure"), "points", x="period", y="value"),
        _build_layer(
            bands,
            col("measure"),
            "trend",
            x="x",
            y="fit",
            y_low="fit - half_width",
            y_high="fit + half_width",
        ),
    ]


def _build_layer(df: DataFrame, measure: Column, layer: str, **exprs: str) -> DataFrame:
    """Project ``df`` to the layer schema; ``exprs`` maps ``LAYER_VALUE_COLUMNS`` names to SQL, defaulting to null."""
    columns = (
        expr(exprs.get(name, "NULL")).try_cast(dtype).alias(name)
        for name, dtype in LAYER_VALUE_COLUMNS.items()
    )
    return df.select(
        "dimension", measure.alias("measure"), lit(layer).alias("layer"), *columns
    )
