import numpy as np
import pytest

from halfstar.models.ladder import LAMBDA_GRID
from halfstar.plans import exploration_sql, study_sql, trends_sql
from halfstar.plans.dimensions import TIME_DIMENSIONS, aggregate_by_dimensions
from halfstar.plans.figures import build_figure_layers
from halfstar.plans.study import REPORT_DIMENSIONS, study_figures
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import read_ratings_and_movies
from tests.support import run_sql, read_valid_rows


def collect_figure_layers(spark, data_dir):
    totals = aggregate_by_dimensions(
        *read_ratings_and_movies(spark, data_dir), REPORT_DIMENSIONS
    )
    return build_figure_layers(materialise(totals).frame).toPandas()


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return collect_figure_layers(spark, odd_dir)


def test_all_figures_have_expected_layers(layers):
    expected = {
        ("rating", "reviews"): {"bars", "mean_line"},
        ("genre", "reviews"): {"bars"},
        ("genre", "mean_rating"): {"bars", "mean_line"},
        **{(name, "members"): {"bars"} for name in ("movie", "user")},
        **{(name, "reviews"): {"points", "trend"} for name in TIME_DIMENSIONS},
        **{
            (name, "mean_rating"): {"points", "trend", "mean_line"}
            for name in ("movie", "user", *TIME_DIMENSIONS)
        },
    }
    assert layers.groupby(["dimension", "measure"]).layer.agg(set).to_dict() == expected


def test_bars_account_for_every_rating_movie_and_user(layers, odd_dir):
    ratings = read_valid_rows(odd_dir)
    bars = layers[layers.layer == "bars"].set_index("dimension")
    assert (
        bars.loc["rating"].set_index("x").y.to_dict()
        == ratings.rating.value_counts().to_dict()
    )
    assert [bars.y["movie"].sum(), bars.y["user"].sum()] == [
        ratings.movie_id.nunique(),
        ratings.user_id.nunique(),
    ]
    genres = (
        run_sql(exploration_sql.GENRE_OVERVIEW, odd_dir)
        .to_pandas()
        .dropna()
        .set_index("genre")
        .sort_index()
    )
    genre_bars = bars.loc["genre"].pivot(index="label", columns="measure", values="y")
    np.testing.assert_allclose(genre_bars, genres[genre_bars.columns])


def test_mean_lines_match_macro_means(layers, odd_dir):
    lines = layers[layers.layer == "mean_line"].set_index("dimension")
    means = (
        run_sql(exploration_sql.MACRO_MEANS, odd_dir)
        .to_pandas()
        .set_index("dimension")
        .drop("genres")
    )
    assert lines.y.dropna().to_dict() == pytest.approx(means.macro_mean.to_dict())
    assert lines.x["rating"] == pytest.approx(means.overall_mean.iloc[0])


def test_trends_match_local_regression_and_lie_within_confidence_bands(layers, odd_dir):
    sort_keys = ["dimension", "measure", "x"]
    trends = layers[layers.layer == "trend"].sort_values(sort_keys)
    assert ((trends.y_low < trends.y) & (trends.y < trends.y_high)).all()
    expected = (
        run_sql(trends_sql.TIME_TREND_CURVES, odd_dir)
        .to_pandas()
        .sort_values(sort_keys)
    )
    np.testing.assert_allclose(
        trends[trends.dimension.isin(TIME_DIMENSIONS)][["x", "y"]],
        expected[["x", "fit"]],
    )


def test_study_figures_cover_train_test_data_and_tuning_curves(spark, sample_dir):
    figures = study_figures(spark, sample_dir).toPandas()
    train_test_df = (
        run_sql(study_sql.PREPARE_STUDY_SETS, sample_dir)
        .to_pandas()
        .query("subset != 'validation'")
    )
    bars = figures.query("dimension == 'rating' and layer == 'bars'")
    assert (
        bars.set_index("x").y.to_dict() == train_test_df.rating.value_counts().to_dict()
    )
    points = figures[figures.layer == "points"].set_index("dimension")
    for entity in ("movie", "user"):
        entity_stats = train_test_df.groupby(f"{entity}_id").rating.agg(
            ["size", "mean"]
        )
        assert (
            points.loc[entity].set_index(["x", "y"]).members.to_dict()
            == entity_stats.value_counts().to_dict()
        )
        assert (points.y[entity].min(), points.y[entity].max()) == (
            entity_stats["mean"].min(),
            entity_stats["mean"].max(),
        )

    leaderboard = (
        run_sql(study_sql.FULL_STUDY, sample_dir).to_pandas().query("model > 1")
    )
    assert len(leaderboard) == 8
    for model, lam, test_rmse in zip(
        leaderboard.model, leaderboard["lambda"], leaderboard.test_rmse
    ):
        curve = points.loc[f"model_{model}"].set_index("x").y
        assert sorted(curve.index) == list(LAMBDA_GRID) and curve[lam] == pytest.approx(
            test_rmse
        )


def test_empty_input_produces_no_figures(spark, empty_dir):
    assert collect_figure_layers(spark, empty_dir).empty
