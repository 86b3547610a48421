import os

import numpy as np
import pytest

from halfstar.plans import sketches
from halfstar.plans.common_sql import ENRICHED_RATINGS, UNNEST_GENRES
from tests.support import run_sql


@pytest.fixture(params=["odd", "larger", "empty"])
def data_dir(request, odd_dir, empty_dir):
    larger_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {"odd": odd_dir, "larger": larger_dir, "empty": empty_dir}[request.param]


def test_approx_dataset_profile_is_within_tolerance(spark, data_dir):
    [exact] = run_sql(
        f"""SELECT count(*) AS reviews, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
                   count(DISTINCT (user_id, movie_id)) AS pairs, count(DISTINCT genres) AS genre_combinations
            FROM {ENRICHED_RATINGS}""",
        data_dir,
    ).to_pylist()
    [estimate] = sketches.approx_dataset_profile(spark, data_dir).collect()
    assert estimate.reviews == exact["reviews"]
    assert estimate.asDict() == pytest.approx(exact, rel=0.03)


def test_approx_genre_reach_is_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT genre, period, count(*) AS reviews, count(DISTINCT user_id) AS users
            FROM (SELECT *, unnest([coalesce(CAST(review_year AS VARCHAR), 'unknown'), 'all']) AS period
                  FROM (SELECT *, {UNNEST_GENRES} AS genre FROM {ENRICHED_RATINGS}))
            GROUP BY genre, period""",
        data_dir,
    ).to_pylist()
    estimates = {
        row[:3]: row.users
        for row in sketches.approx_genre_reach(spark, data_dir).collect()
    }
    expected = {
        (row["genre"], row["period"], row["reviews"]): row["users"] for row in exact
    }
    assert estimates == pytest.approx(expected, rel=0.03)
