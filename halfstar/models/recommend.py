"""Top-k unrated movies per user under the movie and user effects model, without a user-movie cross join.

A user effect shifts all of a user's predictions equally, so all users share one global movie ranking, and a user's
recommendations are the lowest ranks that they have not rated. For most users these are found in a small candidate
list of top movies, which requires no shuffle of the ratings. The full ranking is computed and searched only for
users who have rated almost every candidate. The result is exact in both cases.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from halfstar.functions.sql import double
from halfstar.models.effects import EffectModel
from halfstar.operators.blocks import compute_num_blocks
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ranking import top_k, with_exclusive_cumsum
from halfstar.operators.summaries import COMPARISON_DECIMALS
from halfstar.session import ROWS_PER_TASK

CANDIDATES_PER_RECOMMENDATION = 20


def recommend_top_unrated(
    ratings: DataFrame, model: EffectModel, lam: float, k: int
) -> DataFrame:
    """Return up to ``k`` rows per user with ``place``, ``movie_id`` and ``prediction``, breaking ties by lowest id.

    ``ratings`` must be the model's training data.
    """
    users = model.effect_table("user", user_effect=lam)
    movies = model.effect_table("movie", movie_effect=lam)
    recommendations = select_top_unrated(
        ratings, users.drop("reviews"), movies, movie_effect_sort_order(), k
    )
    prediction = expr(
        f"{double(model.mean)} + movie_effect + user_effect AS prediction"
    )
    return recommendations.select("user_id", "place", "movie_id", prediction)


def movie_effect_sort_order() -> list[Column]:
    return [F.round("movie_effect", COMPARISON_DECIMALS).desc(), asc("movie_id")]


def select_top_unrated(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, order: list[Column], k: int
) -> DataFrame:
    """Return each user's top ``k`` unrated ``movies``, numbered by ``place``.

    ``order`` is shared by all users and must not produce ties.
    """
    if k < 1:
        raise ValueError(f"the number of picks must be at least 1, not {k}")
    num_candidates = k * CANDIDATES_PER_RECOMMENDATION
    ranked = Lookup.store(
        top_k(movies, order, num_candidates, place="rank"), "movie_id"
    )
    unrated_ranks = _find_unrated_candidate_ranks(ratings, ranked, num_candidates, k)
    if unrated_ranks.metrics["exhausted"]:
        unrated_ranks, ranked = _search_full_ranking(
            ratings, movies, order, unrated_ranks.frame, k
        )

    ranks = coalesce("ranks", sequence(lit(1), lit(k)))
    recommendations = attach(users, unrated_ranks).select(
        *users.columns, posexplode(ranks).alias("position", "rank")
    )
    recommendations = attach(recommendations, ranked.part(ranked.frame, "rank")).filter(
        isnotnull("movie_id")
    )
    return recommendations.select(
        *users.columns, (col("position") + 1).alias("place"), *movies.columns
    )


def unrated_pairs(pairs: DataFrame, ratings: DataFrame, num_ratings: int) -> DataFrame:
    """Return the distinct user-movie ``pairs`` that are absent from ``ratings``, which has ``num_ratings`` rows.

    Nearly all rated pairs are unique, so a hash table of them would grow with a task's input. Instead, pairs are
    deduplicated per Arrow batch and then sort-merge joined, with a partition count that scales with the row count.
    """
    keys = ["user_id", "movie_id"]
    num_partitions = compute_num_blocks(
        ratings.sparkSession, num_ratings, ROWS_PER_TASK
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(keys, use_threads=False).aggregate(
                []
            ).to_batches()

    def partition(df: DataFrame) -> DataFrame:
        return df.mapInArrow(deduplicate_batches, df.schema).repartition(
            num_partitions, *keys
        )

    return (
        partition(pairs.select(keys))
        .join(partition(ratings.select(keys)).hint("merge"), keys, "left_anti")
        .distinct()
    )


def _find_unrated_candidate_ranks(
    ratings: DataFrame, candidates: Lookup, num_candidates: int, k: int
) -> Lookup:
    """Find the first ``k`` unrated ``ranks`` per user who rated a candidate, flagging ``exhausted`` if fewer remain."""
    rated = attach(ratings, candidates).filter(isnotnull("rank"))
    unrated = array_except(sequence(lit(1), lit(num_candidates)), collect_set("rank"))
    unrated_ranks = rated.groupBy("user_id").agg(F.slice(unrated, 1, k).alias("ranks"))
    unrated_ranks = unrated_ranks.withColumn("exhausted", size("ranks") < k)
    return Lookup.store(unrated_ranks, "user_id", exhausted=count_if("exhausted"))


def _search_full_ranking(
    ratings: DataFrame,
    movies: DataFrame,
    order: list[Column],
    unrated_ranks: DataFrame,
    k: int,
) -> tuple[Lookup, Lookup]:
    """Return the unrated ranks, recomputed for exhausted users, and the ranked movies that may be recommended."""
    ranking = with_exclusive_cumsum(movies, order, lit(1), "rank").withColumn(
        "rank", col("rank") + 1
    )
    exhausted = Lookup.measure(
        unrated_ranks.filter("exhausted").drop("ranks"), "user_id"
    )
    rated = attach(
        attach(ratings, exhausted).filter("exhausted"),
        Lookup.measure(ranking, "movie_id"),
    )
    all_ranks = (
        unrated_ranks.filter("NOT exhausted")
        .drop("exhausted")
        .unionByName(_lowest_missing_ranks(rated, k))
    )
    all_ranks = Lookup.store(all_ranks, "user_id")

    needed_ranks = all_ranks.frame.select(explode("ranks").alias("rank")).union(
        movies.sparkSession.range(1, k + 1)
    )
    return all_ranks, Lookup.store(
        ranking.join(needed_ranks.distinct(), "rank", "left_semi"), "movie_id"
    )


def _lowest_missing_ranks(rated: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` lowest missing ``ranks`` for each user in ``rated``, in ascending order.

    Each such rank is either in the global top ``k`` or at most ``k`` positions after a rated one.
    """
    candidate_ranks = expr(f"concat(sequence(1L, {k}), sequence(rank, rank + {k}))")
    unrated = (
        rated.select("user_id", "rank", explode(candidate_ranks).alias("candidate"))
        .groupBy("user_id", "candidate")
        .agg(bool_or(col("candidate") == col("rank")).alias("is_seen"))
        .filter("NOT is_seen")
    )
    # Spark applies a row-number limit within each task before the shuffle, which limits skew from high-volume users.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("candidate"))
    top_unrated = unrated.withColumn("place", row_number).filter(col("place") <= k)
    return top_unrated.groupBy("user_id").agg(
        sort_array(collect_list("candidate")).alias("ranks")
    )
