"""Incremental updates to stored tables. All updates are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from halfstar.functions.stars import is_valid_rating
from halfstar.models.fitting import fit_effects
from halfstar.models.ladder import DEFAULT_LAMBDA, MOVIE_AND_USER_STAGES
from halfstar.operators.summaries import labelled_union, totals_by
from halfstar.sources import delimited
from halfstar.sources.incremental import INITIAL_LOAD, IncrementalTables
from halfstar.sources.outputs import OutputFolder, Release
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.tables import MOVIE_COLUMNS, read_table, read_valid_ratings


def merge_catalogue(target: OutputFolder, lines: DataFrame) -> DataFrame:
    """Upsert a catalogue file into the 'movies' table; lines without an id go to 'quarantine'. No rows are deleted.

    The ``change`` column marks each movie as 'inserted', 'updated' or 'unchanged' by this merge.
    """
    attributes = struct("title", "genres")
    existing = target.table("movies").select("movie_id", attributes.alias("stored"))
    incoming = delimited.get_latest_movies(lines).select(
        "movie_id", attributes.alias("delivered")
    )
    change_type = when(isnull("stored"), "inserted").when(
        col("delivered") != col("stored"), "updated"
    )
    merged = existing.join(incoming, "movie_id", "full").withColumn(
        "entry", coalesce("delivered", "stored")
    )
    merged = materialise(
        merged.select(
            "movie_id", "entry.*", change_type.otherwise("unchanged").alias("change")
        )
    ).frame
    tables = {
        "movies": merged.select(*MOVIE_COLUMNS),
        "changes": merged.filter(col("change") != "unchanged"),
        "quarantine": delimited.rejected_movie_lines(lines),
    }
    target.publish(tables)
    return merged


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming catalogue into the stored movie table, seeding it from 'movies' on the first run."""
    target = OutputFolder.for_job(spark, "upsert_catalogue", output_dir)
    if target.latest() is None:
        target.publish({"movies": read_table(spark, data_dir, "movies")})
    return merge_catalogue(target, read_table(spark, data_dir, "movie_lines"))


class IncrementalEffectState:
    """Persistent state for refreshing the movie and user effects without rereading the rating history.

    New ratings shift the global mean and therefore every effect. A user's effect depends on which movies they
    rated, so matching a full refit requires at least a count and a sum per (user, movie) pair. The state stores
    these aggregates for the history, plus the events applied since, which are used to deduplicate redeliveries.
    """

    def __init__(self, folder: OutputFolder):
        self._tables = IncrementalTables(folder)

    def exists(self) -> bool:
        return self._tables.holds(INITIAL_LOAD)

    def initialise(self, ratings: DataFrame) -> None:
        """Aggregate the rating history by user and movie and store it as the initial load."""
        self._tables.add(
            INITIAL_LOAD, {"history": totals_by(ratings, "user_id", "movie_id")}
        )

    def apply(self, feed: DataFrame) -> None:
        """Append the feed's valid events, skipping duplicates and events that were already applied."""
        events = (
            feed.filter(is_valid_rating())
            .select("event_id", "user_id", "movie_id", "rating")
            .distinct()
        )
        last_batch = self._tables.last_batch()
        if last_batch > INITIAL_LOAD:
            events = events.join(self._tables.table("events"), "event_id", "left_anti")
        self._tables.add(last_batch + 1, {"events": events})

    def publish_effects(self, folder: OutputFolder, lam: float) -> Release:
        """Refit and publish the 'movie' and 'user' effects. ``new_reviews`` counts the ``reviews`` from the feed."""
        events = self._tables.table("events")
        increments = events.selectExpr(
            "user_id", "movie_id", "1L AS reviews", "rating AS total"
        )
        pair_totals = self._tables.table("history").unionByName(increments)
        model = fit_effects(
            pair_totals, MOVIE_AND_USER_STAGES, [lam], score="total", weight="reviews"
        )
        tables = {}
        for stage in MOVIE_AND_USER_STAGES:
            new_review_counts = events.groupBy(stage.key).count()
            effects = model.effect_table(stage.name, effect=lam).join(
                new_review_counts, stage.key, "left"
            )
            tables[stage.name] = effects.selectExpr(
                f"{stage.key} AS id",
                "reviews",
                "coalesce(count, 0) AS new_reviews",
                "effect",
            )
        return folder.publish(tables, mu=model.mean, regularisation=lam)


@scratch_scope()
def refresh_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Update the stored movie and user effects from the feed. Only the first run reads the rating history."""
    folder = OutputFolder.for_job(spark, "refresh_effects", output_dir)
    state = IncrementalEffectState(folder.subfolder("state"))
    if not state.exists():
        state.initialise(read_valid_ratings(spark, data_dir))
    state.apply(read_table(spark, data_dir, "rating_feed"))
    release = state.publish_effects(folder.subfolder("effects"), lam)
    effects = labelled_union(
        {stage.name: release.table(stage.name) for stage in MOVIE_AND_USER_STAGES},
        "stage",
    )
    return effects.select("stage", "id", "reviews", "new_reviews", "effect")
