"""Rating facts: ratings enriched with catalogue columns and time keys.

The catalogue may carry exact copies of a row and, for a few ids, a second
title. One row per movie is chosen by a total order (smallest title in code
point order with nulls last, then smallest genres), so the facts never depend
on which copy a task happens to see first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import epoch_to_timestamp, nearest_week, release_year
from ratecraft.operators.joins import measured_broadcast
from ratecraft.operators.splits import COPY_COLUMN, numbered_copies

FACT_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "title",
    "genres",
    "release_year",
    "rated_at",
    "week",
]

# A catalogue this small (after choosing one row per id) is broadcast to the
# rating scan; a larger one is joined by a shuffle on movie_id, where adaptive
# execution splits the partition of a hot movie.
CATALOGUE_BROADCAST_ROWS = 1_000_000
CATALOGUE_BROADCAST_BYTES = 128 * 1024 * 1024


def choose_titles(movies: DataFrame) -> DataFrame:
    """One catalogue row per movie_id: the smallest title (nulls last), then genres.

    A partial aggregate per task, then one shuffle on movie_id.
    """
    best = F.min(
        F.struct(
            F.col("title").isNull().alias("no_title"),
            F.col("title").alias("title"),
            F.col("genres").isNull().alias("no_genres"),
            F.col("genres").alias("genres"),
        )
    ).alias("best")
    return movies.groupBy("movie_id").agg(best).select(
        "movie_id", F.col("best.title").alias("title"), F.col("best.genres").alias("genres")
    )


def movie_release_years(movies: DataFrame) -> DataFrame:
    """Each catalogue movie with its chosen title and the release year read from it."""
    return choose_titles(movies).select(
        "movie_id", "title", release_year("title").alias("release_year")
    )


def with_time_keys(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``rated_at`` (the rating instant) and ``week`` (nearest Sunday, epoch seconds)."""
    return df.withColumns(
        {"rated_at": epoch_to_timestamp(ts), "week": nearest_week(ts)}
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and movie: the latest non-null rating, and ``n``, how many there were.

    A null time is older than any other; at equal times the larger rating wins.
    The latest is a maximum, so it combines before the shuffle and does not
    depend on the order in which rows arrive.
    """
    latest = F.max(F.struct(F.col("ts").isNotNull().alias("timed"), "ts", "rating")).alias("latest")
    return (
        ratings.where("rating is not null")
        .groupBy("user_id", "movie_id")
        .agg(latest, F.count(F.lit(1)).alias("n"))
        .select("user_id", "movie_id", "latest.rating", "latest.ts", "n")
    )


def merge_catalogue(movies: DataFrame, entries: DataFrame) -> DataFrame:
    """The catalogue after delivered ``entries`` (``file, line_no, movie_id, title, genres``).

    Entries apply in order of file and line; an empty text leaves what is
    there. ``change`` is ``new``, ``changed`` or ``same``. The last text that is
    not empty is a maximum by position, so no movie's entries are gathered.
    """
    place = F.struct("file", "line_no")
    last = lambda c: F.max_by(c, F.when(F.col(c) != "", place)).alias(f"new_{c}")
    delivered = entries.groupBy("movie_id").agg(last("title"), last("genres")).withColumn("delivered", F.lit(True))
    start = choose_titles(movies).withColumn("known", F.lit(True))
    before = lambda c: F.when(F.col("known").isNull(), F.lit("")).otherwise(F.col(c))
    after = lambda c: F.coalesce(f"new_{c}", before(c))
    same = after("title").eqNullSafe(F.col("title")) & after("genres").eqNullSafe(F.col("genres"))
    change = F.when(F.col("known").isNull(), "new").when(same, "same").otherwise("changed")
    return start.join(delivered, "movie_id", "full").select(
        "movie_id", after("title").alias("title"), after("genres").alias("genres"), change.alias("change")
    )


# The rating columns tell facts apart; every other fact column follows from them.
FACT_IDENTITY = ["user_id", "movie_id", "rating", "ts"]


def enrich(
    ratings: DataFrame,
    movies: DataFrame,
    check_catalogue_size: bool = True,
    number_copies: bool = False,
) -> DataFrame:
    """Builds the rating facts.

    One row per rating with a non-null value (repeated rows stay), joined to the
    chosen catalogue row by movie_id (no match gives null title and genres),
    with the release year from the title and the time keys from ts.

    With ``number_copies`` each fact also gets ``copy_no``, its number among
    identical ratings, which seeded draws use as part of a row's key. The
    numbering groups the four narrow rating columns, before the catalogue text
    is attached. It leaves each user's facts together, so that later sums per
    user combine before they are shuffled.
    """
    # The release year depends on the title only: read it once per movie, not
    # once per rating.
    catalogue = choose_titles(movies).withColumn("release_year", release_year("title"))
    if check_catalogue_size:
        catalogue, _ = measured_broadcast(
            catalogue, CATALOGUE_BROADCAST_ROWS, CATALOGUE_BROADCAST_BYTES
        )
    rated = ratings.where(F.col("rating").isNotNull()).select(*FACT_IDENTITY)
    extra = []
    if number_copies:
        rated = numbered_copies(rated.repartition("user_id"), FACT_IDENTITY).sortWithinPartitions("user_id", "ts")
        extra = [COPY_COLUMN]
    facts = rated.join(catalogue, "movie_id", "left")
    return with_time_keys(facts).select(*FACT_COLUMNS, *extra)
