"""Summary statistics by series, genre and title type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import crew_members, distinct_items
from showlens.functions.measures import mean_from_tenths, sort_key, to_tenths
from showlens.functions.periods import decade
from showlens.operators.facts import SEASON_KEYS, SERIES_KEYS, deduplicate_titles

VOTE_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def build_series_scorecard(
    rated_facts: DataFrame, title_basics: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    """Return each series' rating, mean episode ratings, best and worst seasons, and best episode."""
    weight = F.when(F.col("votes") > 0, F.col("votes").cast("double"))
    # The minimum is the episode with the highest rating, then the most votes, then the lowest ID.
    episode_sort_key = F.struct(
        (-F.col("rating")).alias("by_rating"),
        F.isnull("votes").alias("unvoted"),
        F.bitwise_not("votes").alias("by_votes"),
        "episode_id",
    )
    season_stats = rated_facts.groupBy(*SEASON_KEYS).agg(
        F.count("*").alias("episodes"),
        F.sum(to_tenths()).alias("tenths"),
        F.sum(to_tenths() * weight).alias("weighted_tenths"),
        F.sum(weight).alias("weight"),
        F.min(episode_sort_key).alias("best_episode"),
    )
    season_mean = sort_key(mean_from_tenths(F.col("tenths"), F.col("episodes")))
    aggregates = {
        "episode_count": F.sum("episodes"),
        "avg_rating": mean_from_tenths(F.sum("tenths"), F.sum("episodes")),
        "weighted_rating": mean_from_tenths(F.sum("weighted_tenths"), F.sum("weight")),
        "best_season": _argmin_season(-season_mean),
        "worst_season": _argmin_season(season_mean),
        "best_episode_id": F.min("best_episode")["episode_id"],
    }
    titles = title_basics.select("tconst", "primarytitle").toDF(
        "series_id", "series_title"
    )
    series_ratings = deduplicate_titles(title_ratings).select("tconst", "averagerating")
    return (
        season_stats.groupBy(*SERIES_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(titles, "series_id", "left")
        .join(series_ratings.toDF("series_id", "series_rating"), "series_id", "left")
        .select(*SERIES_KEYS, "series_title", "series_rating", *aggregates)
    )


def compute_genre_decade_ratings(
    rated_facts: DataFrame, title_basics: DataFrame
) -> DataFrame:
    """Compute mean and exact median episode rating by series genre and decade, with genre totals.

    Each series is first aggregated into a rating histogram. There are only 91 possible ratings,
    which bounds both the histogram size and the median's aggregation state.
    """
    histograms = (
        rated_facts.groupBy(F.col("series_id").alias("tconst"), "rating")
        .agg(F.count("*").alias("episodes"))
        .groupBy("tconst")
        .agg(F.collect_list(F.struct("rating", "episodes")).alias("histogram"))
    )
    bins = (
        _with_genres_and_decade(histograms, title_basics)
        .select("genres", "decade", F.posexplode("histogram").alias("bar_no", "bar"))
        .select("genres", "decade", "bar_no", "bar.*")
    )
    return _aggregate_by_genre_and_decade(
        bins,
        series_count=F.count_if(F.col("bar_no") == 0),
        episode_count=F.sum("episodes"),
        avg_rating=mean_from_tenths(
            F.sum(to_tenths() * F.col("episodes")), F.sum("episodes")
        ),
        median_rating=F.percentile("rating", 0.5, F.col("episodes")),
    )


def approx_distinct_crew(
    title_crew: DataFrame, title_basics: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct crew members by genre and decade, with genre totals.

    Uses HyperLogLog sketches of ``2 ** precision`` buckets; 14 gives a standard error of 0.8%.
    One sketch is built per genre combination and decade, and the sketches are then merged.
    """
    sketches = (
        _with_genres_and_decade(deduplicate_titles(title_crew), title_basics)
        .select(
            "genres",
            "decade",
            F.posexplode(crew_members()).alias("member_no", "person_id"),
        )
        .groupBy("genres", "decade")
        .agg(
            F.count_if(F.col("member_no") == 0).alias("titles"),
            F.hll_sketch_agg("person_id", precision).alias("sketch"),
        )
    )
    return _aggregate_by_genre_and_decade(
        sketches,
        title_count=F.sum("titles"),
        people=F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )


def approx_vote_quantiles(
    title_ratings: DataFrame,
    title_basics: DataFrame,
    percentiles: Sequence[int] = VOTE_PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate vote-count percentiles per title type, with a rank error of at most ``1 / accuracy``."""
    titles_with_votes = deduplicate_titles(
        title_ratings.filter(F.col("numvotes").isNotNull())
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    per_type = (
        titles_with_votes.join(title_basics, "tconst", "left")
        .groupBy(F.col("titletype").alias("title_type"))
        .agg(
            F.count("*").alias("title_count"),
            F.percentile_approx("numvotes", probabilities, accuracy).alias("votes"),
        )
        .withColumn("percent", F.lit(list(percentiles)).cast("array<long>"))
    )
    pairs = F.inline(F.arrays_zip("percent", "votes"))
    exploded = per_type.select("title_type", "title_count", pairs)
    return exploded.select("title_type", "percent", "title_count", "votes")


def _argmin_season(value: Column) -> Column:
    """Aggregate to the non-null season with the minimum value, breaking ties by lowest season."""
    candidate = F.when(F.isnotnull("season"), F.struct(value.alias("value"), "season"))
    return F.min(candidate)["season"]


def _with_genres_and_decade(per_title: DataFrame, title_basics: DataFrame) -> DataFrame:
    dimensions = title_basics.select(
        "tconst", "genres", decade("startyear").alias("decade")
    )
    return per_title.join(dimensions, "tconst")


def _aggregate_by_genre_and_decade(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Explode ``genres`` and aggregate by genre and decade, with a total per genre."""
    exploded = rows.withColumn("genre", F.explode(distinct_items("genres")))
    return exploded.groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    ).agg(
        (F.grouping("decade") == 1).alias("is_total"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
