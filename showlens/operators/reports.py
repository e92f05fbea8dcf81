"""Format each series' findings as an ordered text report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.measures import sort_key
from showlens.operators.facts import SERIES_KEYS
from showlens.operators.findings import SEASON_SECTIONS
from showlens.operators.groups import union_by_name
from showlens.operators.ordered import with_window_measures, row_number, lag

# Section headings, in display order.
HEADINGS = {
    "early_late_fixed": "Mean rating up to and after episode 15",
    "early_late_midpoint": "Mean rating by half of the season",
    "season_averages": "Mean rating by season",
    "season_volatility": "Most uneven seasons",
    "votes_per_season": "Mean votes by season",
    "premiere_vs_finale": "Premieres and finales",
    "votes_rating_correlation": "Correlation of rating with votes",
    "overall_trend": "Correlation of rating with watch order",
    "lowest_vote_episodes": "Fewest votes",
    "season_rating_outliers": "Furthest from their season, in standard deviations",
    "director_ratings": "Directors",
    "writer_ratings": "Writers",
}
_EARLY_LATE_SECTIONS = ("early_late_fixed", "early_late_midpoint")
_CORRELATION_SECTIONS = ("votes_rating_correlation", "overall_trend")
_PEOPLE_SECTIONS = ("director_ratings", "writer_ratings")
_FEWEST_VOTES = "lowest_vote_episodes"
_OUTLIERS = "season_rating_outliers"


def build_report_entries(findings: DataFrame, facts: DataFrame) -> DataFrame:
    """Number the findings in display order, adding placeholders for missing early or late entries.

    Rows have series_id, entry_no, section, label, ``shown`` (the formatted value), ``line``, and a
    ``heading`` on each section's first row. ``facts`` supplies details of the referenced episodes.
    """
    is_episode_finding = _in_sections(_FEWEST_VOTES, _OUTLIERS)
    episodes = facts.select(
        F.col("episode_id").alias("label"), "season", "episode", "rating"
    )
    enriched = findings.filter(is_episode_finding).join(
        episodes.dropDuplicates(["label"]), "label"
    )
    entries = union_by_name(
        [
            findings.filter(~is_episode_finding),
            enriched,
            _missing_early_late_entries(findings),
        ]
    )
    entries = entries.withColumn("shown", _format_value()).withColumn(
        "line", _format_line()
    )
    numbered = with_window_measures(
        entries,
        SERIES_KEYS,
        _report_sort_order(),
        entry_no=row_number(),
        before=lag("section"),
    )
    heading_map = F.map_from_arrays(
        F.lit(list(HEADINGS)), F.lit(list(HEADINGS.values()))
    )
    heading = F.when(
        ~F.col("section").eqNullSafe(F.col("before")), heading_map[F.col("section")]
    )
    return numbered.select(
        *SERIES_KEYS,
        "entry_no",
        "section",
        "label",
        "shown",
        "line",
        heading.alias("heading")
    )


def render_report_text(entries: DataFrame) -> DataFrame:
    """Render the reports as a single text column, ordered by series and entry number."""
    title = F.when(F.col("entry_no") == 1, F.concat(F.lit("\n# Series "), "series_id"))
    text = F.concat_ws("\n", title, F.concat(F.lit("\n## "), "heading"), "line")
    return entries.orderBy(*SERIES_KEYS, "entry_no").select(text.alias("text"))


def _in_sections(*sections: str) -> Column:
    return F.col("section").isin(*sections)


def _missing_early_late_entries(findings: DataFrame) -> DataFrame:
    missing_labels = F.array_except(F.lit(["early", "late"]), F.collect_set("label"))
    per_section = (
        findings.filter(_in_sections(*_EARLY_LATE_SECTIONS))
        .groupBy(*SERIES_KEYS, "section")
        .agg(missing_labels.alias("labels"))
    )
    return per_section.select(
        *SERIES_KEYS, "section", F.explode("labels").alias("label")
    )


def _report_sort_order() -> list[Column]:
    value = F.col("value")
    rank_key = (
        F.when(_in_sections("season_volatility", *_PEOPLE_SECTIONS), -sort_key(value))
        .when(_in_sections(_OUTLIERS), -sort_key(F.abs(value)))
        .when(_in_sections(_FEWEST_VOTES), value)
        .when(
            _in_sections("premiere_vs_finale"),
            (F.col("label") == "finale").cast("double"),
        )
    )
    season = F.when(_in_sections(*SEASON_SECTIONS), F.col("label").try_cast("long"))
    section_index = F.array_position(F.lit(list(HEADINGS)), F.col("section"))
    return [
        key.asc_nulls_last()
        for key in (section_index, rank_key, season, F.col("label"))
    ]


def _format_value() -> Column:
    """Format ``value``, casting to decimal first so floating-point error cannot affect rounding ties."""
    decimal_value = F.col("value").try_cast("decimal(38, 9)")
    rounded = F.bround(decimal_value, 2)
    sign_prefix = F.when(_in_sections(_OUTLIERS) & (rounded >= 0), "+").otherwise("")
    text = (
        F.when(
            _in_sections(*_CORRELATION_SECTIONS),
            F.bround(decimal_value, 3).cast("string"),
        )
        .when(_in_sections(_FEWEST_VOTES), F.bround(decimal_value, 0).cast("string"))
        .otherwise(F.concat(sign_prefix, rounded.cast("string")))
    )
    return F.coalesce(text, F.lit("n/a"))


def _format_line() -> Column:
    def format_field(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("?"))

    episode_details = F.format_string(
        "(season %s, episode %s, rated %s)",
        format_field("season"),
        format_field("episode"),
        format_field("rating"),
    )
    count_text = F.concat(
        F.lit("("), F.col("episode_count").cast("string"), F.lit(" episodes)")
    )
    return F.concat_ws(
        " ",
        F.when(_in_sections(*SEASON_SECTIONS), "Season"),
        F.concat(format_field("label"), F.lit(":")),
        "shown",
        F.when(_in_sections(_FEWEST_VOTES, _OUTLIERS), episode_details).otherwise(
            count_text
        ),
    )
