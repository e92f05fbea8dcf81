"""Data quality rules for ratings and vote counts. Nulls never count as violations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid rating range, and the vote count below which a rating is considered unreliable.
MIN_RATING = 1
MAX_RATING = 10
LOW_VOTES_THRESHOLD = 1000


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Return a filter condition matching non-null ratings within the valid range."""
    return F.col(rating_col).between(MIN_RATING, MAX_RATING)


def is_rating_out_of_range(rating_col: str = "rating") -> Column:
    return F.col(rating_col).isNotNull() & ~is_valid_rating(rating_col)


def has_invalid_votes(votes_col: str = "votes") -> Column:
    return F.col(votes_col).isNotNull() & (F.col(votes_col) <= 0)


def has_low_votes(
    votes_col: str = "votes", threshold: int = LOW_VOTES_THRESHOLD
) -> Column:
    return F.col(votes_col).isNotNull() & (F.col(votes_col) < threshold)


def violated_rule_names(separator: str, **rules: Column) -> Column:
    """Concatenate the names of the violated rules in the given order, or return null if none."""
    names = F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in rules.items())
    )
    return F.nullif(names, F.lit(""))
