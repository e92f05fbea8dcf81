"""Parse the dumps' comma-separated lists. Items are never trimmed, and a null list stays null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_items(packed: Column | str) -> Column:
    """Split a comma-separated string into an array, keeping duplicates and empty items."""
    return F.split(packed, ",")


def distinct_items(packed: Column | str) -> Column:
    """Return the distinct non-empty items of a comma-separated string."""
    return F.array_distinct(F.array_remove(all_items(packed), ""))


def crew_members() -> Column:
    """Return the distinct director and writer IDs of a ``title_crew`` row."""
    return distinct_items(F.concat_ws(",", "directors", "writers"))
