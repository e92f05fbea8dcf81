"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showlens.queries import (
    deliveries,
    episodes,
    ingest,
    models,
    network,
    outputs,
    overview,
    people,
    quality,
    readings,
    seasons,
    streams,
    timeline,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    ingest,
    quality,
    seasons,
    timeline,
    episodes,
    people,
    overview,
    outputs,
    deliveries,
    readings,
    streams,
    network,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
