"""Catalog tables and derived DataFrames shared by many queries."""

from pyspark.sql import DataFrame

from showlens.operators.credits import ROLES, listed_credits
from showlens.operators.facts import episode_facts, rated_facts
from showlens.operators.selection import filter_to_episodes
from showlens.sources.catalog import ParquetSource


class QueryInputs(ParquetSource):
    """Lazy query inputs. Nothing is materialized, so each query benefits from column pruning."""

    def facts(self) -> DataFrame:
        return episode_facts(self.title_episode, self.title_ratings)

    def rated_facts(self) -> DataFrame:
        return rated_facts(self.title_episode, self.title_ratings)

    def episode_crew(self) -> DataFrame:
        return filter_to_episodes(self.title_crew, self.title_episode)

    def episode_credits(self, *roles: str) -> DataFrame:
        return listed_credits(self.episode_crew(), roles or ROLES)
