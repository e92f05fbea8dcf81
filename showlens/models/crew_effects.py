"""Estimate each director's and writer's effect on ratings with ridge regression.

There is one coefficient per person and role, too many to broadcast as MLlib's solvers do. Instead,
coefficients and episodes are both partitioned into blocks and the system is solved by conjugate
gradient. The blocks stay in place: each iteration shuffles one value in each direction per pair of
coefficient and episode block that references it. Partitioning episodes by series keeps the number
of such pairs small.
"""

from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import distinct_items
from showlens.operators.blocks import (
    zip_blocks,
    shuffle_blocks,
    build_blocks,
    checkpoint_blocks,
)
from showlens.operators.credits import explode_roles, with_crew_lists
from showlens.operators.facts import SEASON_KEYS
from showlens.operators.people import MIN_EPISODES
from showlens.operators.seasons import with_lift
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS, LoopState, materialize

MAX_ITERATIONS = 1000
# A longer checkpoint interval means fewer writes but more recomputation after a failure.
ITERATIONS_PER_SAVE = 12
MIN_EPISODES_PER_BLOCK = 20_000
MAX_EPISODES_PER_BLOCK = 500_000

_CREDIT_KEYS = ["role", "person_id"]
# Maps a block ID to the indices or values of the coefficients shared with that block.
_ArraysByBlock = dict[int, np.ndarray]


def fit_crew_rating_effects(
    rated_facts: DataFrame,
    title_crew: DataFrame,
    min_episodes: int = MIN_EPISODES,
    penalty: float = 5.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate the ``effect`` per person and role, controlling for season and other crew.

    Only people with at least ``min_episodes`` episodes in a role are included. An episode's lift
    over its season mean is modelled as the sum of its credits' effects. The effects minimize the
    squared error with an L2 penalty of weight ``penalty``, and are accurate to ``tolerance``.
    """
    facts = rated_facts.select(*SEASON_KEYS, "episode_id", "rating")
    facts = materialize(facts, "facts", **COMPACT_WRITE_OPTIONS)
    num_episodes = facts.count()
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(parallelism, 1 + num_episodes // MIN_EPISODES_PER_BLOCK)
    num_blocks = max(num_blocks, 1 + num_episodes // MAX_EPISODES_PER_BLOCK)
    credits = materialize(
        _aggregate_by_block(with_lift(facts), title_crew, num_blocks),
        "credits",
        **COMPACT_WRITE_OPTIONS,
    )
    terms = materialize(
        credits.groupBy(*_CREDIT_KEYS)
        .agg(
            F.sum(F.size("episodes")).alias("episode_count"),
            F.sum("lift").alias("total_lift"),
        )
        .filter(F.col("episode_count") >= min_episodes)
        .withColumn("term", F.monotonically_increasing_id())
        .withColumn("owner", F.col("term") % num_blocks),
        "terms",
        **COMPACT_WRITE_OPTIONS,
    )
    design = credits.join(terms, _CREDIT_KEYS).select(
        "block", "owner", "term", "episodes"
    )
    effects = _solve_conjugate_gradient(
        terms.drop(*_CREDIT_KEYS), design, num_blocks, penalty, tolerance
    )
    return terms.join(effects, "term").select(*_CREDIT_KEYS, "episode_count", "effect")


def _aggregate_by_block(
    lifts: DataFrame, title_crew: DataFrame, num_blocks: int
) -> DataFrame:
    """Collect episode row IDs as ``episodes`` and sum the lifts per block, role and person."""
    crews = with_crew_lists(lifts, title_crew).withColumn(
        "tie", F.hash("episode_id") % num_blocks
    )
    partitioned = crews.repartitionByRange(num_blocks, *SEASON_KEYS, "tie").select(
        F.spark_partition_id().alias("block"),
        F.monotonically_increasing_id().alias("episode"),
        *("lift", "directors", "writers"),
    )
    return (
        explode_roles(partitioned, distinct_items)
        .groupBy("block", *_CREDIT_KEYS)
        .agg(F.collect_list("episode").alias("episodes"), F.sum("lift").alias("lift"))
    )


@dataclass(frozen=True)
class _Episodes:
    """A design matrix block in COO format (one entry per credit), with its columns' term IDs."""

    rows: np.ndarray
    columns: np.ndarray
    terms: _ArraysByBlock

    @classmethod
    def of(cls, design: pa.Table) -> "_Episodes":
        design = design.sort_by([("owner", "ascending"), ("term", "ascending")])
        episodes = design["episodes"].combine_chunks()
        rows = episodes.flatten().to_numpy()
        columns = episodes.value_parent_indices().to_numpy()
        owners, starts = np.unique(design["owner"].to_numpy(), return_index=True)
        terms = dict(
            zip(owners.tolist(), np.split(design["term"].to_numpy(), starts[1:]))
        )
        return cls(
            (rows - rows.min()).astype(np.int32), columns.astype(np.int32), terms
        )

    def times(self, values: _ArraysByBlock) -> _ArraysByBlock:
        """Compute ``X.T @ X @ values`` for this block: the sum of episode predictions per term."""
        parts = [values[owner] for owner in self.terms]
        predictions = np.bincount(self.rows, np.concatenate(parts)[self.columns])
        sums = np.bincount(self.columns, predictions[self.rows])
        return dict(
            zip(self.terms, np.split(sums, np.cumsum([len(part) for part in parts])))
        )


@dataclass(frozen=True)
class _Vectors:
    """Solver state for one block of coefficients.

    ``scaled`` is the preconditioned residual, and ``image`` is the normal equations matrix
    multiplied by ``scaled``.
    """

    terms: np.ndarray
    diagonal: np.ndarray
    residual: np.ndarray
    effect: np.ndarray
    direction: np.ndarray | float = 0.0
    direction_image: np.ndarray | float = 0.0
    image: np.ndarray | None = None

    @classmethod
    def of(cls, terms: pa.Table, penalty: float) -> "_Vectors":
        sorted_terms = terms.sort_by("term").select(
            ["term", "episode_count", "total_lift"]
        )
        term_ids, counts, lifts = (column.to_numpy() for column in sorted_terms.columns)
        return cls(term_ids, counts + penalty, lifts, np.zeros(len(term_ids)))

    @property
    def scaled(self) -> np.ndarray:
        return self.residual / self.diagonal

    def places_of(self, terms: _ArraysByBlock) -> _ArraysByBlock:
        return {
            block: np.searchsorted(self.terms, term_ids)
            for block, term_ids in terms.items()
        }

    def scaled_at(self, term_indices: _ArraysByBlock) -> _ArraysByBlock:
        scaled = self.scaled
        return {block: scaled[indices] for block, indices in term_indices.items()}

    def with_image(
        self, term_indices: _ArraysByBlock, partial_sums: _ArraysByBlock, penalty: float
    ) -> "_Vectors":
        image = penalty * self.scaled
        for block in sorted(term_indices):
            image[term_indices[block]] += partial_sums[block]
        return replace(self, image=image)

    def inner_products(self) -> np.ndarray:
        residual, scaled = self.residual, self.scaled
        return np.sum(
            [residual * scaled, self.image * scaled, residual * residual], axis=1
        )

    def stepped(self, momentum: float, step: float) -> "_Vectors":
        direction = self.scaled + momentum * self.direction
        direction_image = self.image + momentum * self.direction_image
        residual = self.residual - step * direction_image
        effect = self.effect + step * direction
        return _Vectors(
            self.terms, self.diagonal, residual, effect, direction, direction_image
        )


def _solve_conjugate_gradient(
    terms: DataFrame,
    design: DataFrame,
    num_blocks: int,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Return materialized (term, effect) rows, solved by Jacobi-preconditioned conjugate gradient.

    Uses the Chronopoulos and Gear (1989) variant, which computes all inner products in one
    reduction so that each iteration is a single Spark job.
    """
    with ExitStack() as cleanup:

        def persist_scoped(rdd: RDD) -> RDD:
            cleanup.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        episodes = persist_scoped(
            build_blocks(design, "block", num_blocks, _Episodes.of)
        )
        vectors = persist_scoped(
            build_blocks(
                terms, "owner", num_blocks, partial(_Vectors.of, penalty=penalty)
            )
        )
        requested_terms = shuffle_blocks(episodes.mapValues(lambda block: block.terms))
        term_indices = persist_scoped(
            zip_blocks(_Vectors.places_of, vectors, requested_terms)
        )
        with_image = partial(_Vectors.with_image, penalty=penalty)

        state, prev_vectors, prev_rho, step = (
            LoopState("effects"),
            vectors,
            float("inf"),
            1.0,
        )
        for iteration in range(1, MAX_ITERATIONS + 1):
            scaled_residuals = shuffle_blocks(
                zip_blocks(_Vectors.scaled_at, vectors, term_indices)
            )
            partial_sums = shuffle_blocks(
                zip_blocks(_Episodes.times, episodes, scaled_residuals)
            )
            vectors = persist_scoped(
                zip_blocks(with_image, vectors, term_indices, partial_sums)
            )
            inner_products = vectors.values().map(_Vectors.inner_products)
            rho, curvature, squared_residual = inner_products.fold(np.zeros(3), np.add)
            prev_vectors.unpersist()
            # All eigenvalues are >= penalty, so |residual| / penalty bounds each effect's error.
            if squared_residual <= (tolerance * penalty) ** 2:
                block_rows = vectors.values().map(
                    lambda block: (block.terms.tolist(), block.effect.tolist())
                )
                solution = block_rows.toDF("term array<long>, effect array<double>")
                effects = solution.select(F.inline(F.arrays_zip("term", "effect")))
                return materialize(effects, "effects")
            momentum, prev_vectors, prev_rho = rho / prev_rho, vectors, rho
            step = rho / (curvature - momentum * rho / step)
            vectors = vectors.mapValues(
                partial(_Vectors.stepped, momentum=momentum, step=step)
            )
            if iteration % ITERATIONS_PER_SAVE == 0:
                vectors = checkpoint_blocks(vectors, state)
    raise RuntimeError(f"crew effects did not converge in {MAX_ITERATIONS} iterations")
