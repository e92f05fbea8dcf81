"""Prefix filtering on rare shingles, to separate texts that share boilerplate.

A common passage puts many texts in the same LSH forest subtrees, though few are near-duplicates.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) separates them with no false negatives: two
sets that must share k shingles still share one after each drops its k - 1 most frequent.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlens.functions.measures import EPSILON
from showlens.llm.lsh_forest import LshForest
from showlens.llm.tasks import iter_chunks
from showlens.llm.words import split_words
from showlens.operators.groups import salted_join
from showlens.sources.scratch import materialize


def rarest_shingles(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return (node, shingle) rows such that any two near-duplicate texts share a shingle.

    ``texts`` has one row per node, each with at least one word, and is scanned three times. A text
    that is mostly boilerplate, but has enough unique words to rule out a match, produces no rows.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                hashes, shingle_idx, text_idx, sizes = forest.shingle_sets(
                    split_words(batch["text"][chunk])
                )
                columns = [
                    batch["node"][chunk].take(text_idx),
                    sizes[text_idx],
                    hashes[shingle_idx].view("i8"),
                ]
                yield pa.record_batch(columns, ["node", "size", "shingle"])

    postings = texts.select("node", "text").mapInArrow(
        extract_shingles, "node long, size long, shingle long"
    )
    doc_frequencies = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
    shared_shingles = materialize(
        doc_frequencies.filter(F.col("holders") > 1), "shared-shingles"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        salted_join(postings, shared_shingles, ["shingle"])
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") >= (forest.threshold - EPSILON) * F.col("size"))
        .select("node", "shingle")
    )
