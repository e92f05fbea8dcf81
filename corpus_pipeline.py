"""Filter and deduplicate raw documents, then pack them into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Documents with null, empty or very short text are dropped in the first stage, and duplicate rows in
the third. Nulls in other columns pass through, and an empty input produces an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.llm.jaccard_join import drop_near_duplicates
from showlens.llm.passage_dedup import remove_repeated_passages
from showlens.llm.quality_classifier import score_quality
from showlens.llm.quality_rules import drop_low_quality_documents
from showlens.llm.queries import packing_plan, quality_model, read_table
from showlens.llm.tables import ROW, pack_row, materialize_step, unpack_row


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the weighted quality rules."""
    return drop_low_quality_documents(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that the quality classifier accepts.

    The model is trained on the unfiltered documents, since the rules leave few negative examples.
    """
    scored = score_quality(
        docs.select(pack_row(), "text"), quality_model(spark, sf_dir)
    )
    return unpack_row(scored.filter(F.col("predicted") == 1))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of long passages, update n_chars, and drop documents left blank."""
    metadata = F.struct("*").withField("text", F.lit("")).alias(ROW)
    deduped = remove_repeated_passages(docs.select(metadata, "doc_id", "text"))
    is_unchanged = F.col("removed_words") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_unchanged, F.col(ROW)["n_chars"]).otherwise(
            F.length("text")
        )
    return unpack_row(
        deduped.filter(is_unchanged | F.col("text").rlike(r"\S")), **updates
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
