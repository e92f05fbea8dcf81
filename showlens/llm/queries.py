"""Predefined queries. Each runs one operator, as in production, on a full table in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.llm.boosting import BoostedTrees
from showlens.llm.byte_bpe import encode_and_decode
from showlens.llm.jaccard_join import jaccard_join
from showlens.llm.language_id import identify_languages, train_language_model
from showlens.llm.packing import split_into_pieces, pack_pieces
from showlens.llm.passage_dedup import remove_repeated_passages
from showlens.llm.quality_classifier import score_quality, train_quality_model
from showlens.llm.quality_rules import assess_quality
from showlens.llm.sharding import assign_shards
from showlens.llm.token_files import read_token_files, write_token_files
from showlens.llm.tokenizing import ID_TYPE, tokenizer_file
from showlens.llm.top_k_search import quantise, top_k_inner_products
from showlens.sources.folders import Folder
from showlens.sources.scratch import scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").path)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus from each text."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labels table, holding out 20% of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(_fold(5) != 0)
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 64 MiB of text."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum.

    Without an ``output_dir``, the files are temporary and last until the application ends.
    """
    output_dir = output_dir or scratch_folder(spark, "token-files").path
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", _n_tokens(), _ids_crc32()
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    assessed = assess_quality(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *stat_columns, "base_failed", "kept", "good_probability"
    )


TEXT_STATISTICS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS content
        FROM texts
    ), repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
             range(5) AS steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(words) < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * len(words)
               AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
"""


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences and its checksum."""
    pieces = split_into_pieces(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", _ids_crc32())
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for the whole corpus."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, with vectors quantised to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return digests of its token IDs and decoded bytes."""
    ranks_file = tokenizer_file("byte_bpe_50k.tiktoken")
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks_file
    ).select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(_fold(4) != 2))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", _fold(4).eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def _fold(n_folds: int) -> Column:
    """Hash doc_id to a fold. Null IDs get none, so they are neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _n_tokens() -> Column:
    return (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
