from pyspark.sql import functions as F

import corpus_pipeline
from showlens.sources.scratch import materialize
from tests.llm.corpora import (
    assert_columns_preserved,
    junk,
    prose,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.llm.test_quality_classifier import CORPUS, LABELS_SCHEMA, TRUE_LABELS


def write_corpus(spark, data_dir, documents, labels):
    table(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def make_unpunctuated_text(seed):
    """Generate text that passes every quality rule but is labeled low quality in these tests."""
    return prose(seed).replace(".", "").replace("\n", " ").lower()


def test_each_stage_takes_effect_and_preserves_conflicting_columns(spark, tmp_path):
    negative_examples = [
        (doc_id, make_unpunctuated_text(doc_id)) for doc_id in range(200, 230)
    ]
    labels = [*TRUE_LABELS, *((doc_id, 0) for doc_id, _ in negative_examples)]
    data_dir = write_corpus(spark, tmp_path, [*CORPUS, *negative_examples], labels)
    base_text = prose(1001, 240)
    unique_text = prose(1002, 120)
    long_text = prose(1003, 20_000)
    shared_passage = "\n".join(base_text.split("\n")[:6])
    rows = [
        *[(1, base_text)] * 2,
        *enumerate(
            [
                None,
                "",
                junk(0),
                make_unpunctuated_text(1000),
                base_text,
                f"{base_text} Extra.",
            ],
            2,
        ),
        *enumerate([f"{shared_passage}\n{unique_text}", shared_passage], 8),
        (None, long_text),
    ]
    docs = with_conflicting_columns(table(spark, rows)).withColumns(
        {"n_chars": F.length("text").cast("long"), "lang": F.lit(None).cast("string")}
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("kept", "score", "removed_words")}
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        assert_columns_preserved(collect_records(docs))
        ids_by_stage.append(sorted(row["doc_id"] or 0 for row in collect_records(docs)))

    assert ids_by_stage == [
        [0, 1, 1, 5, 6, 7, 8, 9],
        [0, 1, 1, 6, 7, 8, 9],
        [0, 1, 8, 9],
        [0, 1, 8],
    ]
    expected_texts = {1: base_text, 8: unique_text, None: long_text}
    assert {
        row["doc_id"]: row["text"] for row in collect_records(docs)
    } == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in collect_records(docs))
    pieces = collect_records(pack(spark, docs, data_dir))
    assert {tuple(r.values())[:5] for r in pieces} == set(
        expected_pieces(expected_texts.items(), 2048)
    )
    assert count_gapless_sequences(pieces, 2048) > 1


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
