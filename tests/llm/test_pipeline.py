"""Test the corpus pipeline, running each stage on the previous stage's output."""

import hashlib

import pytest

import corpus_pipeline
from tallyhouse.functions.sql import literal
from tallyhouse.llm import queries
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    generate_low_quality_text,
    generate_prose,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def stages(spark, corpus_folders):
    folder = corpus_folders["awkward"]
    results = [with_colliding_columns(queries.read_table(spark, folder, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def collect_texts_by_id(docs) -> dict[int, str]:
    return {row.doc_id: row.text for row in docs.collect()}


def test_all_stages_except_last_preserve_schema(stages):
    for result in stages[1:-1]:
        assert result.dtypes == stages[0].dtypes
        assert_colliding_columns_preserved(result)


def test_removes_low_quality_and_duplicate_documents_and_keeps_clean_ones(stages):
    clean = [generate_prose(i, 60 + 7 * i) for i in range(40)]
    filtered = list(collect_texts_by_id(stages[1]).values())
    deduped = list(collect_texts_by_id(stages[2]).values())
    assert set(clean) <= set(filtered) and not {
        generate_low_quality_text(i) for i in range(24)
    } & set(filtered)
    assert filtered.count(clean[3]) == 3 and all(
        deduped.count(text) == 1 for text in clean
    )


def test_passage_deduplication_keeps_one_copy_and_preserves_valid_utf8(stages):
    before = collect_texts_by_id(stages[2])
    after = collect_texts_by_id(stages[3])
    passage = generate_prose("shared", 70)
    assert before.keys() == after.keys()
    assert [
        sum(passage in (text or "") for text in docs.values())
        for docs in (before, after)
    ] == [2, 1]
    assert (
        stages[3].filter("NOT is_valid_utf8(text) OR n_chars != length(text)").isEmpty()
    )


def test_final_stage_encodes_mixed_documents(stages):
    mixed = sorted(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in stages[4].collect()
    )
    assert len(set(mixed)) < len(mixed)
    assert (
        sorted((row.doc_id, row.decoded_sha256) for row in stages[5].collect()) == mixed
    )


def test_empty_corpus_returns_no_rows(spark, corpus_folders):
    assert corpus_pipeline.run(spark, corpus_folders["empty"]).isEmpty()


def test_end_to_end_run_deduplicates_rows_and_handles_null_ids(
    spark, corpus_folders, tmp_path, monkeypatch
):
    docs, labels = (
        queries.read_table(spark, corpus_folders["awkward"], name)
        for name in ("documents", "labels")
    )
    duplicate_df = docs.filter("doc_id = 55")
    null_id_df = duplicate_df.selectExpr(
        "bigint(NULL)", literal(generate_prose("nameless", 90)), *docs.columns[2:]
    )
    docs.union(duplicate_df).union(duplicate_df).union(null_id_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(queries, "MAX_REPEATS", 1)
    ids = [row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert {55, None} <= set(ids) and len(set(ids)) == len(ids)
