"""Tests for each corpus pipeline stage on targeted, edge-case and empty inputs."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import jobs
from panelcast.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import rows_of

# Synthetic test values.
EMAIL_ADDRESS = "jo.doe@example.com"
NOTICE = "The and of the notice."


def test_each_stage_filters_or_transforms_its_target_rows(spark, larger_sample_dir):
    labeled_docs = (
        jobs.read_table(spark, larger_sample_dir, "documents")
        .join(jobs.read_table(spark, larger_sample_dir, "labels"), "doc_id")
        .filter("n_chars > 1500 and text not rlike '[0-9]'")
    )
    good, bad = (
        sorted({r.text for r in labeled_docs.filter(f"quality = {q}").collect()})
        for q in (1, 0)
    )
    good = [text.replace("\n", " ") for text in good[::5][:8]]
    rows = [(100 + n, f"{text}\n{NOTICE}") for n, text in enumerate(good[:6])]
    rows += [
        (110, bad[0]),
        (111, good[6][:100]),
        (112, good[0]),
        (113, f"{good[7]} {EMAIL_ADDRESS}"),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.lit(0).cast("bigint")}
    )
    docs = with_conflicting_columns(
        docs, "kept", "probabilities", "pii_kinds", "document", "length"
    )

    input_dtypes, stage_texts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, larger_sample_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_texts.append(
            {row.doc_id: row.text for row in docs.filter("doc_id >= 100").collect()}
        )
    classified, rule_filtered, deduplicated, pseudonymized = stage_texts
    assert classified == {doc_id: text for doc_id, text in rows if doc_id != 110}
    assert (
        set(classified) - set(rule_filtered) == {111} and rule_filtered[100] == good[0]
    )
    assert set(rule_filtered) - set(deduplicated) == {112}
    assert {n for n in deduplicated if pseudonymized[n] != deduplicated[n]} == {113}
    assert EMAIL_ADDRESS not in pseudonymized[113]

    chunks = corpus_pipeline.pack_sequences(spark, docs, larger_sample_dir).filter(
        "doc_id = 113"
    )
    token_bytes = b"".join(chunk.token_ids for chunk in sorted(chunks.collect()))
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        *reference_token_ids([pseudonymized[113]])[0],
        0,
    ]


def test_retains_most_high_quality_sample_documents(spark, sample_dir):
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    high_quality = (
        jobs.read_table(spark, sample_dir, "labels").filter("quality = 1").collect()
    )
    assert 0.75 < np.mean([row.doc_id in retained_ids for row in high_quality]) < 1


def test_resumes_from_checkpoints_and_recomputes_stale_stages(
    spark, sample_dir, tmp_path, monkeypatch
):
    for table in ("documents", "labels"):
        shutil.copyfile(f"{sample_dir}/{table}.parquet", tmp_path / f"{table}.parquet")

    def noop_stage(spark, docs, sf_dir):
        return docs

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    def run_pipeline(last_stage, key: str) -> list[tuple]:
        stages = [
            ("a", noop_stage),
            ("b", corpus_pipeline.replace_personal_data),
            ("c", last_stage),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        monkeypatch.setattr(jobs, "pseudonym_key", lambda _: key)
        return rows_of(corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out"))

    def count_checkpoints() -> list[int]:
        return [len(list(tmp_path.glob(f"out/{name}/*/_FINISHED"))) for name in "abc"]

    # The keys are dummy test values.
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(failing_stage, "one")
    assert count_checkpoints() == [1, 1, 0]
    resumed = run_pipeline(noop_stage, "one")
    assert count_checkpoints() == [1, 1, 1]
    assert run_pipeline(noop_stage, "two") != resumed and count_checkpoints() == [
        1,
        2,
        2,
    ]

    docs_path = tmp_path / "documents.parquet"
    pq.write_table(pq.read_table(docs_path).slice(0, 7), docs_path)
    assert len(run_pipeline(noop_stage, "two")) == 7 and count_checkpoints() == [
        2,
        3,
        3,
    ]


@pytest.fixture(scope="module")
def no_documents(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_documents")
    for table in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.simhash_groups,
        jobs.embedding_groups,
        jobs.page_texts,
        jobs.sentence_piece_round_trip,
        jobs.token_file_round_trip,
    ],
)
def test_empty_tables_produce_empty_results(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []
