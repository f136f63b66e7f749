"""Tests that the subword classifier uses only text features and never trains on held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pytest

from panelcast.llm import jobs
from panelcast.llm.classifier import SubwordClassifier
from panelcast.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas


def make_styled_text(seed: int) -> str:
    """Generate plain, uppercase or repeated-word text by ``seed % 3``, with new words per seed."""
    words = make_text(seed, 40).split()
    return " ".join(
        [word, f"{word.upper()}!", f"{word} {word}"][seed % 3] for word in words
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def test_classifies_held_out_documents_accurately(spark, larger_sample_dir):
    scores = jobs.quality_scores(spark, larger_sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{larger_sample_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, sample_dir, tmp_path
):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    docs.assign(lang="xx", source=None).to_parquet(tmp_path / "documents.parquet")
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    labels.loc[[zlib.crc32(b"%d" % n) % 5 == 0 for n in labels.doc_id], "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    before, after = (
        to_sorted_pandas(jobs.quality_scores(spark, path), "doc_id")
        for path in (sample_dir, tmp_path)
    )
    assert before.equals(after)


def test_shard_averaging_learns_three_classes_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, make_styled_text(n)) for n in range(390)])
    labels = make_labels_df(spark, [(n, n % 3) for n in range(300)])
    classifier = SubwordClassifier(classes=3, shard_examples=100)
    model = classifier.fit(docs, labels)
    held_out = model.with_probabilities(docs.filter("doc_id >= 300")).collect()
    assert all(np.argmax(row.probabilities) == row.doc_id % 3 for row in held_out)
    assert np.array_equal(
        model.flatten(), classifier.fit(docs.repartition(5), labels).flatten()
    )

    buckets, weights = model.subwords.bag(held_out[0].text.encode())
    exp_logits = np.exp(weights @ model.vectors[buckets] @ model.output + model.bias)
    assert held_out[0].probabilities == pytest.approx(
        exp_logits / exp_logits.sum(), abs=1e-4
    )


def test_training_sample_is_capped_and_excludes_invalid_labels(spark):
    docs = documents(spark, [(n % 20, make_text(n, 3)) for n in range(60)])
    invalid_labels = [(None, 1), (1, None), (2, 7), *((n, 1) for n in range(100, 200))]
    labels = make_labels_df(
        spark, [(n, n % 2) for n in range(3, 20)] * 2 + invalid_labels
    )
    assert SubwordClassifier().examples(docs, labels).count() == 17
    assert SubwordClassifier(max_examples=5).examples(docs, labels).count() == 5


def test_fits_and_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "label", "probabilities", "draw"
    )
    model = SubwordClassifier().fit(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(10)] + [(3, 0)])
    )
    scored = model.with_probabilities(docs).collect()
    assert [sum(row.probabilities) for row in scored] == pytest.approx(
        [1] * len(EDGE_CASE_ROWS)
    )
    assert (
        len(
            {tuple(row.probabilities) for row in scored if not (row.text or "").strip()}
        )
        == 1
    )

    untrained = (
        SubwordClassifier()
        .fit(docs, make_labels_df(spark, []))
        .with_probabilities(docs)
    )
    assert {tuple(row.probabilities) for row in untrained.collect()} == {(0.5, 0.5)}


def test_training_does_not_diverge_on_random_labels():
    classifier = SubwordClassifier(passes=20)
    texts = [make_text(n % 7, 20).encode() for n in range(500)]
    random_labels = np.random.default_rng(0).integers(2, size=500)
    model = classifier.descend(
        classifier.initial_model(), texts, random_labels, epoch=0
    )
    assert np.abs(model.flatten()).max() < 100
