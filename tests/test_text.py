"""Tests for item name features, checked against hand-computed weights, and for the text model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models.sparse_ridge import SparseRidge
from panelcast.operators.text import Corpus, item_text_features
from panelcast.plans import panels_sql, text
from panelcast.runtime import create_local_df
from panelcast.schemas import INPUT_SCHEMAS, ITEM, PAIR_KEYS
from tests.support import to_sorted_pandas, rows_of, run_sql, sale, write_inputs


def test_flags_and_term_weights_for_mixed_script_names(spark):
    names = [
        "***Alpha (BD)",
        "Alpha DVD 2 (Регион)",
        "Игра и 2014!",
        "PCверсия alpha alpha",
    ]
    catalog = [(item, name, None) for item, name in enumerate(names)]
    features_df = item_text_features(
        create_local_df(spark, catalog, INPUT_SCHEMAS["item_catalog"])
    )
    pdf = to_sorted_pandas(features_df, ITEM)
    assert list(pdf.star_count) == [3, 0, 0, 0]
    assert list(pdf.regional) == [0, 1, 0, 0]
    assert list(pdf.blu_ray) == [1, 0, 0, 0]
    assert list(map(list, pdf.terms)) == [
        ["alpha"],
        ["alpha", "v"],
        [],
        ["alpha", "pcверсия"],
    ]
    expected_weights = [1.0, 0.538029, 0.842926, 0.787223, 0.616668]
    assert np.concatenate(pdf.weights) == pytest.approx(expected_weights, abs=1e-6)


def test_vocabulary_includes_all_scripts_and_excludes_stop_words(spark):
    items = [(1, "Игра и PC", 0), (2, "игра 2", 0)]
    catalog_df = create_local_df(spark, items, INPUT_SCHEMAS["item_catalog"])
    corpus = Corpus.of(
        catalog_df, F.lower("item_name"), containing=r"\p{L}", stop_words=["и"]
    )
    assert rows_of(corpus.vocabulary().drop("idf")) == [("pc", 1), ("игра", 2)]


def test_text_model_predicts_every_holdout_row(spark, sample_dir):
    panel_pdf = to_sorted_pandas(
        run_sql(f"{panels_sql.DENSE_PANEL} WHERE date_block_num = 33", sample_dir),
        *PAIR_KEYS,
    )
    holdout_pdf = to_sorted_pandas(
        text.text_model_holdout(spark, sample_dir), *PAIR_KEYS
    )
    assert holdout_pdf[PAIR_KEYS].equals(
        panel_pdf[PAIR_KEYS]
    ) and holdout_pdf.label.equals(panel_pdf.target.clip(0, 20))
    assert (holdout_pdf.groupby(ITEM).prediction.nunique() == 1).all()


def test_text_model_predictions_correlate_with_labels(spark, larger_sample_dir):
    holdout_pdf = text.text_model_holdout(spark, larger_sample_dir).toPandas()
    assert (
        len(holdout_pdf) > 5000 and holdout_pdf.prediction.corr(holdout_pdf.label) > 0
    )


def test_sparse_ridge_coefficients_match_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 6)) * (rng.random((40, 6)) < 0.5)
    labels = rng.normal(size=40)
    weights = rng.uniform(1, 3, 40)
    entries = [(int(n), f"f{f}", matrix[n, f]) for n, f in np.argwhere(matrix)]
    features_df = create_local_df(
        spark, entries, "example int, feature string, value double"
    )
    example_rows = zip(range(40), labels, weights, strict=True)
    examples_df = create_local_df(
        spark, example_rows, "example int, label double, weight double"
    )
    actual_pdf = to_sorted_pandas(
        SparseRidge(penalty=2.0, tolerance=1e-6).fit(features_df, examples_df),
        "feature",
    )
    normal_matrix = matrix.T * weights @ matrix + 2 * np.eye(6)
    expected = np.linalg.solve(normal_matrix, matrix.T * weights @ labels)
    assert list(actual_pdf.coefficient) == pytest.approx(expected, abs=1e-6)


def test_unseen_items_are_predicted_from_shared_terms(spark, tmp_path):
    units_by_term = {"hit": 9.0, "flop": 1.0}
    term_by_item = {item: term for item, term in enumerate([*units_by_term] * 13)}
    catalog = [
        (item, f"{term} {chr(97 + item)}x", 1) for item, term in term_by_item.items()
    ]
    catalog += [(100, "Hit", 1), (101, "Flop", 1), (102, "Hit", 1)]
    sales = [
        sale(5, 1, item, units_by_term[term]) for item, term in term_by_item.items()
    ]
    sales += [sale(33, 1, 100, 0.0), sale(33, 1, 101, 20.0), sale(33, 1, 102, 5.0)]
    sales += [sale(33, 1, 999, 1.0)]
    input_dir = write_inputs(tmp_path, daily_sales=sales, item_catalog=catalog)
    hit_pred, flop_pred, second_hit_pred, uncataloged_pred = to_sorted_pandas(
        text.text_model_holdout(spark, input_dir), ITEM
    ).prediction
    assert (
        hit_pred == second_hit_pred
        and hit_pred > 7
        and flop_pred < 3
        and flop_pred < uncataloged_pred < hit_pred
    )
