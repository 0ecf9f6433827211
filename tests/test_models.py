"""Tests for the binary classifiers, compared with an unregularised logistic regression baseline fitted with NumPy."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, group_by, collect_rows
from wakeline.operators import models
from wakeline.plans import quality
from wakeline.plans.job import Job

SURVEY_FEATURES = ("age", "sleep_hours", "work_pressure", "family_illness")
CATEGORICAL_FEATURES = (
    "frequency_of_use",
    "tried_quitting",
    "employment_status",
    "family_history",
)
MIN_ROWS = 500


def _log_loss(probabilities, labels):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def _baseline_loss(train_rows, test_rows, numeric_cols, categorical_cols=()):
    """Fit the baseline on ``train_rows`` and return its log loss on ``test_rows``. The label column is ``answer``."""
    means = {
        name: np.mean([float(row[name]) for row in train_rows if row[name] is not None])
        for name in numeric_cols
    }
    levels = list(
        {(name, row[name]) for row in train_rows for name in categorical_cols}
    )

    def encode_features(row):
        centered = (
            0 if row[name] is None else float(row[name]) - means[name]
            for name in numeric_cols
        )
        return [1, *centered, *(row[name] == level for name, level in levels)]

    matrix = np.array(list(map(encode_features, train_rows)), float)
    labels = np.array([row["answer"] for row in train_rows])
    weights = np.zeros(matrix.shape[1])
    for _ in range(15):
        fitted = 1 / (1 + np.exp(-matrix @ weights))
        weights += np.linalg.lstsq(
            matrix.T * (fitted * (1 - fitted)) @ matrix, matrix.T @ (labels - fitted)
        )[0]
    logits = np.array(list(map(encode_features, test_rows)), float) @ weights
    return _log_loss(1 / (1 + np.exp(-logits)), [row["answer"] for row in test_rows])


def _prediction_loss(rows):
    return _log_loss(
        [row["probability"] for row in rows], [row["answer"] for row in rows]
    )


def _assert_valid_probabilities(rows, *features):
    assert all(0 < row["probability"] < 1 for row in rows)
    assert len(group_by(rows, *features)) == len(
        group_by(rows, *features, "probability")
    )


def test_survey_depression_model(spark, data, out):
    loads = group_by(
        (row | {"answer": row["depressed"]} for row in data.table("survey_loads")),
        "load_no",
    )
    first_load = loads.get((1,), [])
    third_load_by_id = group_by(loads.get((3,), []), "id")
    result_df = quality.survey_depression_model(spark, data.path, out)
    scored_rows = [
        third_load_by_id[(row["id"],)][0] | row for row in collect_rows(result_df)
    ]
    known_ids = {row["id"] for row in first_load}
    valid_ids = [
        key
        for (key,), rows in third_load_by_id.items()
        if key is not None and len(rows) == 1
    ]
    assert_rows_equal(
        result_df.drop("probability"),
        [{"id": key, "is_new": key not in known_ids} for key in valid_ids],
    )
    _assert_valid_probabilities(scored_rows, *SURVEY_FEATURES)
    test_rows = [
        row for row in scored_rows if row["is_new"] and row["answer"] is not None
    ]
    if len(test_rows) >= MIN_ROWS:
        train_rows = [row for row in first_load if row["answer"] is not None]
        assert _prediction_loss(test_rows) <= 1.03 * _baseline_loss(
            train_rows, test_rows, SURVEY_FEATURES
        )

    (model_path,) = Path(out, "models").iterdir()
    third_load_df = (
        Job(spark, data.path)
        .table("survey_loads")
        .where("load_no = 3")
        .join(result_df, "id", "semi")
    )
    rescored_df = models.score(
        PipelineModel.load(str(model_path)), third_load_df.drop("depressed")
    )
    assert_rows_equal(rescored_df.select("id", "probability"), result_df.drop("is_new"))


def test_treatment_answer_model(spark, data):
    def normalize_row(row):
        string_fields = {
            name: value.strip(" ").lower()
            for name, value in row.items()
            if isinstance(value, str)
        }
        return (
            row
            | string_fields
            | {
                "answer": {"yes": True, "no": False}.get(
                    string_fields.get("treatment_sought")
                )
            }
        )

    rows_by_id = {row["id"]: normalize_row(row) for row in data.table("addiction_data")}
    scored_rows = [
        rows_by_id[row["id"]] | row
        for row in collect_rows(quality.treatment_answer_model(spark, data.path))
    ]
    assert sorted(row["id"] for row in scored_rows) == sorted(rows_by_id)
    assert all(row["is_labelled"] == (row["answer"] is not None) for row in scored_rows)
    _assert_valid_probabilities(scored_rows, "years_using", *CATEGORICAL_FEATURES)
    if (
        len(labelled_rows := [row for row in scored_rows if row["is_labelled"]])
        >= MIN_ROWS
    ):
        assert _prediction_loss(labelled_rows) <= 1.03 * _baseline_loss(
            labelled_rows, labelled_rows, ["years_using"], CATEGORICAL_FEATURES
        )
        assert (
            abs(np.mean([row["probability"] - row["answer"] for row in labelled_rows]))
            <= 0.02
        )


def test_holdout_log_loss_is_comparable_to_baseline(spark):
    df = spark.range(8000).selectExpr(
        "id",
        "IF(pmod(hash(id, 1), 10) = 0, NULL, 2000 + pmod(hash(id, 2), 20)) AS year",
        "get(array('a', 'b', 'null'), pmod(hash(id, 3), 4)) AS kind",
        "coalesce(year - 2010, 0) / 5 + CASE kind WHEN 'a' THEN 1 WHEN 'null' THEN -2 ELSE 0 END AS odds",
        "pmod(hash(id, 4), 1000) / 1000 < 1 / (1 + exp(-odds)) AS answer",
    )
    train_df = df.where("id < 6000")
    test_df = df.where("id >= 6000")
    scored_rows = collect_rows(
        models.score(
            models.fit_binary_classifier(train_df, F.col("answer"), ["year"], ["kind"]),
            test_df,
        )
    )
    assert _prediction_loss(scored_rows) <= min(
        0.6,
        1.001 * _baseline_loss(collect_rows(train_df), scored_rows, ["year"], ["kind"]),
    )


@pytest.mark.parametrize("answer", ["true", "boolean(NULL)", "id > 50"])
def test_degenerate_labels_produce_valid_probabilities(spark, answer):
    df = spark.range(100).selectExpr("id", "double(NULL) AS unknown")
    scored_df = models.score(
        models.fit_binary_classifier(df, F.expr(answer), ["id", "unknown"]), df
    )
    _assert_valid_probabilities(collect_rows(scored_df), "id")
