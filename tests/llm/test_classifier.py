"""Tests for rule ensemble fitting, compilation and held-out accuracy. The low-quality texts are synthetic."""

import math
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pricegap.llm.classifier import (
    QualityModel,
    QualityRule,
    text_statistics,
    train_quality_model,
)
from pricegap.llm.queries import fit_quality_model, quality_scores, read_table
from pricegap.llm.rule_fit import fit_rules, evaluate_rule, fit_lasso_logistic
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import area_under_roc, assert_same_rows, data_dir, make_df, values

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design_matrix = np.vstack([np.ones(2000), rng.random((60, 2000)) < 0.3]).astype(
        np.float32
    )
    labels = (
        rng.random(2000)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[1] + 2 * design_matrix[2]))
    ).astype(float)
    weights = fit_lasso_logistic(design_matrix, labels, 0.02)
    gradient = (
        design_matrix
        @ (1 / (1 + np.exp(-weights @ design_matrix)) - labels)
        / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=3e-4)
        and np.abs(gradient[3:]).max() < 0.02
    )


def test_learns_conjunction_with_few_rules():
    features = np.random.default_rng(2).random((4000, 5))
    labels = ((features[:, 0] > 0.6) & (features[:, 3] <= 0.5)).astype(float)
    intercept, weights = fit_rules(
        features[:2000], labels[:2000], trees=40, depth=3, penalty=0.1, seed=0
    )
    scores = intercept + sum(
        weight * evaluate_rule(rule, features[2000:])
        for rule, weight in weights.items()
    )
    assert len(weights) <= 12 and np.mean((scores > 0) == labels[2000:]) > 0.99


def test_text_statistics_match_expected_values():
    actual = (
        documents([(1, "Aa b, b,\n\n42 #\n42 #")]).select(text_statistics()).first()[0]
    )
    vocabulary_growth = math.log(5) / math.log(8)
    assert list(actual) == pytest.approx(
        [
            7,
            19 / 7,
            7 / 3,
            4 / 7,
            vocabulary_growth,
            2 / 3,
            2 / 7,
            2 / 19,
            1 / 19,
            4 / 19,
        ]
    )


def test_compiled_rules_produce_expected_log_odds():
    short_text_rule = QualityRule(-3.0, (("words", "<=", 2.0),))
    numeric_rule = QualityRule(-1.0, (("words", ">", 0.0), ("digit_share", ">", 0.5)))
    model = QualityModel.from_json(
        QualityModel(1.0, (short_text_rule, numeric_rule)).to_json()
    )
    assert (
        str(model)
        == "+1.00 always\n-3.00 if words <= 2\n-1.00 if words > 0 and digit_share > 0.5"
    )
    docs = documents(enumerate([None, "a b", "a b c", "11 22 33", "7"]))
    scored = values(model.score(docs, threshold=0.5), "doc_id", "score", "predicted")
    assert [row[1] for row in scored] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (-2, -2, 1, 0, -3)]
    )
    assert (
        [row[0] for row in scored if row[2]]
        == values(model.drop_rejected(docs, 0.5), "doc_id")
        == [2, 3]
    )


def test_handles_edge_case_rows_and_invalid_labels():
    rows = [
        (
            doc_id,
            generate_text(doc_id, 50).replace(" ", "$$ " if doc_id % 4 == 0 else " "),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    labels += [
        (1, 1),
        (2, 0),
        (3, None),
        (5, 7),
        (None, 0),
        (555, 0),
        (9001, 0),
        (9006, 1),
        (9007, 1),
    ]
    docs = with_conflicting_columns(documents(rows + make_edge_case_rows()))
    model = train_quality_model(docs, make_df(LABEL_SCHEMA, labels))
    assert model == train_quality_model(
        docs.repartition(3), make_df(LABEL_SCHEMA, labels[::-1])
    )
    scored = model.score(docs).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == docs.count()
        and all(0 < row.score < 1 for row in scored)
        and scores[9001] == scores[9002]
    )
    assert all((scores[doc_id] >= 0.3) == (doc_id % 4 > 0) for doc_id in range(80, 120))


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1)], 2 / 3)])
def test_scores_are_constant_without_both_classes(labels, expected):
    docs = documents([(1, "some text"), (2, None)])
    scores = values(
        train_quality_model(docs, make_df(LABEL_SCHEMA, labels)).score(docs), "score"
    )
    assert scores == pytest.approx([expected] * 2)


def test_held_out_labels_do_not_affect_training(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.001"), name) for name in ("documents", "labels")
    )
    held_out_ids = [
        doc_id for doc_id in range(docs.count()) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    flipped_label = when(
        col("doc_id").isin(held_out_ids), 1 - col("quality")
    ).otherwise(col("quality"))
    assert fit_quality_model(
        docs, labels.withColumn("quality", flipped_label)
    ) == fit_quality_model(docs, labels)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.1")
    rows = (
        quality_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.96
    assert area_under_roc((row.quality == 1, row.score) for row in rows) > 0.93


def reference_statistics(text: str) -> dict[str, float]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if line]
    word_count, line_count, char_count = (
        max(len(parts), 1) for parts in (words, lines, text)
    )
    return {
        "words": len(words),
        "chars_per_word": len(text) / word_count,
        "words_per_line": len(words) / line_count,
        "distinct_word_share": len(set(words)) / word_count,
        "vocabulary_growth": math.log1p(len(set(words)))
        / max(math.log1p(len(words)), 1),
        "distinct_line_share": len(set(lines)) / line_count,
        "stops_per_word": sum(map(text.count, ".,;:?")) / word_count,
        "symbol_share": sum(map(text.count, "!#$%&*+/<=>@[\\]^_{|}~")) / char_count,
        "capital_share": sum(unicodedata.category(char) == "Lu" for char in text)
        / char_count,
        "digit_share": sum(map(text.count, "0123456789")) / char_count,
    }


def test_quality_scores_match_python_reference(spark):
    docs = read_table(spark, data_dir("sf0.01"))
    model = fit_quality_model(docs, read_table(spark, data_dir("sf0.01"), "labels"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        features = reference_statistics(text)
        log_odds = model.intercept
        for rule in model.rules:
            if all(
                (features[name] > threshold) == (op == ">")
                for name, op, threshold in rule.conditions
            ):
                log_odds += rule.weight
        score = 1 / (1 + math.exp(-log_odds))
        return (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score,
            int(score >= 0.3),
        )

    expected = [build_expected_row(*row) for row in values(docs, "doc_id", "text")]
    assert model.rules
    assert_same_rows(quality_scores(spark, data_dir("sf0.01")).collect(), expected)
