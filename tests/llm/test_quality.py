"""Test k-NN quality scores against a brute-force cosine ranking, and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from faultsmith.llm.quality import VOTE_POWER, QualityModel, term_vectors
from faultsmith.llm.queries import quality_scores
from tests.comparison import run_sql_to_pandas
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(text: str, variant: int) -> str:
    """Corrupt the text in one of three ways to create a synthetic low-quality example."""
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 80,
    )[variant % 3]


ROWS = [
    (
        doc_id,
        (
            generate_text(80, doc_id)
            if doc_id % 2
            else corrupt_text(generate_text(80, doc_id), doc_id)
        ),
    )
    for doc_id in range(120)
]


def test_scores_match_weighted_nearest_neighbour_votes(spark):
    docs_df = documents(spark, ROWS + make_edge_case_rows())
    labels = [(doc_id, doc_id % 2) for doc_id in range(90)] + [
        (1, 1),
        (903, None),
        (None, 0),
        (555, 0),
        (905, 1),
    ]
    model = QualityModel.fit(docs_df, documents(spark, labels, LABEL_SCHEMA))
    scored_rows = model.score(docs_df, neighbours=5).collect()
    assert len(model.labels) == 91 and len(scored_rows) == len(
        ROWS + make_edge_case_rows()
    )
    for row in scored_rows:
        vector = term_vectors(pa.array([row.text or ""]))[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        weights = similarities**VOTE_POWER * (
            similarities >= max(np.sort(similarities)[-5] - 1e-6, 1e-6)
        )
        expected = np.average(model.labels, weights=weights if weights.any() else None)
        assert row.score == pytest.approx(expected, abs=1e-4)
        assert row.doc_id not in range(90, 120) or round(row.score) == row.doc_id % 2


def test_includes_tied_neighbours_and_respects_max_examples(spark):
    docs_df = documents(spark, [(doc_id, "the same text") for doc_id in range(8)])
    labels_df = documents(
        spark, [(doc_id, int(doc_id < 2)) for doc_id in range(8)], LABEL_SCHEMA
    )
    assert QualityModel.fit(docs_df, labels_df).score(
        docs_df, neighbours=1
    ).first().score == pytest.approx(0.25)
    assert len(QualityModel.fit(docs_df, labels_df, max_examples=3).labels) == 3


def test_score_defaults_to_half_without_training_examples(spark):
    model = QualityModel.fit(documents(spark, []), documents(spark, [], LABEL_SCHEMA))
    assert model.score(documents(spark, [])).collect() == []
    assert [
        row.score for row in model.score(documents(spark, [(1, None)])).collect()
    ] == [0.5]


def test_predicts_held_out_labels(spark, fleet_dir):
    scores = quality_scores(spark, fleet_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        run_sql_to_pandas("FROM labels", fleet_dir)
    )
    assert (
        len(scores) == len(run_sql_to_pandas("SELECT doc_id FROM documents", fleet_dir))
        and scores.score.between(0, 1).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85
