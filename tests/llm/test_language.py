"""Test code lengths against a reference implementation of the escape method, and accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from faultsmith.llm import language
from faultsmith.llm.language import LanguageModel, filter_by_language
from faultsmith.llm.queries import document_languages
from tests.comparison import run_sql_to_pandas
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"north": "aeiklmnst", "south": "aoéñkmrst"}
TRAINING_ROWS = [
    (0, generate_text(60, seed, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(8)
]


def code_length(text: str, training_texts: list[str], order: int) -> float:
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for context_size in range(min(order, pos) + 1):
                context_counts[data[pos - context_size : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[data[start:pos]]
                for start in range(max(pos - order, 0), pos + 1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "north"), (2, "", "mute"), (None, "zzz zzz", None)]
    return LanguageModel.fit(documents(spark, TRAINING_ROWS + invalid_rows, SCHEMA))


def test_code_lengths_match_reference_with_small_cache(spark, model, monkeypatch):
    monkeypatch.setattr(language, "_MEMO_CELLS", 64)
    monkeypatch.setattr(language, "_CELLS_PER_STEP", 100)
    texts = [
        "a",
        "st",
        "ka ma",
        "zq€ 1",
        *(generate_text(30, "new", alphabet) for alphabet in ALPHABETS.values()),
    ]
    for row in model.identify(documents(spark, enumerate(texts))).collect():
        bits = {
            lang: code_length(
                row.text,
                [example[1] for example in TRAINING_ROWS if example[2] == lang],
                3,
            )
            for lang in ALPHABETS
        }
        assert (row.lang_pred, row.bits) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )
        candidate_lengths = [*bits.values(), 8 * len(row.text.encode())]
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.bits - length) for length in candidate_lengths)
        )


def test_pruned_tree_probabilities_sum_to_one(spark):
    pruned_model = LanguageModel.fit(
        documents(spark, TRAINING_ROWS, SCHEMA), max_nodes=400
    )
    for tree in pruned_model.trees.values():
        assert 50 < len(tree.grams) <= 200
        for context in (b"st ", b"a k", b"zzz"):
            ngrams = np.array(
                [4 << 56 | int.from_bytes(context) << 8 | byte for byte in range(256)]
            )
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_unused_node_budget_is_redistributed_to_larger_languages(spark):
    docs_df = documents(
        spark, TRAINING_ROWS + [(0, "ab", f"tag{i}") for i in range(70)], SCHEMA
    )

    def get_tree_sizes(max_nodes: int) -> dict[str, int]:
        return {
            lang: len(tree.grams)
            for lang, tree in LanguageModel.fit(
                docs_df, max_nodes=max_nodes
            ).trees.items()
        }

    full_sizes = get_tree_sizes(language.MAX_NODES)
    assert get_tree_sizes(sum(full_sizes.values())) == full_sizes
    pruned_sizes = get_tree_sizes(1000)
    assert (
        sum(pruned_sizes.values()) <= 1000
        and pruned_sizes["tag0"] == full_sizes["tag0"]
        and pruned_sizes["north"] > 200
    )


def test_filter_keeps_only_known_languages(spark, model):
    known_rows = [
        (1, generate_text(20, "new", ALPHABETS["north"])),
        *[(None, generate_text(50_000, "new", ALPHABETS["south"]))] * 2,
    ]
    docs_df = documents(spark, known_rows + make_edge_case_rows())
    predictions = model.identify(docs_df).collect()
    assert len(predictions) == len(known_rows + make_edge_case_rows())
    undetermined_ids = {
        row.doc_id
        for row in predictions
        if (row.lang_pred, row.score, row.bits) == ("und", 0, None)
    }
    assert undetermined_ids == {900, 901, 902, 2**63 - 1}
    assert Counter(filter_by_language(docs_df, model).collect()) == Counter(
        documents(spark, known_rows).collect()
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=["north"]).collect()
    ] == [1]


def test_scoring_udf_runs_once_after_shuffle(spark, model, capsys):
    filter_by_language(documents(spark, make_edge_case_rows()), model).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        after_shuffle.count("ArrowEvalPython"),
        before_shuffle.count("ArrowEvalPython"),
    ) == (1, 0)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = documents(
        spark, [(1, "same text", "b"), (2, "same text", "a")], SCHEMA
    )
    prediction = LanguageModel.fit(same_text_df).identify(same_text_df).first()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))
    assert {
        row.lang_pred
        for row in LanguageModel.fit(same_text_df.limit(0))
        .identify(same_text_df)
        .collect()
    } == {"und"}


def test_empty_input_returns_no_rows(spark, model):
    assert model.identify(documents(spark, [])).collect() == []


def test_accuracy_on_held_out_documents(spark, fleet_dir):
    labels_pdf = run_sql_to_pandas("SELECT doc_id, lang FROM documents", fleet_dir)
    predictions_pdf = document_languages(spark, fleet_dir).toPandas().merge(labels_pdf)
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == len(labels_pdf)
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    )
