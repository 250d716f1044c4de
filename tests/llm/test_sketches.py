"""Test sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from faultsmith.llm import sketches
from faultsmith.llm.sketches import sketch, sketch_documents
from faultsmith.session import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def test_sketch_equals_shingle_hashes_below_threshold(spark):
    sketches_df = sketch_documents(documents(spark, make_edge_case_rows())).withColumn(
        "everything", sketch(F.col("text"), scale=1)
    )
    rows = sketches_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        words = (row.text or "").lower().encode().split()
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        assert len(row.everything) == len(shingles)
        assert row.sketch == sorted(
            value for value in row.everything if 0 <= value < 2**64 // 8
        )
    assert sketch_documents(documents(spark, [])).collect() == []


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    book = generate_text(50_000, "book")
    unrelated_text = generate_text(600, "own")
    excerpt = " ".join(book.split()[7000:7600])
    rows = [
        (excerpt, book),
        (f"{excerpt} {unrelated_text}", book),
        (unrelated_text, book),
        (excerpt.upper(), excerpt),
        (None, ""),
    ]
    part_sketch = sketch(F.col("part"))
    whole_sketch = sketch(F.col("whole"))
    serialized_equal = sketches.sketch_to_string(
        part_sketch
    ) == sketches.sketch_to_string(whole_sketch)
    metrics = (
        sketches.containment(part_sketch, whole_sketch),
        sketches.estimate_jaccard(part_sketch, whole_sketch),
        serialized_equal,
    )
    containment, jaccard, is_equal = zip(
        *create_small_dataframe(spark, rows, "part string, whole string")
        .select(*metrics)
        .collect()
    )
    assert containment == pytest.approx([1, 0.5, 0, 1, 1], abs=0.1)
    assert jaccard == pytest.approx([0.012, 0.012, 0, 1, 1], abs=0.004)
    assert is_equal == (False, False, False, True, True)


def test_sketches_merge_by_union(spark):
    first = generate_text(2000, 1)
    second = generate_text(2000, 2)
    corpus_df = sketch_documents(
        documents(spark, [(1, first), (2, second), (3, second)])
    )
    expected_union = sorted(
        {value for row in corpus_df.collect() for value in row.sketch}
    )
    assert (
        sorted(row.hash for row in sketches.merge_sketches(corpus_df).collect())
        == expected_union
    )
    assert (
        spark.range(1)
        .select(sketches.sketch_union(sketch(F.lit(first)), sketch(F.lit(second))))
        .first()[0]
        == expected_union
    )
    queries_df = sketch_documents(
        documents(
            spark, [(7, second), (8, f"{first} {generate_text(6000, 3)}"), (9, None)]
        )
    )
    containment_by_id = dict(
        sketches.containment_in_corpus(queries_df, corpus_df).collect()
    )
    assert containment_by_id == {7: 1, 8: pytest.approx(0.25, abs=0.05), 9: None}
