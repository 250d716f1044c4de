"""Test that each pipeline stage's changes propagate to the next stage."""

from collections import Counter

import corpus_pipeline
from faultsmith.sources.staging import staged
from tests.llm.corpus import (
    documents,
    replace_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_output_propagates_downstream(spark, tmp_path):
    texts = [(doc_id, generate_text(150, doc_id)) for doc_id in range(30)]
    # The credential is fake test data.
    texts += [
        (40, texts[1][1]),
        (41, replace_words(texts[2][1], [70])),
        (42, f"password=madeup1 {generate_text(50, 42)}"),
    ]
    rows = [(doc_id, text, "xx", "ab"[doc_id % 2], len(text)) for doc_id, text in texts]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in make_edge_case_rows()
        if doc_id not in (903, 906)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(run_stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, identified, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    def count_ids(stage_rows: list) -> Counter:
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(raw) - count_ids(identified) == Counter(
        [900, 901, 902, -(2**63), 2**63 - 1]
    )
    assert count_ids(identified) - count_ids(deduplicated) == Counter([40, 41, 905])
    assert {row.text for row in redacted} - {row.text for row in deduplicated} == {
        f"[REDACTED] {generate_text(50, 42)}"
    }
    assert count_ids(redacted) == count_ids(deduplicated) and all(
        row.n_chars == len(row.text) for row in redacted
    )
    assert (
        set(mixed) <= set(redacted)
        and count_ids(mixed)[0] == 2
        and count_ids(mixed)[904] == 1
    )
    assert count_ids([row for row in packed if row.piece == 0]) == count_ids(mixed)
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(packed)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
