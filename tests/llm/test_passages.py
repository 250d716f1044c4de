"""Test anchor chaining against a quadratic reference, and removal of injected duplicate passages."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsmith.llm import chaining, passages
from faultsmith.llm.chaining import (
    Anchor,
    KmerIndex,
    chain_anchors,
    edit_distance,
    find_shared_passages,
)
from faultsmith.llm.passages import find_repeated_passages, remove_repeated_passages
from faultsmith.llm.queries import deduplicated_passages
from faultsmith.llm.texts import word_hashes
from tests.llm.corpus import (
    documents,
    replace_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.settings import session_settings

POSITIONS = st.integers(0, 60)
ANCHORS = st.lists(
    st.builds(Anchor, POSITIONS, POSITIONS, st.integers(1, 8)), min_size=1, max_size=25
)


def seeded(text: str) -> KmerIndex:
    return KmerIndex(word_hashes(pa.array([text])).values)


def step_score(before: Anchor, after: Anchor) -> float:
    gaps = (
        after.start - before.start - before.seeds,
        after.source_start - before.source_start - before.seeds,
    )
    return -chaining.GAP_COST * sum(gaps) if min(gaps) >= 0 else -np.inf


@given(ANCHORS.map(sorted))
@settings(deadline=None)
def test_first_chain_has_optimal_score(anchors):
    best_scores = []
    for anchor in anchors:
        gains = [
            score + step_score(before, anchor)
            for before, score in zip(anchors, best_scores)
        ]
        best_scores.append(anchor.seeds + chaining.ANCHOR_WORDS - 1 + max([0, *gains]))
    chains = list(chain_anchors(anchors))
    matched_words = sum(
        anchor.seeds + chaining.ANCHOR_WORDS - 1 for anchor in chains[0]
    )
    assert matched_words + sum(map(step_score, chains[0], chains[0][1:])) == max(
        best_scores
    )
    assert sorted(sum(chains, [])) == anchors


@given(st.text("abc", max_size=60), st.text("abc", max_size=60))
@settings(deadline=None)
def test_alignments_never_underestimate_edit_distance(text, source):
    for match in find_shared_passages(
        seeded(" ".join(text)), seeded(" ".join(source)), 6, 0.8
    ):
        passage = text[match.start : match.end]
        source_passage = source[match.source_start : match.source_end]
        assert (
            edit_distance(list(passage), list(source_passage)) <= match.edits
            and match.identity >= 0.8
            and len(passage) >= 6
        )


def test_edit_distance():
    assert (
        edit_distance(list("kitten"), list("sitting")) == 3
        and edit_distance([], list("ab")) == 2
    )


def test_aligns_insertions_deletions_and_swapped_passages():
    first = generate_text(80, "first").split()
    second = generate_text(70, "second")
    edited = [
        *first[:2],
        "other",
        *first[3:30],
        "two",
        "more",
        *first[30:55],
        *first[56:],
    ]
    matches = find_shared_passages(
        seeded(f"{second} {' '.join(edited)}"),
        seeded(f"{' '.join(first)} {second}"),
        50,
        0.8,
    )
    assert sorted(matches) == [(0, 70, 80, 150, 0), (70, 151, 0, 80, 4)]


def test_aligns_repetitive_text_end_to_end():
    text = "again " * 30_000
    matches = find_shared_passages(seeded(text), seeded(text), 50, 0.8)
    assert matches == [(0, 30_000, 0, 30_000, 0)]


def test_removes_only_later_occurrences_of_passages(spark):
    passage = generate_text(60, "passage")
    other_passage = generate_text(120, "other")
    sentences = [" ".join(passage.split()[start : start + 30]) for start in (0, 15, 30)]

    def pad_with_filler(text: str, seed: int) -> str:
        return f"{generate_text(40, seed)}\n{text}{generate_text(30, -seed)}"

    unchanged_rows = [
        (doc_id, pad_with_filler(f"{sentence} ", doc_id))
        for doc_id, sentence in enumerate(sentences, 1)
    ]
    unchanged_rows += [
        (5, pad_with_filler(f"{passage} ", 5)),
        (6, other_passage),
        (7, pad_with_filler(" ".join(other_passage.split()[:49]) + " ", 7)),
    ]
    unchanged_rows += make_edge_case_rows()
    duplicates = {doc_id: (passage, 5) for doc_id in range(10, 60)}
    duplicates |= {
        8: (replace_words(other_passage, range(9, 115, 15)).upper(), 6),
        9: (" ".join(other_passage.split()[60:110]), 6),
    }
    rows = unchanged_rows + [
        (doc_id, pad_with_filler(f"{text}  ", doc_id))
        for doc_id, (text, _) in duplicates.items()
    ]

    expected = [
        (doc_id, len((text or "").encode().split()), [], [], text or "")
        for doc_id, text in unchanged_rows
    ]
    for doc_id, (text, source_id) in duplicates.items():
        n_words = len(text.split())
        expected.append(
            (
                doc_id,
                70 + n_words,
                [(40, 40 + n_words)],
                [source_id],
                pad_with_filler("", doc_id),
            )
        )
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.spans)),
            row.source_ids[:1],
            row.text,
        )
        for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def make_source_and_edited_copy(seed: int) -> tuple[str, str]:
    """Generate a source and a text containing a 50-100 word copy from it with a 10-20% edit rate."""
    rng = random.Random(seed)
    copy = generate_text(rng.randint(50, 100), f"copy {seed}").split()
    original = [[word] for word in copy]
    for pos in rng.sample(
        range(1, len(copy) - 1), rng.randint(-(-len(copy) // 10), len(copy) // 5)
    ):
        original[pos] = rng.choice(
            [[f"other{seed}x{pos}"], [], [copy[pos], f"more{seed}x{pos}"]]
        )
    source = f"{generate_text(20, f'a{seed}')} {' '.join(sum(original, []))} {generate_text(20, f'b{seed}')}"
    return (
        source,
        f"{generate_text(30, f'c{seed}')} {' '.join(copy)} {generate_text(30, f'd{seed}')}",
    )


def test_edited_passages_match_all_pairs_alignment(spark):
    texts = [text for seed in range(100) for text in make_source_and_edited_copy(seed)]
    kmer_indexes = list(map(seeded, texts))
    expected = [
        (
            doc_id,
            match.start,
            match.end,
            source_id,
            match.source_start,
            match.source_end,
            match.edits,
        )
        for doc_id, text in enumerate(kmer_indexes)
        for source_id, source in enumerate(kmer_indexes[:doc_id])
        for match in find_shared_passages(text, source, 50, 0.8)
    ]
    assert len(expected) >= 95
    assert to_sorted_tuples(
        find_repeated_passages(documents(spark, enumerate(texts))).collect()
    ) == to_sorted_tuples(expected)


def test_finds_passages_with_evenly_spaced_edits(spark):
    rows, expected = [], []
    for source_id, (size, step) in enumerate(
        (size, step) for size in (50, 60, 100) for step in (5, 6, 8, 10)
    ):
        passage = generate_text(size, source_id)
        edit_positions = range(2, size - 2, step)
        rows += [
            (source_id, passage),
            (100 + source_id, replace_words(passage, edit_positions, source_id)),
        ]
        expected.append(
            (100 + source_id, 0, size, source_id, 0, size, len(edit_positions))
        )
    words = generate_text(50, "longer").split()
    rows += [
        (
            50,
            " ".join(
                word for pos, word in enumerate(words) if pos not in range(6, 46, 4)
            ),
        )
    ]
    rows += [(150, " ".join(words))]
    expected.append((150, 0, 50, 50, 0, 40, 10))
    assert to_sorted_tuples(
        find_repeated_passages(documents(spark, rows)).collect()
    ) == to_sorted_tuples(expected)


def test_earlier_fragments_do_not_mask_first_full_occurrence(spark):
    rows, expected = [], {}
    for group in range(20):
        passage = generate_text(52, f"whole {group}").split()
        first_id = 100 * group
        parts = [passage[:49], passage[3:] if group % 2 else [], *[passage] * 6]
        for doc_id, part in enumerate(parts, first_id):
            prefix, suffix = (
                [f"{side}{doc_id}x{pos}" for pos in range(20)] for side in "ab"
            )
            rows.append((doc_id, " ".join(prefix + part + suffix)))
            expected[doc_id] = [(20, 72)] if doc_id > first_id + 2 else []
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected
    assert all(
        row.doc_id // 100 * 100 + 2 <= source_id < row.doc_id
        for row in actual
        for source_id in row.source_ids
    )


def test_passages_report_source_and_edit_count(spark):
    passage = generate_text(100, "passage")
    rows = [
        (1, f"{generate_text(10, 1)} {passage}"),
        (2, replace_words(passage, [30, 60])),
        (None, passage),
    ]
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert to_sorted_tuples(actual) == [
        (2, 0, 100, 1, 10, 110, 2),
        (None, 0, 100, 1, 10, 110, 0),
    ]


def test_alignment_and_removal_reuse_text_shuffle(spark, fleet_dir, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = deduplicated_passages(spark, fleet_dir)
        rows = deduplicated_df.collect()
    assert all(len(row.text.split()) == row.n_words - row.n_removed for row in rows)
    deduplicated_df.explain()
    assert re.search(r"ReusedExchange \[key#\w+, text#", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_skips_alignment_for_tables_sharing_only_single_cells(monkeypatch):
    first, second = (
        seeded(" | ".join(generate_text(600, seed).split())) for seed in (1, 2)
    )
    monkeypatch.delattr(chaining, "align_chain")
    assert (
        chaining.join_seeds(first, second)
        and find_shared_passages(first, second, 50, 0.8) == []
    )


def test_short_repeated_word_run_alone_creates_no_candidate_pairs(spark, monkeypatch):
    rows = [
        (doc_id, f"a{doc_id} " * 30 + "the " * 30 + f"b{doc_id} " * 30)
        for doc_id in range(30)
    ]
    candidate_pairs = []
    rows += [(50, "the " * 30 + "b7 " * 30), (51, "the " * 60), (52, "the " * 60)]

    def candidates_spy(seeds, seeding, original=passages._candidates):
        candidate_pairs.extend(
            original(seeds, seeding).select("doc_id", "source_id").collect()
        )
        return original(seeds, seeding)

    monkeypatch.setattr(passages, "_candidates", candidates_spy)
    passages_df = find_repeated_passages(documents(spark, rows)).select(
        "doc_id", "start", "end", "source_id"
    )
    assert sorted(passages_df.collect()) == [(50, 0, 60, 7), (52, 0, 60, 51)]
    assert set(candidate_pairs) <= {(50, 7), (52, 51)}


def get_shuffle_bytes(plan) -> int:
    """Return the total uncompressed shuffle bytes written by an executed plan."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def test_text_is_not_shuffled_once_per_candidate_source(spark):
    # The synthetic texts permute the same sentences, so each is a candidate source for all later ones.
    sentences = [generate_text(20, seed) for seed in range(24)]
    rows = [
        (doc_id, " ".join(random.Random(doc_id).sample(sentences, len(sentences))))
        for doc_id in range(40)
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows))
    assert len(deduplicated_df.collect()) == len(rows)
    assert (
        0
        < get_shuffle_bytes(deduplicated_df._jdf.queryExecution().executedPlan())
        < 5 * sum(len(text) for _, text in rows)
    )


def test_passages_are_independent_of_tile_size(spark, monkeypatch):
    passage = generate_text(90, "passage")
    rows = [
        (
            doc_id,
            f"{generate_text(70, doc_id)}\n{replace_words(passage, range(3, 87, 6), doc_id)}",
        )
        for doc_id in range(12)
    ]
    expected = [
        (
            doc_id,
            match.start,
            match.end,
            source_id,
            match.source_start,
            match.source_end,
            match.edits,
        )
        for doc_id, text in rows
        for source_id, source in rows[:doc_id]
        for match in find_shared_passages(seeded(text), seeded(source), 50, 0.8)
    ]
    assert len(expected) == 66
    monkeypatch.setattr(passages, "TILE_SOURCE_BYTES", 5 * len(rows[0][1]))
    monkeypatch.setattr(passages, "TILE_TEXTS", 3)
    assert to_sorted_tuples(
        find_repeated_passages(documents(spark, rows)).collect()
    ) == to_sorted_tuples(expected)


@given(
    st.lists(st.text("abc", max_size=40), min_size=5, max_size=12),
    st.integers(1, 16),
    st.floats(0.5, 1),
)
@settings(deadline=None)
def test_candidate_filter_keeps_all_matching_sources(
    sequences, min_words, min_identity
):
    text, *sources = (seeded(" ".join(sequence)) for sequence in sequences)
    matching_sources = {
        i
        for i, source in enumerate(sources)
        if find_shared_passages(text, source, min_words, min_identity)
    }
    assert matching_sources <= set(
        chaining.find_candidate_sources(text, sources, min_words, min_identity)
    )


def test_candidate_filter_drops_sources_with_insufficient_overlap():
    words = generate_text(60, "passage").split()
    sources = [seeded(" ".join(words[:size])) for size in (0, 10, 30, 30, 50, 39, 60)]
    assert chaining.find_candidate_sources(
        seeded(" ".join(words)), sources, 50, 0.8
    ) == [4, 6]


def test_lookahead_never_shortens_extension(monkeypatch):
    rng = np.random.default_rng(0)
    pairs = [
        rng.integers(0, vocab_size, (2, 30))
        for vocab_size in range(2, 22)
        for _ in range(100)
    ]
    with_lookahead = [chaining._extend(text, source, 6) for text, source in pairs]
    monkeypatch.setattr(chaining, "_could_repay_an_edit", lambda *_: True)
    assert with_lookahead == [
        chaining._extend(text, source, 6) for text, source in pairs
    ]


def capture_aligned_pairs(monkeypatch) -> list:
    """Return a list that records the candidate pairs the dense search selects for alignment."""
    candidate_pairs = []

    def candidates_spy(seeds, seeding, original=passages._candidates):
        candidate_pairs.extend(
            original(seeds, seeding).select("doc_id", "source_id").collect()
        )
        return original(seeds, seeding)

    monkeypatch.setattr(passages, "_candidates", candidates_spy)
    return candidate_pairs


def test_common_header_alone_creates_no_candidate_pairs(spark, monkeypatch):
    header = generate_text(22, "header")
    candidate_pairs = capture_aligned_pairs(monkeypatch)
    rows = [
        (doc_id, " ".join([header, *(f"w{doc_id}x{pos}" for pos in range(60))]))
        for doc_id in range(40)
    ]
    # After the header, this copy shares no word trigram with its source.
    rows.append(
        (50, replace_words(" ".join(rows[7][1].split()[:52]), range(22, 52, 3)))
    )
    assert find_repeated_passages(documents(spark, rows)).collect() == [
        (50, 0, 52, 7, 0, 52, 10)
    ]
    assert candidate_pairs == [(50, 7)]


def test_fully_removes_repeated_word_runs_without_all_pairs_alignment(
    spark, monkeypatch
):
    # The first runs are below the minimum passage length, so the quick search resolves none of the later ones.
    lengths = [*[49] * 6, 60, *(170 - 3 * i for i in range(40)), 49]
    candidate_pairs = capture_aligned_pairs(monkeypatch)
    rows = [
        (doc_id, f"a{doc_id} {'the ' * length}b{doc_id}")
        for doc_id, length in enumerate(lengths)
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    expected = {
        doc_id: [(1, 1 + length)] * (doc_id > 6 and length >= 50)
        for doc_id, length in enumerate(lengths)
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected
    assert {source_id for _, source_id in candidate_pairs} == {0, 6, 7}


def test_repeated_word_run_is_covered_by_shorter_source_run():
    matches = find_shared_passages(
        seeded("again " * 140), seeded("again " * 60), 50, 0.8
    )
    assert {pos for match in matches for pos in range(match.start, match.end)} == set(
        range(140)
    )


def test_passages_around_common_phrases_match_pairwise_alignment(spark):
    rows, expected = [], []
    for pair_id in range(600):
        rng, phrase_length = random.Random(pair_id), (20, 28, 36, 43, 47)[pair_id % 5]
        words = [
            f"w{pair_id}x{pos}" for pos in range(rng.randint(52, 60) - phrase_length)
        ]
        phrase_start = rng.choice([0, len(words), rng.randrange(len(words))])
        copy = [[word] for word in words]
        # Substitute, delete or insert at every third word outside the phrase so that few seeds remain.
        for pos in (
            *range(phrase_start - 1, -1, -3),
            *range(phrase_start, len(words), 3),
        ):
            copy[pos] = rng.choice(
                3 * [[f"other{pair_id}x{pos}"]]
                + [[], [f"more{pair_id}x{pos}", words[pos]]]
            )
        source = " ".join(
            [
                *words[:phrase_start],
                generate_text(phrase_length, phrase_length),
                *words[phrase_start:],
            ]
        )
        text = " ".join(
            [
                *sum(copy[:phrase_start], []),
                generate_text(phrase_length, phrase_length),
                *sum(copy[phrase_start:], []),
            ]
        )
        source, text = rng.sample([source, text], 2)
        rows += [(pair_id, source), (1000 + pair_id, text)]
        matches = find_shared_passages(seeded(text), seeded(source), 50, 0.8)
        expected += [
            (1000 + pair_id, *match[:2], pair_id, *match[2:]) for match in matches
        ]
    assert len(expected) > 300
    actual = find_repeated_passages(documents(spark, rows)).collect()
    texts_by_id = dict(rows)
    expected_ids = next(zip(*expected))
    assert to_sorted_tuples(
        [row for row in actual if row.doc_id in expected_ids]
    ) == to_sorted_tuples(expected)
    # A segment can contain a valid passage even when the full-text alignment extends further and exceeds the edit limit.
    for doc_id, start, end, source_id, source_start, source_end, edits in actual:
        words, source_words = (
            texts_by_id[doc_id].split()[start:end],
            texts_by_id[source_id].split()[source_start:source_end],
        )
        assert (
            len(words) >= 50
            and edit_distance(words, source_words)
            <= edits
            <= max(len(words), len(source_words)) // 5
        )


def test_full_copies_and_their_source_skip_seed_join(spark, monkeypatch):
    source = generate_text(200, "source")
    joined_seeds = []

    def candidates_spy(seeds, seeding, original=passages._candidates):
        joined_seeds.extend(seeds.collect())
        return original(seeds, seeding)

    monkeypatch.setattr(passages, "_candidates", candidates_spy)
    passages_df = find_repeated_passages(
        documents(spark, enumerate([source, source, replace_words(source, [50, 120])]))
    )
    assert sorted(passages_df.collect()) == [
        (1, 0, 200, 0, 0, 200, 0),
        (2, 0, 200, 0, 0, 200, 2),
    ]
    assert joined_seeds == []
