"""Test the indexed secret scan against a full scan. All credentials here are fake test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsmith.llm.queries import secret_spans
from faultsmith.llm.secrets import STANDARD_RULES, find_secrets, redact_secrets
from faultsmith.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    search_index,
    trigram_query,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'😀 é token = "{HEX}" and more',
    "PassWord:'abcdef' passwd=short API_KEY  =  a+b/c_d.e=f-g",
    "token=token: abcdefgh",
    f"AKIA{'A1' * 8} AKIA{'B' * 15} akia{'c' * 20}",
    f"{HEX[:23]} {HEX[:24]} {HEX.upper()}",
    f"\ufeff{HEX}\ufeff",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} AIza{'z' * 35} sk_live_{'q' * 24} Bearer {'t' * 30}",
    f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9} db://user:madeup@host",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"{'x' * 65_533} secret=across_segments",
    " ".join(f"é secret={i:06}" for i in range(3000)),
    f"a secret token, but no password {generate_text(50, 1)}",
]
ROWS = [
    *enumerate(TEXTS),
    *make_edge_case_rows(),
    (None, TEXTS[0]),
    (-70, TEXTS[1]),
    (0, TEXTS[3]),
]

ATOMS = st.sampled_from(["a", "b", "abc", "Cab", "[ab]", "[^a]", ".", r"\b", "(?=a)"])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(
        lambda alternatives: f"({'|'.join(alternatives)})"
    )
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "+", "*", "{2}", "{1,2}"])
    ),
    max_leaves=6,
)


def find_secrets_by_full_scan(text: str | None) -> list[tuple]:
    spans = [
        (rule.kind, *match.span())
        for rule in STANDARD_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query: TrigramQuery, text: str) -> bool:
    part_matches = (
        part in text.lower() if isinstance(part, str) else holds(part, text)
        for part in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "abc", "Cab", " "]), max_size=6).map("".join),
)
@settings(deadline=None, max_examples=500)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert holds(trigram_query(pattern), text) or not re.search(pattern, text)


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]{16,}") == TrigramQuery(
        True, frozenset({"aki", "kia"})
    )
    query = trigram_query("(foo|ba[rz])+.*end")
    assert (
        holds(query, "end baz")
        and not holds(query, "foo bar")
        and not holds(query, "bay end")
    )
    assert [
        rule.kind for rule in STANDARD_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["abc|d", "(abc)?", r"\p{L}abc", "[a[bc]]def", "äöü"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_index_returns_only_documents_with_matching_trigrams(spark):
    index = build_index(
        documents(
            spark, [(1, "xAKIAx"), (2, "aki"), (3, "kia aki"), (64, "akia"), (65, None)]
        )
    )
    actual = search_index(
        index, [trigram_query("AKIA"), trigram_query("xak|a a")]
    ).collect()
    assert to_sorted_tuples(actual) == [(0, [0b1010, 0b1010]), (1, [0b1, 0])]


def test_spans_match_full_scan(spark):
    actual = find_secrets(documents(spark, ROWS)).collect()
    assert {span.kind for row in actual for span in row.secrets} == {
        rule.kind for rule in STANDARD_RULES
    }
    assert {row.block for row in actual} == {"extra"}
    actual = [(row.doc_id, list(map(tuple, row.secrets))) for row in actual]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, find_secrets_by_full_scan(text)) for doc_id, text in ROWS
    )


def test_redaction_changes_only_secrets(spark):
    def redact_by_full_scan(text: str | None) -> str | None:
        for _, start, end in find_secrets_by_full_scan(text):
            text = text[:start] + "\0" * (end - start) + text[end:]
        return text and re.sub("\0+", "[REDACTED]", text)

    docs_df = documents(spark, ROWS)
    expected = [
        (row.doc_id, redact_by_full_scan(row.text), *row[2:])
        for row in docs_df.collect()
    ]
    assert to_sorted_tuples(redact_secrets(docs_df).collect()) == to_sorted_tuples(
        expected
    )
    assert redact_secrets(documents(spark, [])).collect() == []


def test_secret_spans_query_uses_no_python_udfs(spark, tmp_path, capsys):
    documents(spark, [(1, f"{TEXTS[0]} db://a:bcd@e"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = secret_spans(spark, str(tmp_path))
    base_spans = "assign:4:45,hex:13:45"
    assert to_sorted_tuples(result_df.collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},url_password:58:67",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
