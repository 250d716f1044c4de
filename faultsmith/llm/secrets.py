"""Find and redact credentials in documents, using only Spark SQL functions.

A trigram index selects the candidate documents for each rule, and the rule's regular expression runs only on those.
A rule with no required trigram runs on all documents.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.folds import evaluate_once, scan_left
from faultsmith.llm.trigrams import (
    MATCH_ALL,
    doc_block_id,
    build_index,
    bitmap_contains,
    search_index,
    trigram_query,
    distinct_trigrams,
)

REDACTION = "[REDACTED]"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regular expression that must not match the empty string.

    Its leftmost, non-overlapping matches are secrets, except those whose ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,256}@"),
)

STANDARD_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of every match in the full text.

    Offsets are in code points. Spans are sorted by start, then by rule order; spans from different rules may overlap.
    ``index`` may be a precomputed ``build_index`` result for these documents. Null and empty texts have no secrets.
    Every row is scanned and kept, even if it is a duplicate or its ``doc_id`` is null. An existing ``secrets`` column
    is replaced.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_index(documents, distinct_trigrams(queries))
    rows = documents.drop("secrets").select(
        F.struct("*").alias("row"), doc_block_id(F.col("doc_id")).alias("block")
    )
    text, rule_matches = F.col("row.text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        has_match = text.rlike(rule.pattern)
        if query != MATCH_ALL:
            has_match = (
                bitmap_contains(F.col("candidates")[rule_index], F.col("row.doc_id"))
                & has_match
            )
        rule_matches.append(F.when(has_match, _measure_matches(text, rule, rule_index)))
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(
            F.flatten(
                F.transform(F.array_compact(F.array(*rule_matches)), _compute_spans)
            )
        ),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    scanned = rows.join(search_index(index, queries), "block", "left").withColumn(
        "secrets", secrets
    )
    return scanned.select("row.*", "secrets")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    replacement: str = REDACTION,
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``. Overlapping secrets are replaced as one.

    All rows and other columns are preserved. Text that is null or contains no secrets is unchanged.
    """
    scanned = find_secrets(
        documents.select(
            "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
        ),
        rules,
    )
    text, spans = F.col("text"), F.col("secrets")
    redacted = F.when(F.size(spans) > 0, _blank(text, spans, replacement)).otherwise(
        text
    )
    columns = {name: F.col("rest")[name] for name in documents.columns} | {
        "text": redacted
    }
    return scanned.select(*(column.alias(name) for name, column in columns.items()))


def _measure_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the lengths of a rule's ``matches``, their capture ``groups``, and the ``gaps`` before and after them."""
    parts = {
        "matches": F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        "groups": F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
        "gaps": F.split(text, rule.pattern),
    }
    lengths = (
        F.transform(texts, lambda part: F.length(part)).alias(name)
        for name, texts in parts.items()
    )
    return F.struct(
        F.lit(rule_index).alias("rule"),
        F.lit(rule.min_length).alias("min_length"),
        *lengths
    )


def _compute_spans(found: Column) -> Column:
    """Compute spans from the cumulative match and gap lengths, since Spark returns matches without their offsets."""
    num_matches = F.size(found.matches)
    strides = F.zip_with(
        F.slice(found.gaps, 1, num_matches),
        found.matches,
        lambda gap, match: gap + match,
    )
    ends = F.slice(scan_left(strides, F.lit(0), operator.add), 2, num_matches)

    def build_span(end: Column, index: Column) -> Column:
        span = F.struct(
            (end - found.matches[index]).alias("start"),
            found.rule.alias("rule"),
            end.alias("end"),
        )
        return F.when(found.groups[index] >= found.min_length, span)

    return F.array_compact(F.transform(ends, build_span))


def _blank(text: Column, spans: Column, replacement: str) -> Column:
    """Join the segments of ``text`` outside all spans, using ``replacement`` as the separator.

    UTF-32 is fixed-width, so each segment can be sliced without rescanning the text.
    """
    starts = scan_left(spans.end, F.lit(0), F.greatest)
    ends = F.array_append(spans.start, F.length(text))

    def extract_segments(utf32_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32"),
            )

        return F.zip_with(starts, ends, extract_segment)

    return F.array_join(
        evaluate_once(F.encode(F.make_valid_utf8(text), "UTF-32"), extract_segments),
        replacement,
    )
