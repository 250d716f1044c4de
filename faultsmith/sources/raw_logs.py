"""Parsing and validation of raw sensor logs: headerless, whitespace-delimited, one reading per line.

Each line is classified as blank, accepted or rejected. An accepted line has two 64-bit integers followed by at
most 24 finite numbers or missing-value markers; short lines are padded with nulls. The parsing and validation
functions take a DataFrame with a ``line_text`` column, need no shuffle, and also support streaming.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions import tokens
from faultsmith.schema import FEATURES, KEYS, READING_COLUMNS

# Carriage returns are treated as whitespace, so only a line feed ends a line.
LOG_LINE_END = "\n"

# Fast path: numbers this short cannot overflow, so one regex match accepts a typical line without tokenising it.
_SHORT_INTEGER = r"[+-]?+[0-9]{1,18}+"
_SHORT_DECIMAL = r"[+-]?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"
_TYPICAL_LINE_PATTERN = rf"\s*+{_SHORT_INTEGER}\s++{_SHORT_INTEGER}(?:\s++{_SHORT_DECIMAL}){{0,{len(FEATURES)}}}+\s*+"


def _tokenise_line() -> Column:
    return tokens.whitespace_tokens(F.col("line_text"))


def _first_invalid_key() -> Column:
    return F.get(
        F.filter(
            F.slice(_tokenise_line(), 1, len(KEYS)),
            lambda token: ~tokens.is_integer(token),
        ),
        0,
    )


def _first_invalid_number() -> Column:
    values = F.slice(_tokenise_line(), len(KEYS) + 1, len(FEATURES))
    return F.get(
        F.filter(
            values,
            lambda token: ~(tokens.is_missing_marker(token) | tokens.is_decimal(token)),
        ),
        0,
    )


def _classify_line() -> Column:
    """Classify a line as ``accepted``, ``blank``, or the first matching rejection reason."""
    return (
        F.when(tokens.matches(F.col("line_text"), _TYPICAL_LINE_PATTERN), "accepted")
        .when(F.size(_tokenise_line()) == 0, "blank")
        .when(F.size(_tokenise_line()) > len(READING_COLUMNS), "too_many_fields")
        .when(
            (F.size(_tokenise_line()) < len(KEYS)) | _first_invalid_key().isNotNull(),
            "bad_key",
        )
        .when(_first_invalid_number().isNotNull(), "bad_number")
        .otherwise("accepted")
    )


def _parse_numeric_tokens(lines: DataFrame) -> DataFrame:
    """Parse each line into ``keys`` and ``values`` arrays. Non-numeric tokens become null or NaN."""
    return lines.withColumn("tokens", _tokenise_line()).withColumns(
        {
            "keys": F.slice("tokens", 1, len(KEYS)).try_cast("array<long>"),
            "values": F.slice("tokens", len(KEYS) + 1, len(FEATURES)).try_cast(
                "array<double>"
            ),
        }
    )


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Parse the accepted lines into typed readings."""
    return _parse_numeric_tokens(
        lines.where(_classify_line() == "accepted")
    ).selectExpr(
        *[f"get(keys, {position}) AS {name}" for position, name in enumerate(KEYS)],
        *[
            f"nanvl(get(values, {position}), NULL) AS {name}"
            for position, name in enumerate(FEATURES)
        ],
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``reason``, ``token_count`` and first invalid token (``bad_token``)."""
    reason = F.col("reason")
    bad_token = F.when(reason == "bad_key", _first_invalid_key()).when(
        reason == "bad_number", _first_invalid_number()
    )
    return (
        lines.withColumn("reason", _classify_line())
        .where(~reason.isin("accepted", "blank"))
        .withColumns(
            {
                "token_count": F.size(_tokenise_line()).cast("long"),
                "bad_token": bad_token,
            }
        )
    )


def tally_lines(lines: DataFrame) -> DataFrame:
    """Count lines per file and engine. ``build_load_report`` can sum these counts across any number of loads."""
    is_accepted = F.col("verdict") == "accepted"
    numeric_values = F.array_compact(F.array_remove("values", math.nan))
    return (
        _parse_numeric_tokens(lines.withColumn("verdict", _classify_line()))
        .groupBy("file_name", F.when(is_accepted, F.get("keys", 0)).alias("engine_id"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("verdict") == "blank").alias("blank_lines"),
            F.count_if(is_accepted).alias("accepted_lines"),
            F.count_if(is_accepted & (F.size(numeric_values) == len(FEATURES))).alias(
                "complete_lines"
            ),
        )
    )


def build_load_report(line_counts: DataFrame) -> DataFrame:
    """Report each file's blank, accepted, rejected and complete lines, and the distinct engines in accepted lines."""
    return line_counts.groupBy("file_name").agg(
        *[
            F.sum(name).alias(name)
            for name in ("line_count", "blank_lines", "accepted_lines")
        ],
        F.sum(
            F.col("line_count") - F.col("blank_lines") - F.col("accepted_lines")
        ).alias("rejected_lines"),
        F.sum("complete_lines").alias("complete_lines"),
        F.count_distinct("engine_id").alias("engine_count"),
    )
