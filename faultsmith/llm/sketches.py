"""FracMinHash sketches: fingerprint a text by all its shingle hashes in the lowest ``1 / scale`` of the hash range.

Whether a hash is sampled is independent of the text it comes from. Sketches therefore grow with their texts, merge by
union, and can estimate the containment of a short text in a much longer one (Irber et al., 2022, "FracMinHash").
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, split_batches
from faultsmith.llm.texts import SHINGLE_WORDS, shingle_hashes, word_hashes
from faultsmith.operators.joins import lookup_join

DEFAULT_SCALE = 8


def sketch(
    text: Column, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sketch of the full text as an ascending array of distinct hashes, normalizing case and whitespace.

    Null and empty texts produce an empty sketch. A text with ``s`` distinct shingles also does, with probability
    ``(1 - 1 / scale) ** s``: by default 45% at 10 words, 12% at 20 words and 1% at 40.
    """
    max_hash = np.uint64((1 << 64) // scale - 1)

    def sketch_batch(batch: pa.RecordBatch) -> pa.Array:
        shingles = shingle_hashes(word_hashes(batch["text"]), shingle_words)
        sampled = shingles.where(shingles.values <= max_hash)
        return (
            Ragged(sampled.values.view(np.int64), sampled.offsets).tally()[0].to_list()
        )

    @F.arrow_udf("array<long>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_batch(batch)
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    return scaled_sketch(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def sketch_documents(documents: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Add or replace a ``sketch`` column with the sketch of each text. Rows are neither merged nor dropped."""
    return documents.withColumn("sketch", sketch(F.col("text"), scale))


def sketch_union(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return F.sort_array(F.array_union(left, right))


def text_hash(text: Column) -> Column:
    """Hash all the words of a text. As in ``sketch``, case and whitespace are normalized and null counts as empty."""
    lowered = F.lower(F.make_valid_utf8(F.coalesce(text, F.lit(""))))
    return F.xxhash64(F.trim(F.regexp_replace(lowered, r"[\x20\x09-\x0D]+", " ")))


def estimate_jaccard(
    left: Column, right: Column, same_text: Column | bool = True
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches.

    Two empty sketches carry no information, so the result is 1 if ``same_text`` is true and 0 otherwise. If texts can
    be short, pass a comparison of their ``text_hash`` values as ``same_text``.
    """
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.size(left) + F.size(right) - overlap),
        F.lit(same_text).cast("double"),
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles that occur in ``reference``. An empty ``query`` sketch gives 1."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(1.0),
    )


def sketch_to_string(hashes: Column) -> Column:
    """Serialize a sketch to a canonical string: its size, a colon, and its hashes in hexadecimal."""
    return F.concat_ws(
        ":",
        F.size(hashes),
        F.lower(F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")),
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the sketches in each group. A merged sketch grows with its group, so the result has one row per hash."""
    return sketches.select(*by, F.explode("sketch").alias("hash")).distinct()


def containment_in_corpus(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """For each ``doc_id`` in ``sketches``, estimate the fraction of its shingles that occur in the sketched ``corpus``.

    The result is null if a document's sketch is empty. Hot hashes are spread across tasks to avoid join skew.
    """
    corpus_hashes = merge_sketches(corpus).withColumn("known", F.lit(True))
    joined = lookup_join(
        sketches.select("doc_id", F.explode_outer("sketch").alias("hash")),
        corpus_hashes,
        ["hash"],
        "left",
    )
    return joined.groupBy("doc_id").agg(
        F.try_divide(F.count("known"), F.count("hash")).alias("containment")
    )
