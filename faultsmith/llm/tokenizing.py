"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from faultsmith.llm.arrays import Ragged, expand_ranges, split_batches
from faultsmith.llm.shipping import broadcast_with_code
from faultsmith.llm.texts import select_document_texts

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN = np.dtype("<u4")

REMEMBERED_WORDS = 1_000_000
REMEMBERED_WORD_LENGTH = 48
_CHUNK_BYTES = 2 << 20
_WORDS_PER_CALL = 32
_SPACING_PROBE = "It's 12  small\twords,\n and then ( more ) ."


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). The tokenizer file defaults to one in ``TOKENIZER_DIR``.

    A null or empty text yields one piece containing only ``end_id``. Each input row is a separate document, even if it
    is a duplicate or its ``doc_id`` is null. Other columns are ignored, and an empty input yields no rows.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encoder = broadcast_with_code(
        documents.sparkSession, TextEncoder(path.read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes=_CHUNK_BYTES):
            encoded = encoder.value.encode(chunk["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            doc_lengths = encoded.lengths() + 1
            counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(doc_lengths)), counts)
            pieces = expand_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(doc_lengths[rows] - pieces * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * capacity,
                    "length": lengths,
                    "ids": Ragged.from_lengths(ids, lengths).to_binary(),
                }
            )

    return select_document_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class TextEncoder:
    """Encodes texts within a Spark task, caching the token ids of short words if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._encodes_word_by_word:
            return self._encode_each(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        word_tokens = pa.array(
            self._spell(dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids = Ragged.from_binary(word_tokens.take(dict_array.indices), TOKEN)
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_word_by_word(self) -> bool:
        full_text = self._encode_each([_SPACING_PROBE])
        by_word = self._encode_each(_SPACING_PROBE.split())
        return np.array_equal(full_text.values, by_word.values)

    def _spell(self, words: list[str]) -> list[bytes]:
        cache = self._remembered
        word_tokens = list(map(cache.get, words))
        misses = [index for index, ids in enumerate(word_tokens) if ids is None]
        for index, ids in zip(
            misses,
            self._encode_words([words[index] for index in misses])
            .to_binary()
            .to_pylist(),
        ):
            word_tokens[index] = ids
            # Cache only short words: in scripts without spaces, a word is a whole paragraph and rarely repeats.
            if len(words[index]) <= REMEMBERED_WORD_LENGTH:
                cache[words[index]] = ids
        # Frequent words tend to be cached first, so evict the newest entries.
        if len(cache) > REMEMBERED_WORDS:
            for _ in range(len(cache) - REMEMBERED_WORDS * 3 // 4):
                cache.popitem()
        return word_tokens

    def _encode_words(self, words: list[str]) -> Ragged:
        """Encode words in batches to amortise call overhead, using offsets to map tokens back to words."""
        ids, starts, base_offset = [], [], 0
        for text in map(" ".join, batched(words, _WORDS_PER_CALL)):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += [base_offset + start for start, _ in encoding.offsets]
            base_offset += len(text) + 1
        return Ragged(
            np.array(ids, TOKEN),
            np.searchsorted(starts, np.cumsum([0, *(len(word) + 1 for word in words)])),
        )

    def _encode_each(self, texts: list[str]) -> Ragged:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Ragged.from_lengths(
            np.fromiter(chain.from_iterable(ids), TOKEN), list(map(len, ids))
        )
