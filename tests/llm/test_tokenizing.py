"""Test that the encoder's word cache is bounded and does not change token IDs."""

import os
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from faultsmith.llm import tokenizing
from faultsmith.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    REMEMBERED_WORD_LENGTH,
    TextEncoder,
)
from tests.llm.corpus import generate_text


def test_word_cache_limits_entry_count_and_word_length(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "山川草木" * 300,
        generate_text(200, "joined").replace(" ", "/"),
        "",
        generate_text(300, "spaced"),
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [
            token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
        ] == expected
    assert 0 < len(encoder._remembered) <= 100
    assert max(map(len, encoder._remembered)) <= REMEMBERED_WORD_LENGTH
