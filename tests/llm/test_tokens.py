"""Token ids equal those of the tokenizer for whole texts, also when a worker forgets words."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from plantwatch.llm import tokens
from tests.llm.texts import ODD_ROWS, prose, tokenizer_file

#: Made-up words that the tokenizer treats in a way of their own.
WORDS = ["It's", "they'll", "don’t", "naïve", "ÀÉ", "İstanbul", "ẞ", "日本語", "x y", "\x1f", "a\x7fb", "3.14", "A1b2!?", "💡💡", "µm", "é", "'S", "¡no!"]


@pytest.mark.parametrize("cached", [tokens.CACHED_WORDS, 30])
def test_ids_equal_the_tokenizers_own(monkeypatch, cached):
    monkeypatch.setattr(tokens, "CACHED_WORDS", cached)
    monkeypatch.setattr(tokens, "CACHED_PARTS", cached)
    encoder, draw = tokens.Encoder(tokenizer_file()), random.Random(cached)
    special = [t.content for t in encoder.tokenizer.get_added_tokens_decoder().values()]
    texts = [text for _, text in ODD_ROWS]
    for i in range(60):
        words = prose(i, 20, 100) + draw.choices(WORDS, k=10) + [w for s in special[:3] for w in (s, s.upper(), f"a{s}b")]
        draw.shuffle(words)
        texts.append("".join(w + draw.choice([" ", "  ", "\n", "\t", "\r\n"]) for w in words))
    for first in range(0, len(texts), 7):
        some = texts[first : first + 7]
        found = encoder.documents(pa.array(some, pa.large_string()))
        expected = [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END_OF_DOCUMENT] for t in some]
        assert [f.tolist() for f in found] == expected
