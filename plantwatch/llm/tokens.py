"""Token ids of whole texts by a public tokenizer file whose tokens don't cross white space.

Most words of a corpus are repeats, so each worker keeps the ids of the words it has
met, by their 64-bit hashes, and encodes only new ones. All words of a block of texts are
looked up, encoded and put together at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from plantwatch.llm.words import Words, located_words, text_blocks

VOCABULARY = "word_bpe_49k.json"
#: Closes every document.
END_OF_DOCUMENT = 2
#: Words and parts of words whose ids a worker keeps, about 250 MB; beyond that it forgets the rare ones.
CACHED_WORDS, CACHED_PARTS = 800_000, 500_000
#: The file's pattern for the parts within which its merges apply.
_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Ends the last token of every part.
_PART_END = "</w>"
#: Bytes of words that the merges alone can't encode: all but printable ASCII and, in part, Latin-1 letters.
_NOT_PLAIN = np.ones(256, bool)
_NOT_PLAIN[[ord("\n"), *range(0x21, 0x7F), *range(0x80, 0xC0), 0xC2, 0xC3]] = False
#: Parts that are encoded as one text.
_PARTS_AT_ONCE = 500

_encoders: dict[str, Encoder] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class IdRuns:
    """The ids of numbered words, in one array that grows by doubling."""

    def __init__(self) -> None:
        self.ids, self.ends, self.count = np.zeros(1 << 16, "<u4"), np.zeros(1 << 14, np.int64), 0

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append runs of the given lengths."""
        used, count = int(self.ends[self.count]), self.count + len(lengths)
        while used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while count >= len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.ids[used : used + len(ids)] = ids
        self.ends[self.count + 1 : count + 1] = used + np.cumsum(lengths)
        self.count = count

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some runs one after another, and where each run ends."""
        starts = self.ends[numbers]
        lengths = self.ends[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to the tokenizer's own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith(_PART_END)]] = True
        # Merges alone, for parts that are already lower case and joined by spaces.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = ByteLevel.alphabet()
        others = [b for b in range(256) if chr(b) not in letters]
        self.as_letters = np.arange(256, dtype="<u4")
        self.as_letters[others] = 256 + np.arange(len(others))
        self.as_letters[ord(" ")] = ord(" ")
        self._forget_words()
        self._forget_parts()

    def _forget_words(self) -> None:
        """Keep only the end of a document, as word 0."""
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.word_ids, self.uses = IdRuns(), np.zeros(1, np.int64)
        self.word_ids.add(np.array([END_OF_DOCUMENT], "<u4"), np.array([1]))

    def _forget_parts(self) -> None:
        self.parts: dict[str, int] = {}
        self.part_ids = IdRuns()

    def _forget_rare_words(self) -> None:
        """Keep words that were met more than once since the last time, unless these are too many as well."""
        often = self.uses[self.numbers] > 1
        known, (ids, ends) = self.known[often], self.word_ids.take(self.numbers[often])
        self._forget_words()
        if len(known) <= CACHED_WORDS // 2:
            self._add_words(known, ids, np.diff(ends, prepend=0))

    def _add_words(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember the ids of words by their hashes, in ascending order."""
        at, first = np.searchsorted(self.known, hashes), self.word_ids.count
        self.known = np.insert(self.known, at, hashes)
        self.numbers = np.insert(self.numbers, at, np.arange(first, first + len(hashes)))
        self.word_ids.add(ids, lengths)
        self.uses = np.append(self.uses, np.zeros(len(hashes), np.int64))

    def _learn_parts(self, parts: list[str]) -> None:
        texts = []
        for i in range(0, len(parts), _PARTS_AT_ONCE):
            raw = np.frombuffer(" ".join(parts[i : i + _PARTS_AT_ONCE]).encode(), np.uint8)
            texts.append(self.as_letters[raw].tobytes().decode("utf-32-le"))
        found = self.merges.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(text.ids, "<u4") for text in found])
        self.parts.update(zip(parts, range(self.part_ids.count, self.part_ids.count + len(parts)), strict=True))
        self.part_ids.add(ids, np.diff(np.flatnonzero(self.ends_part[ids]) + 1, prepend=0))

    def _learn(self, hashes: np.ndarray, words: Words, places: np.ndarray) -> None:
        """Encode new words, given by ascending hashes and one place of each."""
        starts, sizes = words.starts[places], words.stops[places] - words.starts[places] + 1
        ends = np.cumsum(sizes)
        together = words.raw[np.minimum(np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1]), len(words.raw) - 1)]
        together[ends - 1] = ord("\n")
        odd = _NOT_PLAIN[together]
        odd[:-1] |= (together[:-1] == 0xC2) & (together[1:] < 0xA1)
        odd = np.logical_or.reduceat(odd, ends - sizes)
        text = together.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                odd[np.searchsorted(ends, at, "right")] = True
                at = text.find(special, at + 1)
        if not odd.all():
            plain = np.repeat(~odd, sizes)
            self._add_words(hashes[~odd], *self._encoded_words(together[plain]))
        for i in np.flatnonzero(odd):
            word = text[ends[i] - sizes[i] : ends[i] - 1].decode()
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4")
            self._add_words(hashes[i : i + 1], ids, np.array([len(ids)]))

    def _encoded_words(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, each followed by a line break, and how many each has."""
        parts = _PART.findall(raw.tobytes().decode().lower())
        if unknown := [p for p in dict.fromkeys(parts) if p not in self.parts]:
            self._learn_parts(unknown)
        ids, part_ends = self.part_ids.take(np.fromiter(map(self.parts.__getitem__, parts), np.int64, len(parts)))
        # Every letter is in one part, so a word ends with the part that makes up its length.
        letters = np.cumsum((raw & 0xC0 != 0x80) & (raw != ord("\n")))[raw == ord("\n")]
        word_ends = part_ends[np.searchsorted(np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))), letters)]
        return ids, np.diff(word_ends, prepend=0)

    def documents(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids and the end-of-document id; a null text is empty."""
        if len(self.known) > CACHED_WORDS:
            self._forget_rare_words()
        if len(self.parts) > CACHED_PARTS:
            self._forget_parts()
        words = located_words(texts, exact=True)
        distinct, places, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            self._learn(distinct[new], words, places[new])
        numbers = self.numbers[np.searchsorted(self.known, distinct)][which]
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        ids, cuts = self.word_ids.take(np.insert(numbers, words.text_starts[1:], 0))
        cuts = cuts[words.text_starts[1:] + np.arange(len(texts))].tolist()
        return [ids[start:stop] for start, stop in zip([0, *cuts], cuts, strict=False)]


def encoded_chunks(batches: Iterator[pa.RecordBatch], path: str, tokens: int) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Lists of (first column, ids of the second column's text) that hold about ``tokens`` ids each."""
    chunk, held = [], 0
    for batch in batches:
        for first, texts in text_blocks(batch.column(1)):
            names = batch.column(0).slice(first, len(texts)).to_pylist()
            for name, ids in zip(names, encoder(path).documents(texts), strict=True):
                chunk.append((name, ids))
                held += len(ids)
            if held >= tokens:
                yield chunk
                chunk, held = [], 0
    if chunk:
        yield chunk
