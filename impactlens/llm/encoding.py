"""Token ids of whole texts by a public tokenizer file, encoding each distinct stretch of text once.

The supported tokenizers never merge across the start of a run of white space,
so a text's ids are those of its stretches (white space and the run of other
characters after it) put together. A batch of texts holds far fewer distinct
stretches than stretches, and a worker remembers the ids of those it has met.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes that are white space in their own right.
_SPACE_BYTES = np.zeros(256, dtype=bool)
_SPACE_BYTES[[9, 10, 11, 12, 13, 32]] = True

#: Other white space: texts with any are handed to the tokenizer whole.
_WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

#: Bytes of text encoded at a time, and stretches remembered per worker. They bound memory and change no id.
SLICE_BYTES = 8 << 20
REMEMBERED = 1_200_000
LONGEST_REMEMBERED = 64


def stretches(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The stretches of all texts in order, and for each text (and one past the last) the index of its first."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    if offsets[-1] == offsets[0] or data is None:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    data = data.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    offsets = offsets - offsets[0]
    space = _SPACE_BYTES[np.frombuffer(data, np.uint8)]
    start = np.empty(len(space), bool)
    start[0] = True
    np.logical_and(space[1:], ~space[:-1], out=start[1:])
    for i in np.flatnonzero(pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)):
        start[offsets[i] : offsets[i + 1]] = False
    start[offsets[:-1][offsets[:-1] < len(start)]] = True
    starts = np.flatnonzero(start)
    bounds = np.append(starts, len(space)).astype(np.int32)
    return (
        pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), data),
        np.searchsorted(starts, offsets),
    )


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[s : s + n]`` for each start and length, put together."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TextEncoder:
    """Encodes as ``tokenizers`` does with ``add_special_tokens=False``, strings of special tokens included."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        steps = rules["pre_tokenizer"].get("pretokenizers", [rules["pre_tokenizer"]])
        last, normalizer = steps[-1], rules["normalizer"] or {}
        lowered = [x["type"] for x in normalizer.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        if last["type"] != "ByteLevel" or last["add_prefix_space"] or (normalizer and not lowered):
            raise ValueError(f"{path}: neither a byte-level tokenizer nor a lower-casing one for words")
        #: Words drop their white space and case; a byte-level tokenizer keeps both.
        self.by_word = lowered
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {
            bytes([b]).decode("latin-1"): c
            for b, c in ((b, self._symbol(byte_level, b)) for b in range(256))
            if c
        }
        self.table = str.maketrans(self.letters)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _symbol(byte_level, b: int) -> str | None:
        """The character that stands for byte ``b`` in the vocabulary, if ``b`` occurs in UTF-8."""
        for text in (bytes([b]), bytes([0xC2, b]), bytes([b, 0x80]), bytes([b, 0xA0, 0x80]), bytes([b, 0x90, 0x80, 0x80])):
            try:
                symbols = byte_level.pre_tokenize_str(text.decode())[0][0]
            except (UnicodeDecodeError, IndexError):
                continue
            return symbols[text.index(b)]
        return None

    def _word(self, word: str) -> bytes:
        """Ids of a word of letters, with a space before it or not, straight from the merge rules."""
        if word.isascii():  # its letters stand for themselves
            symbols = word.replace(" ", self.letters[" "])
        else:
            symbols = word.encode().decode("latin-1").translate(self.table)
        return _packed([x.id for x in self.tokenizer.model.tokenize(symbols)])

    def _add(self, missing: list[str], ids: dict[str, bytes]) -> None:
        """Put the ids of ``missing`` into ``ids``; words and a mark after them are looked up apart."""
        rest, known = [], self.known
        for stretch in missing:
            body, mark = (stretch[:-1], stretch[-1]) if stretch[-1] in ".,;:!?" else (stretch, "")
            word = body[1:] if body[:1] == " " else body
            if not word.isalpha() or len(word) > LONGEST_REMEMBERED or "Σ" in word or not unicodedata.is_normalized("NFC", word):
                rest.append(stretch)
                continue
            if self.by_word:
                body = word.lower()
                if not body.isalpha():
                    rest.append(stretch)
                    continue
            found = known.get(body)
            if found is None:
                found = known[body] = self._word(body)
            if mark:
                end = known.get(mark)
                if end is None:
                    end = known[mark] = _packed(self.tokenizer.encode(mark, add_special_tokens=False).ids)
                found += end
            ids[stretch] = found
        if rest:
            for stretch, encoded in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False), strict=True):
                ids[stretch] = _packed(encoded.ids)

    def ids_of(self, distinct: list[str]) -> list[bytes]:
        """Ids of each stretch as unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new: dict[str, bytes] = {}
        self._add([x for x in distinct if x not in known], new)
        out = [new[x] if x in new else known[x] for x in distinct]
        known.update((x, y) for x, y in new.items() if len(x) <= LONGEST_REMEMBERED)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts put together, and how many each text has. Null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        pieces, index = stretches(texts)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = pieces.dictionary_encode()
        parts = pa.array(self.ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1) // 4
        return np.frombuffer(parts.buffers()[2], "<u4", ends[-1]), np.diff(ends[index])


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for this file; it stays for the worker's later tasks."""
    return TextEncoder(path)


def forget_texts() -> None:
    """Drop what the worker remembers of texts encoded by earlier tasks, to have the memory for other work."""
    text_encoder.cache_clear()


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES):
    """``batch`` in slices whose texts in ``column`` have about ``max_bytes`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(int(a), int(b - a))
