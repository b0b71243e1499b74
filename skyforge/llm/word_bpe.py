"""Token ids of many texts at once for a word-level byte-pair vocabulary.

The vocabulary file (tokenizers' JSON format) lower-cases, drops white space and marks word ends, so the
ids of a word depend on nothing around it, and each distinct word needs encoding only once. Pieces of
ASCII and Latin-1 letters, digits and signs go through the faster tiktoken engine, which is given the same
merges; words with anything else go through the tokenizer itself.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from skyforge.llm.word_hashes import WHITE_SPACE, hash_segments, text_chunks, word_starts

_WORD_END = "</w>"
_MARK = "\x01"  # stands for the word end inside tiktoken
_LETTER, _DIGIT, _SIGN, _WHITE = range(4)


def _byte_classes() -> np.ndarray:
    out = np.full(256, _SIGN, dtype=np.uint8)
    out[list(WHITE_SPACE)] = _WHITE
    out[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
    out[range(48, 58)] = _DIGIT
    out[128:] = _LETTER
    return out


def _odd_places(data: np.ndarray) -> np.ndarray:
    """Bytes that only the tokenizer itself may handle: contractions, its special tokens, control
    characters, and all but the letters of Latin-1 (a lead byte 0xC3)."""
    odd = np.zeros(256, dtype=bool)
    odd[[*range(32), 127, ord("'"), ord("<"), *range(0xC0, 256)]] = True
    odd[[*WHITE_SPACE, 0xC3]] = False
    found = odd[data]
    sign = (data[1:] == 0x97) | (data[1:] == 0xB7)  # the signs for times and divided by
    found[1:] |= sign & (data[:-1] == 0xC3)
    return found


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all given ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordEncoder:
    """Encodes texts; remembers the ids of up to ``most_kept`` distinct pieces between calls."""

    def __init__(self, path: str, most_kept: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte_of, ranks = _byte_of_character(), {}
        for token, rank in vocabulary.items():
            ends = token.endswith(_WORD_END) and token != _WORD_END
            body = token[:-len(_WORD_END)] if ends else token
            if all(c in byte_of for c in body):
                ranks.setdefault(bytes(byte_of[c] for c in body) + _MARK.encode() * ends, rank)
        self.is_end = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.is_end[[rank for token, rank in ranks.items() if token.endswith(_MARK.encode())]] = True
        self.engine = tiktoken.Encoding("words", pat_str=rf"[^{_MARK}]+{_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.most_kept = most_kept
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, odd: np.ndarray) -> None:
        """Encode pieces not seen before."""
        plain = np.flatnonzero(~odd)
        order = np.concatenate([plain, np.flatnonzero(odd)])
        marked = np.full(int((lengths[plain] + 1).sum()), ord(_MARK), dtype=np.uint8)
        marked[_ranges(np.cumsum(lengths[plain] + 1) - lengths[plain] - 1, lengths[plain])] = data[_ranges(starts[plain], lengths[plain])]
        ids = self.engine.encode_to_numpy(marked.tobytes().decode().lower()).astype(np.int32)
        counts = np.diff(np.flatnonzero(self.is_end[ids]), prepend=-1)
        words = [data[a:a + n].tobytes().decode() for a, n in zip(starts[odd], lengths[odd])]
        others = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        counts = np.concatenate([counts, np.array([len(x) for x in others], dtype=np.int64)])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in others for i in x], dtype=np.int32)])
        known = np.concatenate([self.hashes, hashes[order]])
        places = np.concatenate([self.places, np.arange(len(self.places), len(known))])
        sort = np.argsort(known, kind="stable")
        self.hashes, self.places = known[sort], places[sort]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every text; null texts have none."""
        out: list[np.ndarray] = []
        classes = _byte_classes()
        for _, data, offsets in text_chunks(column):
            words, _ = word_starts(data, offsets)
            if not len(words):
                out += [np.zeros(0, np.int32)] * (len(offsets) - 1)
                continue
            kind = classes[data]
            begins = np.zeros(len(data), dtype=bool)
            begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
            odd = np.flatnonzero(np.logical_or.reduceat(_odd_places(data), words))
            limits = np.append(words, len(data))
            begins[_ranges(words[odd], limits[odd + 1] - words[odd])] = False  # these words stay whole
            begins[words] = True
            begins &= kind != _WHITE
            starts = np.flatnonzero(begins)
            codes, distinct = pd.factorize(hash_segments(data, starts, lower=True))
            if len(self.hashes) + len(distinct) > self.most_kept:
                self._forget()
            found = np.searchsorted(self.hashes, distinct)
            new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[found] != distinct) if len(self.hashes) else np.arange(len(distinct))
            if len(new):
                first = np.empty(len(distinct), dtype=np.int64)
                first[codes[::-1]] = np.arange(len(codes))[::-1]
                at = first[new]
                is_odd = np.zeros(len(words), dtype=bool)
                is_odd[odd] = True
                white = np.flatnonzero(kind == _WHITE)
                stops = np.minimum(np.append(starts, len(data))[at + 1], np.append(white, len(data))[np.searchsorted(white, starts[at])])
                self._learn(data, distinct[new], starts[at], stops - starts[at], is_odd[np.searchsorted(words, starts[at], side="right") - 1])
                found = np.searchsorted(self.hashes, distinct)
            place = self.places[found][codes]
            lengths = self.counts[place]
            tokens = self.ids[_ranges(self.starts[place], lengths)]
            borders = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
            out += [tokens[a:b] for a, b in zip(borders[:-1], borders[1:])]
        return out
