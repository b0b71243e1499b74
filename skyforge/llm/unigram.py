"""SentencePiece-style unigram encoding and decoding.

Of all ways to write a text as pieces, the one with the largest sum of log scores is chosen (Viterbi).
The pieces lie in a double-array trie over their bytes. A space is written as the marker U+2581, also
before the first word; bytes that no piece covers become byte pieces, so decoding always restores
the text. Pieces hold the marker at their start only, so each word with the space before it can be encoded
on its own: all distinct words of a batch advance through the trie together.

Null texts stay null; an empty text has no pieces. Repeated rows get equal results, an empty table an
empty one, and other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyforge.llm.documents import unused_name
from skyforge.llm.word_hashes import hash_segments, text_chunks

MARKER = "▁"
SPACE = 0x20


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer lists of ids are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node s has the child base[s] + byte if check[] there is s; ``piece`` is the id that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> DoubleArrayTrie:
    children: list[dict[int, int]] = [{}]
    ends = {}
    for text, number in pieces.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = number
    size = 2 * len(children) + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = bytearray(b"\x01") * size
    free[0] = 0
    slot, todo, lowest = {0: 0}, [0], 1
    while todo:
        node = todo.pop()
        at = slot[node]
        piece[at] = ends.get(node, -1)
        if not children[node]:
            base[at] = size - 256  # leads nowhere
            continue
        own = sorted(children[node])
        lowest = free.find(1, lowest)
        start = lowest
        while not all(free[start - own[0] + b] for b in own) or start < own[0]:
            start = free.find(1, start + 1)
        base[at] = start - own[0]
        for byte in own:
            child = children[node][byte]
            slot[child] = start - own[0] + byte
            free[slot[child]] = 0
            check[slot[child]] = at
            todo.append(child)
    return DoubleArrayTrie(base, check, piece)


@dataclass(frozen=True)
class UnigramModel:
    """Bytes and log score of every piece (none for control pieces), the trie, and the id of each byte's piece."""

    texts: list[bytes]
    scores: np.ndarray
    trie: DoubleArrayTrie
    byte_ids: np.ndarray

    @staticmethod
    def read(path: str) -> UnigramModel:
        """From a SentencePiece model file. A file made by merging has ranks, not log scores; there
        piece number r counts as 1 / r as frequent as the first."""
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        n = file.get_piece_size()
        plain = [i for i in range(n) if not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i) or file.is_byte(i))]
        scores = np.array([file.get_score(i) for i in range(n)])
        if all(scores[i] == np.rint(scores[i]) for i in plain):
            scores = -np.log(2 - scores)
        texts = [b""] * n
        for i in plain:
            texts[i] = file.id_to_piece(i).replace(MARKER, " ").encode()
        byte_ids = np.array([file.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        for b, i in enumerate(byte_ids):
            texts[i] = bytes([b])
        trie = build_trie({texts[i]: i for i in plain if texts[i].rfind(b" ") < 1})
        scores[byte_ids] = scores[plain].min() - 10
        return UnigramModel(texts, scores, trie, byte_ids)

    def best_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the piece ids of all given words in a row, the number of pieces of each)."""
        trie, scores = self.trie, self.scores
        order = np.argsort(-lengths, kind="stable")
        firsts = np.cumsum(lengths[order] + 1) - lengths[order] - 1  # one more place than bytes
        text = np.zeros(int((lengths + 1).sum()), dtype=np.int64)
        text[_ranges(firsts, lengths[order])] = data[_ranges(starts[order], lengths[order])]
        best = np.full(len(text), -np.inf)
        best[firsts] = 0
        last_piece, came_from = np.zeros(len(text), np.int32), np.zeros(len(text), np.int64)
        alive = np.searchsorted(-lengths[order], -np.arange(int(lengths.max())), side="left")  # words longer than i
        for i, n in enumerate(alive):
            here = firsts[:n] + i
            fallback = self.byte_ids[text[here]]
            total = best[here] + scores[fallback]
            better = total > best[here + 1]
            to = here[better] + 1
            best[to], last_piece[to], came_from[to] = total[better], fallback[better], here[better]
            node, left = np.zeros(n, np.int64), lengths[order[:n]] - i
            at, begin = here, here
            while len(at):
                child = trie.base[node] + text[at]
                go = trie.check[child] == node
                node, begin, at, left = child[go], begin[go], at[go] + 1, left[go] - 1
                piece = trie.piece[node]
                total = best[begin] + scores[piece]
                better = (piece >= 0) & (total > best[at])
                to = at[better]
                best[to], last_piece[to], came_from[to] = total[better], piece[better], begin[better]
                go = left > 0
                node, begin, at, left = node[go], begin[go], at[go], left[go]
        chosen = np.zeros(len(text), dtype=bool)
        at = firsts + lengths[order]
        begin = firsts
        while len(at):
            go = at > begin
            at, begin = at[go], begin[go]
            chosen[at] = True
            at = came_from[at]
        ids = last_piece[chosen]
        counts = np.add.reduceat(chosen, firsts, dtype=np.int64)
        back = np.argsort(order)
        return ids[_ranges((np.cumsum(counts) - counts)[back], counts[back])], counts[back]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for _, data, offsets in text_chunks(column):
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                out += [np.zeros(0, np.int32)] * (len(offsets) - 1)
                continue
            data = np.insert(data, offsets[filled], SPACE)
            offsets = offsets + np.searchsorted(filled, np.arange(len(offsets)))
            starts = np.flatnonzero(data == SPACE)
            codes, distinct = pd.factorize(hash_segments(data, starts, separators=()))
            first = np.empty(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            ids, counts = self.best_pieces(data, starts[first], np.diff(starts, append=len(data))[first])
            places = (np.cumsum(counts) - counts)[codes]
            tokens = ids[_ranges(places, counts[codes])]
            borders = np.concatenate([[0], np.cumsum(counts[codes])])[np.searchsorted(starts, offsets)]
            out += [tokens[a:b] for a, b in zip(borders[:-1], borders[1:])]
        return out


def encode_documents(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each text."""
    model = UnigramModel.read(model_path)  # as large as the vocabulary
    place = docs.columns.index(text_column)
    name = unused_name(docs, ids_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            column = batch.column(place)
            ids = model.encode(column)
            borders = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32(), mask=np.append(column.is_null().to_numpy(zero_copy_only=False), False))
            lists = pa.ListArray.from_arrays(borders, pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
            yield pa.record_batch([*batch.columns, lists], names=[*batch.schema.names, name])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each list of piece ids stands for."""
    texts = UnigramModel.read(model_path).texts
    place = encoded.columns.index(ids_column)
    name = unused_name(encoded, text_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in texts])
        starts, joined = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(texts), dtype=np.uint8)
        for batch in _in_parts(batches):
            column = batch.column(place)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            raw = joined[_ranges(starts[ids], lengths[ids])].tobytes()
            borders = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
            words = [None if null else raw[a + 1:b].decode() for a, b, null in zip(borders[:-1], borders[1:], column.is_null().to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(words, pa.string())], names=[*batch.schema.names, name])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())]))
