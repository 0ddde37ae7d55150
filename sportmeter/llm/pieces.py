"""SentencePiece encoding and decoding of whole columns of texts.

The vocabulary of a SentencePiece BPE model is matched against many texts at once. The distinct
words of a batch are joined to one byte string, and the sorted array of its suffixes is the index:
all places where a piece occurs form one range of that array, found by binary search. The ranges
give the edges (start, end, piece) of a segmentation lattice, which are sorted by position. The
lattice is then relaxed in rounds: in every word the best-scored edge that spans exactly two
neighbouring tokens joins them, until none is left. That is the rule by which such a model
segments text, so the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sportmeter.llm.store import text_columns
from sportmeter.llm.textbytes import ranges, slices, span_hashes, sums_by, utf8

#: Texts are tokenised in parts of so many bytes, each of which takes a hundred times as much memory.
PART_BYTES = 256 << 10
#: Stands for the mark of a space (U+2581) while matching; no UTF-8 text holds this byte.
SPACE = 0xFF
MARK = "▁".encode()
#: Words whose tokens a worker process remembers; beyond that it starts afresh. It lives on after its tasks, beside
#: whatever needs the memory then, and only frequent words are worth it.
REMEMBERED = 1 << 18
NONE = np.int64(2**62)
#: Pieces are compared in steps of eight bytes, at most so many.
EIGHTS = 7


def read_model(path: str) -> bytes:
    """The model file's bytes, to be sent to the tasks with the function that uses them."""
    with open(path, "rb") as f:
        return f.read()


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        pieces = [vocabulary.id_to_piece(i).encode().replace(MARK, bytes([SPACE])) for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        surface = []
        normal = []
        for i in ids:
            if vocabulary.is_byte(i):
                self.byte_ids[int(pieces[i][3:5], 16)] = i
                surface.append(bytes([int(pieces[i][3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                surface.append(b"")
            else:
                surface.append(pieces[i].replace(bytes([SPACE]), b" "))
                normal.append(i)
        if any(bytes([SPACE]) in pieces[i].lstrip(bytes([SPACE])) for i in normal):
            raise ValueError("a piece spans two words; this encoder needs pieces within words")
        self.ids = np.array(normal, np.int64)
        self.lengths = np.array([len(pieces[i]) for i in normal])
        if self.lengths.max() > 8 * EIGHTS:
            raise ValueError(f"a piece is longer than {8 * EIGHTS} bytes")
        self.low, self.high = (np.array([np.frombuffer(pieces[i].ljust(8 * EIGHTS, fill), ">u8") for i in normal]).astype(np.uint64) for fill in (b"\0", b"\xff"))
        scores = np.array([-vocabulary.get_score(i) for i in normal])
        self.rank = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        self.fallback = np.zeros(len(ids), bool)
        self.fallback[self.byte_ids] = True
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_lengths = np.array([len(x) for x in surface])
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_at, self.known_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and the number of tokens of each text (none for empty or null)."""
        parts = [bytes([SPACE]) + t.replace(b" ", b"\xff").replace(MARK, b"\xff") if t else b"" for t in texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(b"".join(parts), np.uint8)
        offsets = np.cumsum([0, *map(len, parts)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(parts), np.int64)
        first = data == SPACE
        first[1:] &= ~first[:-1]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        rows = self._rows(hashes)
        if (rows < 0).any():
            if len(self.known) > REMEMBERED:
                self._forget()
                rows[:] = -1
            new = np.flatnonzero(rows < 0)
            order = new[np.argsort(hashes[new])]
            order = order[np.append(True, np.diff(hashes[order]) != 0)]
            self._learn(data, hashes[order], starts[order], ends[order])
            rows = self._rows(hashes)
        counts = self.known_counts[rows]
        return self.pool[ranges(self.known_at[rows], counts)], sums_by(np.searchsorted(starts, offsets), counts)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word is remembered, or -1."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        rows = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[rows] == hashes, rows, -1)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words not seen before and remember their tokens."""
        ids, counts = self._segment(data[ranges(starts, ends - starts)], ends - starts)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.known_at = np.insert(self.known_at, at, len(self.pool) + np.cumsum(counts) - counts)
        self.known_counts = np.insert(self.known_counts, at, counts)
        self.pool = np.concatenate([self.pool, ids])

    def _edges(self, data: np.ndarray, sizes: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of all pieces, as sorted keys (start, length) with the pieces' positions.

        A zero byte after every word keeps pieces from matching across words. The suffixes are
        sorted by their first eight bytes; longer pieces compare the rest within their range.
        """
        apart = np.zeros(len(data) + len(sizes) + 8 * EIGHTS, np.uint64)
        shift = np.repeat(np.arange(len(sizes)), sizes)
        apart[np.arange(len(data)) + shift] = data
        eight = np.zeros(len(apart), np.uint64)
        for i in range(8):
            eight[:len(apart) - i] |= apart[i:] << np.uint64(56 - 8 * i)
        places = chars + shift[chars]
        order = np.argsort(eight[places])
        suffixes = eight[places[order]]
        low, high = np.searchsorted(suffixes, self.low[:, 0], "left"), np.searchsorted(suffixes, self.high[:, 0], "right")
        found = high - low
        at = order[ranges(low, found)]
        piece = np.repeat(np.arange(len(found)), found)
        long = np.flatnonzero(self.lengths[piece] > 8)
        fits = np.ones(len(piece), bool)
        for i in range(1, EIGHTS):
            long = long[self.lengths[piece[long]] > 8 * i]
            rest = eight[places[at[long]] + 8 * i]
            fits[long] &= (rest >= self.low[piece[long], i]) & (rest <= self.high[piece[long], i])
        piece = piece[fits]
        keys = chars[at[fits]] * 64 + self.lengths[piece]
        by_position = np.argsort(keys)
        return keys[by_position], piece[by_position]

    def _segment(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words that lie one after another in `data`, and their numbers."""
        chars = np.flatnonzero((data & 0xC0 != 0x80) | (data == SPACE))
        keys, pieces = self._edges(data, sizes, chars)
        keys, pieces = np.append(keys, NONE), np.append(pieces, -1)

        def lookup(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            wanted = start * 64 + np.minimum(end - start, 63)
            at = np.searchsorted(keys, wanted)
            return np.where(keys[at] == wanted, pieces[at], -1)

        rank = np.append(self.rank, NONE)
        words = np.cumsum(sizes) - sizes
        kept = np.zeros(len(data), bool)
        kept[chars] = True
        begin = chars
        word = np.searchsorted(words, begin, "right") - 1
        while len(begin):
            # `begin` holds the token starts of the words that can still change.
            n = len(begin)
            last = np.append(word[1:] != word[:-1], True)
            word_end = words[word] + sizes[word]
            end = np.where(last, word_end, np.append(begin[1:], 0))
            pair_end = np.where(last, 0, np.append(end[1:], 0))
            cost = np.full(n, NONE)
            inner = np.flatnonzero(~last)
            cost[inner] = rank[lookup(begin[inner], pair_end[inner])]
            heads = np.flatnonzero(np.append(True, last[:-1]))
            best = np.minimum.reduceat(cost, heads)
            lengths = np.diff(np.append(heads, n))
            hit = np.flatnonzero((cost == np.repeat(best, lengths)) & (cost < NONE))
            hit = hit[np.append(True, word[hit[1:]] != word[hit[:-1]])] if len(hit) else hit
            kept[begin[hit + 1]] = False
            stay = np.repeat(best < NONE, lengths)
            stay[hit + 1] = False
            begin, word = begin[stay], word[stay]
        start = np.flatnonzero(kept)
        end = np.append(start[1:], len(data))
        piece = lookup(start, end)
        counts = np.where(piece < 0, end - start, 1)
        ids = np.repeat(self.ids[piece], counts)
        spelled = np.repeat(piece < 0, counts)
        ids[spelled] = self.byte_ids[data[ranges(start[piece < 0], counts[piece < 0])]]
        return ids.astype(np.int32), sums_by(np.searchsorted(start, np.append(words, len(data))), counts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of `counts` token ids, without the space put before every text."""
        lengths = self.surface_lengths[ids]
        data = self.surface[ranges(self.surface_starts[ids], lengths)].tobytes()
        ends = np.cumsum(sums_by(np.append(0, np.cumsum(counts)), lengths))
        return [data[a + (data[a:a + 1] == b" "):b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if len(ends) else []


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and Python process."""
    return PieceCodec(model)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = codec(model)
    for part in slices(batches, limit=PART_BYTES):
        texts = part.column("text")
        ids, counts = pieces.encode(texts)
        data, offsets = utf8(texts)
        original = data.tobytes().replace(MARK, b" ") if MARK in data.tobytes() else None
        decoded = pieces.decode(ids, counts)
        if original is None:
            raw = data.tobytes()
            exact = [raw[a:b] == t for a, b, t in zip(offsets[:-1], offsets[1:], decoded, strict=True)]
        else:
            exact = [(t or "").encode() == d for t, d in zip(texts.to_pylist(), decoded, strict=True)]
        yield pa.record_batch({
            "doc_id": part.column("doc_id").cast(pa.int64()), "n_tokens": counts.astype(np.int64),
            "token_ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids)),
            "exact": pa.array(exact, pa.bool_()),
        })


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back.

    Returns (doc_id, n_tokens, token_ids, exact). Null and empty texts have no tokens. A text that holds
    U+2581 comes back with spaces in its place, which the format cannot tell apart. Repeated rows
    are encoded each on their own; other columns are ignored.
    """
    return text_columns(docs, key, text).mapInArrow(partial(_encoded, model=model), "doc_id long, n_tokens long, token_ids array<int>, exact boolean")


def _decoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = codec(model)
    for part in batches:
        lists = part.column("token_ids")
        counts = np.array([len(x) if x is not None else 0 for x in lists.to_pylist()], np.int64)
        ids = lists.flatten().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = [t.decode("utf-8", "replace") for t in pieces.decode(ids, counts)]
        yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()), "text": pa.array(texts, pa.string())})


def decode_documents(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from the (doc_id, token_ids) that `encode_documents` returns; null ids give empty text."""
    return tokens.select("doc_id", "token_ids").mapInArrow(partial(_decoded, model=model), "doc_id long, text string")
