"""Rejecting documents by how a public tokeniser takes to them.

Running text of a language that a vocabulary knows takes few tokens, nearly all of them pieces
rather than raw bytes, and its tokens are spread widely. Repetition, lists, symbols and noise
show as too few characters for each token, too many raw bytes or too little entropy. What is
normal differs between scripts, so each script has a band of its own. Scripts with three or four bytes
for each letter are measured with a multilingual vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sportmeter.llm.pieces import PART_BYTES, codec, read_model
from sportmeter.llm.store import text_columns
from sportmeter.llm.textbytes import slices, sums_by
from sportmeter.llm.textstats import TextStats

#: Script: first bytes of its letters in UTF-8 (after 0xE0, the second byte), least and most characters for
#: each token, largest share of raw bytes among the tokens, and the part of the usual token entropy that
#: must be met. Neither vocabulary has pieces for the rare scripts, so only the entropy rejects these.
SCRIPTS = {
    "latin": ((*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xCB)), 1.3, 8.0, 0.10, 1.0),
    "greek or cyrillic": (range(0xCD, 0xD5), 0.9, 8.0, 0.30, 0.8),
    "hebrew or arabic": (range(0xD6, 0xDE), 0.5, 8.0, 0.60, 0.6),
    "devanagari, tamil or thai": ((0xA4, 0xA5, 0xAE, 0xAF, 0xB8, 0xB9), 0.8, 8.0, 0.65, 0.5),
    "chinese or japanese": (range(0xE3, 0xEA), 0.7, 8.0, 0.65, 0.5),
    "korean": (range(0xEA, 0xEE), 0.9, 8.0, 0.50, 0.5),
    "rare": ((*range(0xA0, 0xA4), *range(0xA6, 0xAE), *range(0xB0, 0xB8), *range(0xBA, 0xC0), 0xE1), 0.2, 8.0, 1.00, 0.5),
    "symbols": ((0xE2, *range(0xEE, 0xF5)), 0.7, 8.0, 0.60, 0.5),
}
#: Scripts from this one on are measured with the multilingual vocabulary.
MULTILINGUAL_FROM = list(SCRIPTS).index("devanagari, tamil or thai")
#: Byte-level BPE vocabulary in the folder that TOKENIZER_DIR names, and how it cuts text before merging.
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that are encoded at once.
STRETCH = 1 << 16
#: Least entropy in bits of the tokens of running text, by the logarithm (base 2) of their number.
USUAL_ENTROPY = ((5, 2.0), (6, 4.2), (7, 5.2), (8, 5.7), (9, 6.0), (10, 6.25), (12, 6.4))
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _script(stats: TextStats) -> np.ndarray:
    """The script with most letters in each text; Latin for texts without letters."""
    lead = np.where(stats.data & 0xC0 == 0x80, 0, stats.data)
    three = np.flatnonzero(stats.data == 0xE0)
    lead[three] = stats.data[three + 1]
    counts = []
    for bytes_of, *_ in SCRIPTS.values():
        members = np.zeros(256, bool)
        members[list(bytes_of)] = True
        counts.append(np.diff(np.searchsorted(np.flatnonzero(members[lead]), stats.offsets)))
    return np.argmax(counts, axis=0)


@lru_cache(maxsize=2)
def _multilingual(vocabulary: bytes) -> tuple:
    """Encoder of a byte-level BPE vocabulary, and which of its tokens are no whole characters."""
    from tiktoken import Encoding

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    broken = np.zeros(max(ranks.values()) + 1, bool)
    broken[[rank for token, rank in ranks.items() if "\ufffd" in token.decode("utf-8", "replace")]] = True
    return Encoding("multilingual", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), broken


def _measured(texts: list[str], vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens, share of raw bytes among them and their entropy for each text."""
    encoder, broken = _multilingual(vocabulary)
    tokens = [[i for at in range(0, len(t), STRETCH) for i in encoder.encode_ordinary(t[at:at + STRETCH])] for t in texts]
    counts, ids = np.array([len(t) for t in tokens]), np.array([i for t in tokens for i in t], np.int64)
    return counts, sums_by(np.append(0, np.cumsum(counts)), broken[ids]) / counts, token_entropy(ids, counts)


def _judged(batches: Iterator[pa.RecordBatch], model: bytes, multilingual: bytes) -> Iterator[pa.RecordBatch]:
    pieces = codec(model)
    _, shortest, longest, most_bytes, spread = (np.array(x) for x in zip(*((0, *v[1:]) for v in SCRIPTS.values()), strict=True))
    for part in slices(batches, limit=PART_BYTES):
        texts = part.column("text")
        stats = TextStats(texts)
        ids, tokens = pieces.encode(texts)
        n = np.maximum(tokens, 1)
        raw_bytes = sums_by(np.append(0, np.cumsum(tokens)), pieces.fallback[ids]) / n
        entropy = token_entropy(ids, tokens)
        script = _script(stats)
        other = np.flatnonzero(script >= MULTILINGUAL_FROM)
        if len(other):
            n[other], raw_bytes[other], entropy[other] = _measured(texts.take(pa.array(other)).to_pylist(), multilingual)
        per_token = stats.chars / n
        usual = np.interp(np.log2(n), *zip(*USUAL_ENTROPY, strict=True), left=0)
        within = (per_token >= shortest[script]) & (per_token <= longest[script]) & (raw_bytes <= most_bytes[script]) & (entropy >= spread[script] * usual)
        failed = (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words)
        yield pa.record_batch({
            "doc_id": part.column("doc_id").cast(pa.int64()), "n_words": stats.n_words, "word_chars": stats.word_chars, "n_symbols": stats.n_symbols.astype(np.int64),
            "n_dup_lines": stats.n_dup_lines.astype(np.int64), "n_repeat_words": stats.n_repeat_words, "base_failed": failed, "kept": ~failed & within,
            "chars_per_token": per_token, "byte_share": raw_bytes, "token_entropy": entropy, "script": pa.array(np.array(list(SCRIPTS))[script].tolist(), pa.string()),
        })


def token_entropy(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Entropy in bits of the tokens of each text; 0 for a text without tokens."""
    keys = np.sort((np.repeat(np.arange(len(counts)), counts) << 32) | ids)
    at = np.flatnonzero(np.append(True, np.diff(keys) != 0)[:len(keys)])
    found = np.diff(np.append(at, len(keys)))
    doc = keys[at] >> 32
    share = found / counts[doc]
    return np.bincount(doc, -share * np.log2(share), minlength=len(counts)) + 0.0


def _vocabulary(given: bytes | None) -> bytes:
    return given or read_model(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL))


def judge_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", multilingual: bytes | None = None) -> DataFrame:
    """One row for each document: its counts, its tokeniser figures and whether it is kept.

    `model` is a SentencePiece BPE model, `multilingual` a byte-level BPE vocabulary as tiktoken stores it, by
    default MULTILINGUAL. Counted over the whole text: words (runs without ASCII
    white space), their characters, symbols, lines equal to an earlier line, and words inside
    eight-word windows that occur twice. `base_failed` marks texts of under 20 words and those with
    over 30 % repeated words; `kept` also asks for all figures to lie in the script's band. Null and
    empty texts have 0 everywhere and are not kept. Other columns are ignored.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
              "chars_per_token double, byte_share double, token_entropy double, script string")
    return text_columns(docs, key, text).mapInArrow(partial(_judged, model=model, multilingual=_vocabulary(multilingual)), schema)


def _kept(batches: Iterator[pa.RecordBatch], model: bytes, multilingual: bytes, key: str, text: str) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, column=text, limit=PART_BYTES):
        judged = _judged(iter([pa.record_batch([part.column(key), part.column(text)], names=["doc_id", "text"])]), model, multilingual)
        yield part.filter(pa.concat_arrays([b.column("kept") for b in judged]))


def keep_good_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", multilingual: bytes | None = None) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with all their columns."""
    return docs.mapInArrow(partial(_kept, model=model, multilingual=_vocabulary(multilingual), key=key, text=text), docs.schema)
