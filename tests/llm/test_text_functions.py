"""Batch functions against plain Python on small invented texts, and token ids against the SentencePiece library."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sportmeter.llm.ngram_join import _allowed, _profiles, set_marks, wide_marks
from sportmeter.llm.pieces import PieceCodec, codec, read_model
from sportmeter.llm.quality_rules import token_entropy
from sportmeter.llm.textbytes import slices
from sportmeter.llm.textstats import TextStats

ODD = [None, "", " ", "\n\n", "a\na", "é é\té\n\né é\té", "  a   b ", "日本語の長い文章です。", "x▁y", "\x00a\x00", "a" * 300, "12345", "<s> <unk> <0x41>", "😀😀"]


@pytest.fixture(scope="module")
def pieces():
    return codec(read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def random_texts(n: int, parts: str, longest: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_token_ids_equal_the_library(pieces):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ODD + random_texts(2000, "abé 日▁ing the\n", 60)
    ids, counts = pieces.encode(pa.array(texts))
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert own.tolist() == (library.encode(text) if text else [])
    assert [t.decode() for t in pieces.decode(ids, counts)] == [(t or "").replace("▁", " ") for t in texts]


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts_equal_plain_counts():
    texts = ODD + random_texts(2000, "ab \n é#", 90) + [""]
    s = TextStats(pa.array(texts))
    got = zip(*(x.tolist() for x in (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words)), strict=True)
    assert list(got) == [counted(t) for t in texts]


def test_token_entropy():
    ids, counts = np.array([5, 5, 5, 5, 1, 2, 3, 4]), np.array([4, 0, 4])
    assert token_entropy(ids, counts).tolist() == [0.0, 0.0, 2.0]


def test_set_marks_never_differ_in_more_places_than_the_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 900, dtype=np.uint64)
    sets = [set(), set(pool[:1].tolist()), *(set(rng.choice(pool, rng.integers(1, 800), replace=False).tolist()) for _ in range(30))]
    sizes = np.array([len(s) for s in sets])
    columns = set_marks(np.array([v for s in sets for v in sorted(s)], np.uint64), sizes)
    marks = np.stack(list(columns.values()), axis=1).view(np.uint64)
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            differing = int(np.bitwise_count(marks[a] ^ marks[b]).sum())
            assert differing <= len(x ^ y) and (len(x ^ y) - differing) % 2 == 0


def test_wide_marks_rule_out_large_sets_that_share_half_and_no_similar_ones():
    pool = np.random.default_rng(5).permutation(np.arange(1, 40_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for size in (300, 1000, 2800, 9000):
        sets = [pool[:size], pool[size // 2:size // 2 + size], pool[size // 8:size // 8 + size]]
        sizes = np.full(3, size)
        wide = wide_marks(np.concatenate(sets), np.repeat(np.arange(3), size), sizes)
        pairs = pa.record_batch({"a": [0, 0], "b": [1, 2], "size_a": sizes[:2], "size_b": sizes[:2], "wide_a": wide.take(pa.array([0, 0])), "wide_b": wide.take(pa.array([1, 2]))})
        assert [p.column("b").to_pylist() for p in _allowed(iter([pairs]), 75)] == [[2]]


def test_n_grams_are_counted_over_more_than_one_slice_of_texts():
    texts = ["one two three four five " + " ".join(f"{i}x{n}" for n in range(150_000)) for i in range(3)]
    rows = list(_profiles(iter([pa.record_batch({"doc_id": [0, 1, 2], "text": texts})]), 5))
    assert len(rows) > 2 and sum(sum(r.column("gram").to_pylist()) for r in rows) == 1


def test_a_part_of_a_batch_does_not_keep_the_batch():
    before, sizes = pa.total_allocated_bytes(), []
    for part in slices(iter([pa.record_batch({"text": ["x" * 10_000] * 100})]), limit=100_000):
        sizes.append(len(part))
    assert sum(sizes) == 100 and len(sizes) == 10
    assert part.column("text")[0].as_py() == "x" * 10_000
    assert pa.total_allocated_bytes() - before < 300_000


def test_a_codec_remembers_a_bounded_number_of_words():
    pieces = PieceCodec(read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for part in range(10):
        ids, counts = pieces.encode(pa.array([" ".join(f"w{i}" for i in range(part * 60_000, (part + 1) * 60_000))]))
        assert len(ids) == counts[0] > 60_000
    assert sum(x.nbytes for x in (pieces.known, pieces.known_at, pieces.known_counts, pieces.pool)) < 20_000_000
