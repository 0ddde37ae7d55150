"""Resampling, shared word passages, the conversation tree and archives on small invented tables, against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa

from sportmeter.llm import importance, prefix_trie, warc, word_graph

SCHEMA = "doc_id long, text string, score string, rank string, mark string, edges string"


def table(spark, texts: list[str | None]):
    """Documents with columns whose names the operators also use within."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def grams(text: str | None, longest: int) -> tuple[list[str], int]:
    lower = "".join(c.lower() if c <= "Z" else c for c in text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def resampled(texts: list[str | None], target: list[str | None], longest: int, percent: int) -> dict[int, tuple]:
    bucket = lambda gram: crc32(gram.encode()) % 50
    corpus, wanted = (Counter(bucket(g) for t in side for g in grams(t, longest)[0]) for side in (texts, target))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)}
    found = {}
    for i, text in enumerate(texts):
        own, n_words = grams(text, longest)
        weight = sum(gain[bucket(g)] for g in own) // max(len(own), 1)
        head = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((head + 0.5) / 2**32))), None, n_words]
    eligible = sorted((i for i in found if found[i][4] >= 5), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(eligible[:percent * len(eligible) // 100], 1):
        found[i][3] = rank
    return {i: tuple(x[:4]) for i, x in found.items()}


def test_resampling_equals_a_plain_count(spark):
    rng = random.Random(1)
    words = ["Ärger", "ÄRGER", "a1", "B", "b", "c-d", "日本", "e_f"]
    texts = [None, "", " ,.", "b"] + [", ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    target = [None, "b b a1", "日本 b"]
    for longest, percent in ((1, 10), (3, 35), (2, 100)):
        got = importance.resample(table(spark, texts), table(spark, target), percent, longest, buckets=50, min_words=5).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == resampled(texts, target, longest, percent)


def test_resampling_prefers_the_target_and_takes_empty_tables(spark):
    texts = [("apples and pears " if i % 2 else "bolts and screws ") * 10 for i in range(200)]
    docs, target = table(spark, texts), table(spark, ["pears and apples"] * 20)
    drawn = [r.doc_id for r in importance.resample(docs, target, 25).where("rank is not null").collect()]
    assert len(drawn) == 50 and sum(i % 2 for i in drawn) > 35
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).where("rank is not null").count() == 20


def test_shared_passages_equal_a_scan_of_all_windows(spark):
    rng = random.Random(2)
    passages = [[rng.choice("abcdé") * rng.randint(1, 2) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    texts = [None, "", " \n\t", "x " * 13, "x " * 40, "x\n" * 12] + [rng.choice(" \n").join(w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages)[rng.choice((0, 3)):]) for _ in range(90)]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for p in range(len(words) - 12):
            if first.setdefault(tuple(words[p:p + 13]), i) < i:
                gone[p:p + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    assert {r.doc_id: tuple(r)[1:] for r in word_graph.without_shared_passages(table(spark, texts)).collect()} == expected
    assert word_graph.without_shared_passages(table(spark, ["a", None]).limit(0)).count() == 0


def plain_tree(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
            if d:
                children[tuple(turns[c][:d - 1])].add(tuple(turns[c][:d]))
    nodes = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = [c for c in own if len(turns[c]) == len(path)]
        nodes.add((len(path), own[0], members[path[:-1]][0] if path else None, len(own), len(children[path]), sum(p not in children or not children[p] for p in below), saved,
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return nodes


def test_conversation_tree_equals_a_plain_one(spark):
    # Invented turns. Keys lie in several shards, some of them negative.
    rng = random.Random(3)
    turns = {c: [(rng.choice(["user", ""]), rng.choice(["", "hé", "yes"])) for _ in range(rng.randint(0, 5))] for c in [*range(-20, 40), *range(4090, 4110), 10**12]}
    turns[7] = [("user", "again")] * 300
    rows = [(c, None if d == 0 else d, role or None, text or None, "x") for c, said in turns.items() for d, (role, text) in enumerate(said)]
    said = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, node string").repartition(3)
    trie = prefix_trie.build_trie(said, spark.createDataFrame([(c,) for c in turns], "conv_id long"))
    got = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left").drop("node").collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_tree(turns)
    assert prefix_trie.build_trie(said.limit(0)).nodes.count() == 0


def test_blocks_of_positions_give_the_same_tree(monkeypatch):
    rng = random.Random(4)
    rows = []
    for member in range(50):
        n = rng.randint(0, 9)
        rows += [(0, d, member, rng.choice([b"a", b"b"]) if d else b"", d and 1, d == n) for d in range(n + 1)]
    rows.sort(key=lambda r: r[:2])
    whole = {r[3:] for r in map(lambda r: (*r[:10], tuple(r[10])), prefix_trie._walk(iter(rows)))}
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 10)
    assert {r[3:] for r in map(lambda r: (*r[:10], tuple(r[10])), prefix_trie._walk(iter(rows)))} == whole


def test_long_ends_are_listed_by_shard():
    batch = pa.record_batch({"node": pa.array([b"x", b"x", b"y"], pa.binary()), "ends": [[1, 2], [5000], [3]]})
    got = dict(prefix_trie._digest(prefix_trie._rows(iter([batch]), "node", "ends")))
    assert got == {b"x": hashlib.sha256(b"1,2,5000").hexdigest(), b"y": hashlib.sha256(b"3").hexdigest()}


def test_archives_of_several_tasks_are_the_same_in_every_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 20_000)
    rng = random.Random(5)
    copied = "<p>copied</p>" * 20
    pages = {i: rng.choice([copied, None, "", "short", f"<p>{i}</p>" * rng.randint(1, 60)]) for i in rng.sample(range(-10**6, 10**6), 600)}
    table = spark.createDataFrame([(i, f"http://a/{i}" if i % 3 else None, html) for i, html in pages.items()], "page_id long, url string, html string")
    written = []
    for run, rows in enumerate((table.repartition(5), table.repartition(2))):
        folder = warc.write_warc(rows, str(tmp_path / str(run)), roll_bytes=2_000)
        written.append({f.name: f.read_bytes() for f in (tmp_path / str(run)).glob("*.warc.gz")})
    assert written[0] == written[1] and len({name[:10] for name in written[0]}) > 2
    first = min(i for i, html in pages.items() if html == copied)
    long = {hashlib.sha256((html or "").encode()).hexdigest(): min(j for j, other in pages.items() if other == html) for html in set(pages.values()) if len(html or "") >= 100}
    got = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    assert set(got) == set(pages) and got[first].record_type == "response"
    for i, html in pages.items():
        digest = hashlib.sha256((html or "").encode()).hexdigest()
        refers = long.get(digest, i)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(html or ""), digest, refers if refers != i else None)
        assert got[i].record_type == ("response" if refers == i else "revisit")
