"""Corpus operators on small invented tables with nulls, empty texts, ties and extra columns, against plain Python."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from sportmeter.llm import classifier, licenses, line_dedup, metric_join, mixing, ngram_join, pieces, quality_rules, repeats, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, size long, words string"


def table(spark, texts: list[str | None], sources: str = "ab"):
    """Documents with columns whose names the operators also use within."""
    rows = [(i, t, None, sources[i % len(sources)] if i % 7 else None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    bases = [[rng.choice("abcdefghijkl") + str(rng.randint(0, 9)) for _ in range(60)] for _ in range(5)]
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for _ in range(60):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = "edit"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(len(sets), links), strict=True))}


def test_documents_meet_only_where_a_similarity_can_be_reached(spark):
    def pairs(rest: int) -> int:
        entries = [(1, node, 100, rest, node, 40) for node in range(40)]
        return ngram_join._all_pairs(spark.createDataFrame(entries, "gram long, node long, size int, rest int, component long, sharing long"), 75).count()

    # Two sets of 100 n-grams are similar from 86 shared ones on.
    assert (pairs(85), pairs(86)) == (0, 40 * 39 // 2)


def test_documents_that_share_many_ngrams_are_paired_once(spark, monkeypatch):
    made = []
    join = ngram_join._pairs
    monkeypatch.setattr(ngram_join, "_pairs", lambda *given: made.append(join(*given)) or made[-1])
    # Each of 20 documents lacks one of 12 n-grams that the others share.
    entries = [(gram, node, 100, 100 - gram, node, 20) for node in range(20) for gram in range(12) if gram != node % 12]
    pairs = ngram_join._all_pairs(spark.createDataFrame(entries, "gram long, node long, size int, rest int, component long, sharing long"), 75)
    assert pairs.count() == 20 * 19 // 2
    assert made[0].where("node_a < node_b").count() == 20 * 19 // 2


def near(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_line_dedup_equals_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n"] + ["\n".join(" ".join(rng.choice("abc") for _ in range(rng.choice((3, 6, 7, 8)))) for _ in range(rng.randint(0, 4))) for _ in range(50)]
    seen, expected = [], {}
    for i, t in enumerate(texts):
        left = []
        for line in (t or "").split("\n"):
            words = line.split()
            if not words or not (any(near(words, o) for o in seen if len(o) >= 6) if len(words) >= 6 else words in seen):
                left.append(line)
            seen.append(words)
        expected[i] = None if t is None else "\n".join(left)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(table(spark, texts)).collect()} == expected


def test_short_lines_go_as_exact_repeats_and_unspaced_lines_by_their_characters(spark):
    chinese, thai = "图书馆将在星期二下午举行会议讨论新的开放时间。", "ห้องสมุดจะเปิดให้บริการในวันอังคาร"
    texts = ["Read more\n第二章\n" + chinese, "Read  more\nRead less\n\n第三章\n" + thai, chinese.replace("二", "三") + "\nnew\n第二章", thai + "\n" + chinese + "\n\n"]
    got = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert got == {0: (0, texts[0]), 1: (1, "Read less\n\n第三章\n" + thai), 2: (2, "new"), 3: (2, "\n")}


def test_repeated_passages_equal_a_scan(spark):
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(60, 260))) for _ in range(12)]
    texts = [None, "", "a" * 500, "ab" * 300, "a" * 99, "a" * 100] + ["".join(rng.choice(passages)[rng.choice((0, 7)):] for _ in range(rng.randint(0, 5))) for _ in range(80)]
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        spans = sum(gone[j] and not (j and gone[j - 1]) for j in range(len(gone)))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(data, gone, strict=True) if not g)).hexdigest())
    got = repeats.remove_repeats(table(spark, texts)).drop("kept").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.RandomState(2)
    base = rng.normal(size=(6, 8))
    vectors = [(base[i % 6] + rng.normal(size=8) * 0.07).tolist() for i in range(90)] + [base[0].tolist()] * 3
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, vectors[0], None), (204, [], 1), (205, [1.0], 1)]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(len(x)) for b in range(a) if a % 2 == b % 2 and x[a] @ x[b] >= 0.98]
    counts = np.bincount(np.array(links).ravel(), minlength=len(x))
    expected = {i: (int(counts[i]), c) for i, c in enumerate(components(len(x), links))} | {i: (0, i) for i in range(200, 206)}
    got = metric_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected


def test_license_phrases_equal_a_word_scan(spark):
    rng = random.Random(5)
    parts = ["CC", "by", "BY-SA", "general", "Public", "license", "all", "rights", "reserved", "é", "MIT", "under", "Ünder", "_", "\n"]
    texts = [None, "", "Cc By cc by"] + [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        found = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        places = [k for k, _ in found]
        assert got[i] == (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))


def test_an_inner_detection_gives_way_to_an_earlier_rule(spark):
    text = "Intro. Released under the MIT License."
    row = licenses.scan_licenses(table(spark, [text])).first()
    assert (row.labels, row.score) == ("mit", 0.95)
    assert [(d.first, d.last) for d in row.detections] == [(1, 5)]


#: A way to write each of licenses.NAMES, in their order.
NAMED = (
    "MIT", "Expat", "X11", "ISC", "zlib/libpng", "Apache-2.0", "Apache Software", "Simplified BSD", "FreeBSD", "3-clause BSD", "0BSD", "BSD Zero Clause", "BSD",
    "AGPLv3", "GNU Affero General Public", "LGPLv2.1", "GNU Lesser General Public", "Library General Public", "GPLv2", "GPLv3", "GPL", "GNU General Public", "GFDL", "GNU Free Documentation",
    "MPL2", "Mozilla Public", "Eclipse Public", "EPL2", "CDDL1.1", "Common Development and Distribution", "Artistic", "Boost Software", "BSL-1.0", "Unlicense", "WTFPL", "Python Software Foundation", "PSF",
    "EUPL1.2", "European Union Public", "Microsoft Public", "OFL", "SIL Open Font", "PostgreSQL", "Ruby", "OpenSSL",
    "CC0", "CC BY-SA 4.0", "CC BY-NC-SA", "CC BY-NC-ND", "CC BY-NC", "CC BY-ND", "Attribution-ShareAlike", "Attribution-NonCommercial", "Attribution-NoDerivs", "Creative Commons",
    "Open Database", "ODbL", "proprietary", "commercial",
)
#: The sentence of each of licenses.CLAUSES, in their order.
SENTENCES = (
    "the GNU General Public License version 2 as published by the Free Software Foundation",
    *(f"the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version" for name, version in (
        ("General Public License", "2"), ("General Public License", "3"), ("Lesser General Public License", "2.1"), ("Lesser General Public License", "3"), ("Affero General Public License", "3"))),
    "The GNU General Public License is a free, copyleft license for software and other kinds of works", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    "This license, the Lesser General Public License, applies to some specially designated software packages", "This license, the Library General Public License, applies to some specially designated software",
    "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
    "This product includes software developed by the Apache Software Foundation", "This product includes software developed by the Apache Group",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement", "The name of the author may not be used to endorse or promote products",
    "No express or implied licenses to any party's patent rights are granted by this license", "Except as contained in this notice, the name of the X Consortium shall not be used in advertising",
    "This notice may not be removed or altered from any source distribution", "to any person or organization obtaining a copy of the software and accompanying documentation",
    "The contents of this file are subject to the Mozilla Public License Version 1.1", "under the terms of the Eclipse Public License v1.0", "under the terms of the Eclipse Public License v 2.0",
    "This license establishes the terms under which a given free software Package may be copied", "The intent of this document is to state the conditions under which a Package may be copied",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1", "PSF is making Python available to Licensee on an \"AS IS\" basis",
    "This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit", "for any purpose, without fee, and without a written agreement is hereby granted",
    "Permission to use, copy, modify and distribute this software and its documentation for any purpose is hereby granted", "The person who associated a work with this deed has dedicated the work to the public domain",
    "The Software shall be used for Good, not Evil", "you can buy me a beer in return", "This license governs use of the accompanying software", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    *(f"https://creativecommons.org/{path}" for path in ("licenses/by-sa/4.0/", "licenses/by-nc-sa/4.0", "licenses/by-nc-nd/2.5", "licenses/by-nc/4.0", "licenses/by-nd/3.0", "licenses/by/4.0/", "publicdomain/zero/1.0/")),
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "The software is provided \"as is\", without warranty of any kind, express or implied",
    "Redistribution and use in source and binary forms, with or without modification, are permitted", "Neither the name of the author nor the names of its contributors may be used to endorse",
    "Redistributions in binary form must reproduce the above copyright notice", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This program is distributed in the hope that it will be useful, but without any warranty", "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "This is free and unencumbered software released into the public domain", "Do what the fuck you want to public license", "you may not use this file except in compliance with the License",
    "This Source Code Form is subject to the terms of the Mozilla Public License", "The origin of this software must not be misrepresented", "dedicated to the public domain",
    "has waived all copyright and related or neighboring rights", "Copyright (c) 2019", "No part of this book may be reproduced",
    "the confidential and proprietary information of", "Unauthorized copying of this file, via any medium, is strictly prohibited", "without the prior written permission of the publisher", "Reprinted with permission",
)


def test_every_license_is_found_by_its_name_or_sentence_alone(spark):
    forms = ("licensed under {}", "A {} license.")
    wanted = [(form.format(name), label) for name, (*_, label) in zip(NAMED, licenses.NAMES, strict=True) for form in forms]
    wanted += [(text, label) for text, (*_, label) in zip(SENTENCES, licenses.CLAUSES, strict=True)]
    wanted.append(("Redistributions and use in source and binary forms, with or without modification, are permitted", "bsd"))
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(table(spark, [text for text, _ in wanted])).collect()}
    assert [(text, label, found[i]) for i, (text, label) in enumerate(wanted) if label not in found[i]] == []


def test_detections_equal_a_plain_search(spark):
    rng = random.Random(15)
    parts = ["MIT", "license", "License is", "under the", "released under the terms of the", "GPLv2", "GNU", "BSD", "x", "general public license", "commercial"]
    texts = [" ".join(rng.choice(parts) for _ in range(n)) for n in (1, 5, 20, 60, 60, 400)]
    got = {r.doc_id: [(d.first, d.last, d.label) for d in r.detections or []] for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = " " + text.lower() + " "
        found = []
        for order, (_, expression, label, _) in enumerate(licenses.signature_rules()):
            starts = [m.start() for m in re.finditer(f"(?= (?:{expression}) )", words)]
            for start, end in zip(starts, [*starts[1:], len(words)]):
                # A match ends where the next one of its rule starts.
                match = re.match(f" (?:{expression})(?= )", words[start:end] + " ")
                first = words[:start].count(" ")
                found.append((first, first + (match[0].count(" ") if match else 1) - 1, order, label))
        left = [x for x in found if not any(y[2] < x[2] and y[0] <= x[0] and y[1] >= x[1] for y in found)]
        assert got[i] == [(first, last, label) for first, last, _, label in sorted(left)]


def test_thousands_of_licenses_in_one_text(spark):
    row = licenses.scan_licenses(table(spark, ["MIT license " * 20_000])).first()
    # "MIT license" each time, and "license MIT" between two of them.
    assert (row.labels, len(row.detections)) == ("mit", 20_000 + 19_999)


def test_mix_meets_targets(spark):
    docs = table(spark, [None, ""] + ["w " * (i % 9 + 1) for i in range(600)], sources="aaaaaaaaab")
    mix = mixing.mix_sources(docs).toPandas()
    assert sorted(zip(mix.doc_id, mix.taken, strict=True)) == sorted((r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect())
    assert (mix.taken <= 3 * mix["size"]).all()
    for (size, target), rows in mix.groupby(["source_size", "target"]):
        assert target <= 3 * size + 1e-6 and abs(rows.taken.sum() - target) <= 9
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).count() == mix.copies.sum()


def test_archives_give_the_pages_back(spark):
    long = "<p>" + "ä" * 200
    pages = spark.createDataFrame([(3, "http://a/", long), (1, None, long), (2, "http://b/\r\nx", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_warc(spark, warc.write_warc(pages, roll_bytes=300)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert rows[1].payload == long.encode() and rows[3].payload_bytes == len(long.encode())
    assert rows[3].payload_digest == hashlib.sha256(long.encode()).hexdigest() and rows[1].url is None


def test_quality_model_tells_held_out_documents_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = classifier.quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("doc_id % 4 <> 2"))
    held = scores.join(labels.where("doc_id % 4 = 2"), "doc_id").toPandas()
    assert ((held.score >= 0.7) == (held.quality == 1)).mean() > 0.95


def test_rules_reject_repetition_and_keep_prose(spark):
    prose = "The committee met on Tuesday to discuss the new library. Several members asked how the building would be paid for, and whether it could open before winter begins."
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(table(spark, [prose, "spam and eggs " * 60, "too short", None]), pieces.read_model(MODEL)).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}


def test_rules_tell_text_from_noise_in_scripts_beyond_latin(spark):
    # Sentences and noise are made up for the test.
    korean = "위원회는 화요일에 모여 새 도서관에 대해 논의했다. 여러 위원들은 건물 비용을 어떻게 지불할 것인지, 그리고 겨울이 시작되기 전에 문을 열 수 있는지 물었다. 시장은 자금이 이미 준비되어 있다고 말했다."
    hindi = "समिति ने मंगलवार को नए पुस्तकालय पर चर्चा करने के लिए बैठक की। कई सदस्यों ने पूछा कि भवन का भुगतान कैसे किया जाएगा और क्या यह सर्दी शुरू होने से पहले खुल सकता है।"
    chinese = "委员会 星期二 开会 讨论 新 图书馆 的 建设。 几位 成员 询问 这座 建筑 的 费用 如何 支付, 以及 它 能否 在 冬天 开始 之前 开放。"
    georgian = "კომიტეტი სამშაბათს შეიკრიბა ახალი ბიბლიოთეკის განსახილველად. რამდენიმე წევრმა იკითხა, როგორ გადაიხდიდნენ შენობის საფასურს და შეიძლებოდა თუ არა მისი გახსნა ზამთრის დაწყებამდე."
    rng = random.Random(8)
    blocks = [(0xE000, 0xF8FF), (0x1F300, 0x1F64F), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0x904, 0x94D)]
    noise = [" ".join("".join(chr(rng.randint(*block)) for _ in range(rng.randint(2, 7))) for _ in range(40)) for block in blocks]
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(table(spark, [korean, hindi, chinese, georgian, *noise]), pieces.read_model(MODEL)).collect()}
    assert [got[i] for i in range(9)] == [True] * 4 + [False] * 5


def test_empty_tables_give_empty_results(spark):
    docs, model = table(spark, ["x"]).where("doc_id < 0"), pieces.read_model(MODEL)
    results = [ngram_join.similar_groups(docs), line_dedup.dedup_lines(docs), repeats.remove_repeats(docs), licenses.scan_licenses(docs), mixing.mix_sources(docs), pieces.encode_documents(docs, model), quality_rules.judge_documents(docs, model)]
    results.append(metric_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")))
    results.append(warc.read_warc(spark, warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"))))
    results.append(classifier.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")))
    assert [r.count() for r in results] == [0] * len(results)
