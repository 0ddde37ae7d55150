"""Finding license text in documents with ordered signature rules.

A text is seen as its words in lower case. Each rule has a keyword, a regular expression over the
words, a label and a place in the order. Whatever the expression matches holds a word that is the
keyword, alone or with a version after it ("gplv3"). A single expression looks for any keyword first, so
most texts meet no rule; the others meet only the rules whose keyword they hold. Where one
detection lies within another, the one whose rule comes first stays.

Everything is a DataFrame expression, without a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.llm.store import text_columns

#: Words are of ASCII letters, digits and all other characters beyond ASCII. Single characters in a
#: class are looked up at once, where ranges are tried in turn.
_SEPARATORS = "".join(f"\\x{i:02X}" for i in range(128) if not chr(i).isalnum())
WORD = f"[^{_SEPARATORS}]"
BETWEEN = f"[{_SEPARATORS}]"

#: Phrases whose every place is counted.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences that only one license (or family) holds: keyword, expression, label. Those that tell a version
#: come before those of its family.
CLAUSES = (
    ("foundation", r"gnu general public license version 2 as published by the free software foundation", "gpl-2.0"),
    ("foundation", r"gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version", "gpl-2.0-or-later"),
    ("foundation", r"gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version", "gpl-3.0-or-later"),
    ("foundation", r"gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version", "lgpl-2.1-or-later"),
    ("foundation", r"gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version", "lgpl-3.0-or-later"),
    ("foundation", r"gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version", "agpl-3.0-or-later"),
    ("copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works", "gpl-3.0"),
    ("copyleft", r"the gnu affero general public license is a free copyleft license for software and other kinds of works", "agpl-3.0"),
    ("designated", r"the lesser general public license applies to some specially designated software packages", "lgpl-2.1"),
    ("designated", r"the library general public license applies to some specially designated", "lgpl-2.0"),
    ("incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3", "lgpl-3.0"),
    ("documentation", r"copy distribute and or modify this document under the terms of the gnu free documentation license", "gfdl"),
    ("apache", r"this product includes software developed by the apache software foundation", "apache-1.1"),
    ("apache", r"this product includes software developed by the apache group", "apache-1.0"),
    ("applicable", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "apache-2.0"),
    ("advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", "bsd-4-clause"),
    ("endorse", r"the name of the author may not be used to endorse or promote products", "bsd-3-clause"),
    ("patent", r"no express or implied licenses to any party s patent rights are granted by this license", "bsd-3-clause-clear"),
    ("contained", r"except as contained in this notice the names? of .{1,80} shall not be used in advertising", "x11"),
    ("altered", r"this notice may not be removed or altered from any source distribution", "zlib"),
    ("accompanying", r"to any person or organization obtaining a copy of the software and accompanying documentation", "bsl-1.0"),
    ("mozilla", r"the contents of this file are subject to the mozilla public license version 1 1", "mpl-1.1"),
    ("eclipse", r"under the terms of the eclipse public license v(?:ersion)? ?1 0", "epl-1.0"),
    ("eclipse", r"under the terms of the eclipse public license v(?:ersion)? ?2 0", "epl-2.0"),
    ("establishes", r"this license establishes the terms under which a given free software package may be copied", "artistic-2.0"),
    ("intent", r"the intent of this document is to state the conditions under which a package may be copied", "artistic-1.0"),
    ("font", r"this font software is licensed under the sil open font license version 1 1", "ofl-1.1"),
    ("psf", r"psf is making python available to licensee on an as is basis", "psf"),
    ("openssl", r"this product includes software developed by the openssl project for use in the openssl toolkit", "openssl"),
    ("agreement", r"for any purpose without fee and without a written agreement is hereby granted", "postgresql"),
    ("documentation", r"permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:with or without fee )?is hereby granted", "hpnd"),
    ("deed", r"the person who associated a work with this deed has dedicated the work to the public domain", "cc0"),
    ("evil", r"the software shall be used for good not evil", "json"),
    ("beer", r"you can buy me a beer in return", "beerware"),
    ("governs", r"this license governs use of the accompanying software", "ms-pl"),
    ("compile", r"anyone is free to copy modify publish use compile sell or distribute this software", "unlicense"),
    ("creativecommons", r"creativecommons org licenses by sa(?: \d \d)?", "cc-by-sa"),
    ("creativecommons", r"creativecommons org licenses by nc sa(?: \d \d)?", "cc-by-nc-sa"),
    ("creativecommons", r"creativecommons org licenses by nc nd(?: \d \d)?", "cc-by-nc-nd"),
    ("creativecommons", r"creativecommons org licenses by nc(?: \d \d)?", "cc-by-nc"),
    ("creativecommons", r"creativecommons org licenses by nd(?: \d \d)?", "cc-by-nd"),
    ("creativecommons", r"creativecommons org licenses by(?: \d \d)?", "cc-by"),
    ("creativecommons", r"creativecommons org publicdomain zero(?: \d \d)?", "cc0"),
    ("granted", r"permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("implied", r"the software is provided as is without warranty of any kind express or implied", "mit"),
    ("binary", r"redistributions? and use in source and binary forms with or without modification are permitted", "bsd"),
    ("endorse", r"neither the name of .{1,80} nor the names of its contributors may be used to endorse", "bsd-3-clause"),
    ("redistributions", r"redistributions in binary form must reproduce the above copyright notice", "bsd"),
    ("purpose", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("warranty", r"this program is distributed in the hope that it will be useful but without any warranty", "gpl"),
    ("redistribute", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser |affero |library )?general public license", "gpl"),
    ("unencumbered", r"this is free and unencumbered software released into the public domain", "unlicense"),
    ("fuck", r"do what the fuck you want to public license", "wtfpl"),
    ("compliance", r"you may not use this file except in compliance with the license", "apache-2.0"),
    ("mozilla", r"this source code form is subject to the terms of the mozilla public license", "mpl-2.0"),
    ("misrepresented", r"the origin of this software must not be misrepresented", "zlib"),
    ("dedicated", r"dedicated to the public domain", "public-domain"),
    ("waived", r"has waived all copyright and related or neighboring rights", "cc0"),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d", "copyright"),
    ("reproduced", r"no part of this (?:publication|book|work) may be reproduced", "reserved"),
    ("confidential", r"the confidential and proprietary information of", "proprietary"),
    ("prohibited", r"unauthori[sz]ed (?:copying|reproduction|distribution|use) .{1,80} is (?:strictly )?prohibited", "proprietary"),
    ("publisher", r"without the prior (?:written )?permission of the publisher", "reserved"),
    ("reprinted", r"reprinted (?:by|with) permission", "reserved"),
)

#: Licenses by name: keyword, expression for the name, label. With FORMS they make the rules by name.
NAMES = (
    ("mit", r"mit", "mit"), ("expat", r"expat", "mit"), ("x11", r"x11", "x11"), ("isc", r"isc", "isc"), ("zlib", r"zlib(?: libpng)?", "zlib"),
    ("apache", r"apache(?: software)?(?: license)?(?: version)? (?:2|2 0)", "apache-2.0"), ("apache", r"apache(?: software)?", "apache"),
    ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", "bsd-2-clause"), ("freebsd", r"freebsd", "bsd-2-clause"), ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", "bsd-3-clause"), ("0bsd", r"0bsd", "0bsd"), ("bsd", r"bsd zero clause", "0bsd"), ("bsd", r"bsd", "bsd"),
    ("agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?", "agpl"), ("affero", r"(?:gnu )?affero general public", "agpl"),
    ("lgpl", r"(?:gnu )?lgpl(?: ?v?\d(?: \d)?)?", "lgpl"), ("lesser", r"(?:gnu )?lesser general public", "lgpl"), ("library", r"(?:gnu )?library general public", "lgpl"),
    ("gpl", r"(?:gnu )?gpl ?v?2(?: 0)?", "gpl-2.0"), ("gpl", r"(?:gnu )?gpl ?v?3(?: 0)?", "gpl-3.0"), ("gpl", r"(?:gnu )?gpl", "gpl"), ("gnu", r"gnu general public", "gpl"), ("gfdl", r"(?:gnu )?gfdl", "gfdl"), ("documentation", r"(?:gnu )?free documentation", "gfdl"),
    ("mpl", r"mpl(?: ?\d(?: \d)?)?", "mpl"), ("mozilla", r"mozilla public", "mpl"), ("eclipse", r"eclipse public", "epl"), ("epl", r"epl(?: ?\d(?: \d)?)?", "epl"), ("cddl", r"cddl(?: ?1(?: \d)?)?", "cddl"), ("development", r"common development and distribution", "cddl"),
    ("artistic", r"(?:perl )?artistic(?: 2(?: 0)?)?", "artistic"), ("boost", r"boost software", "bsl-1.0"), ("bsl", r"bsl 1 0", "bsl-1.0"), ("unlicense", r"unlicense", "unlicense"), ("wtfpl", r"wtfpl", "wtfpl"), ("python", r"python software foundation", "psf"), ("psf", r"psf", "psf"),
    ("eupl", r"eupl(?: ?1 \d)?", "eupl"), ("european", r"european union public", "eupl"), ("microsoft", r"microsoft public", "ms-pl"), ("ofl", r"(?:sil )?ofl(?: 1 1)?", "ofl"), ("font", r"(?:sil )?open font", "ofl"), ("postgresql", r"postgresql", "postgresql"), ("ruby", r"ruby", "ruby"), ("openssl", r"openssl", "openssl"),
    ("cc0", r"cc0(?: 1 0)?(?: universal)?", "cc0"), ("cc", r"cc by sa(?: \d \d)?", "cc-by-sa"), ("cc", r"cc by nc sa(?: \d \d)?", "cc-by-nc-sa"), ("cc", r"cc by nc nd(?: \d \d)?", "cc-by-nc-nd"), ("cc", r"cc by nc(?: \d \d)?", "cc-by-nc"), ("cc", r"cc by nd(?: \d \d)?", "cc-by-nd"),
    ("attribution", r"(?:creative commons )?attribution sharealike", "cc-by-sa"), ("attribution", r"(?:creative commons )?attribution non ?commercial", "cc-by-nc"), ("attribution", r"(?:creative commons )?attribution no ?deriv(?:ative)?s", "cc-by-nd"), ("commons", r"creative commons", "creative-commons"),
    ("database", r"open database", "odbl"), ("odbl", r"odbl", "odbl"), ("proprietary", r"proprietary", "proprietary"), ("commercial", r"commercial", "commercial"),
)
#: Put before a match; no word holds it.
MARK = "\u0001"
#: Detections that are compared with one another at a time.
STRETCH = 128
#: What may follow a keyword within its word.
VERSION = "(?:v?[0-9])?"
#: Ways in which a text names its license: expression around the name, and how sure that is.
FORMS = (
    (r"spdx licen[sc]e identifier {}", 1.0),
    (r"(?:released|licen[sc]ed|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?{}(?: licen[sc]e)?", 0.95),
    (r"under (?:the )?(?:terms of (?:the )?)?{} licen[sc]e", 0.9),
    (r"licen[sc]e (?:is )?{}", 0.8),
    (r"{} licen[sc]e", 0.8),
)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order: keyword, expression over words, label, certainty (0 to 1)."""
    clauses = [(k, e, label, 1.0) for k, e, label in CLAUSES]
    named = [(k, form.format(f"(?:{name})"), label, sure) for form, sure in FORMS for k, name, label in NAMES]
    # The rules of PHRASES come last.
    return clauses + named + [(p.split()[0], p, label, 0.7) for p, label in PHRASES.items()]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(rule: Column) -> Column:
    """Place and rule of every match; `rule.marked` holds the words with a mark before each match.

    The words that end in a mark tell where matches start, and the text from one mark to the next how
    long they are, so the work grows with the text alone.
    """
    match = F.concat(F.lit("^"), rule["expression"])
    starts = F.array_compact(F.transform(F.split(rule["marked"], " "), lambda w, i: F.when(F.endswith(w, F.lit(MARK)), i)))

    def detection(first: Column, part: Column) -> Column:
        length = F.coalesce(_spaces(F.regexp_substr(F.concat(part, F.lit(" ")), match)), F.lit(1))
        return F.struct(first.alias("first"), (first + length - 1).alias("last"), *(rule[c].alias(c) for c in ("order", "label", "sure")))

    return F.zip_with(starts, F.slice(F.split(rule["marked"], MARK), F.lit(2), F.length(rule["marked"])), detection)


def _with_found(docs: DataFrame, rules: list[tuple[str, str, str, float]]) -> DataFrame:
    """`found`: all places in `words` where a rule matches. `words` has a space at both ends."""
    by_keyword: dict[str, list[dict]] = {}
    for i, (keyword, expression, label, sure) in enumerate(rules):
        by_keyword.setdefault(keyword, []).append({"order": i, "expression": f" {expression}(?= )", "label": label, "sure": sure})
    # One literal: hundreds of structs would each be analysed again with every step of the plan.
    table = F.from_json(F.lit(json.dumps([{"keyword": f" {k}", "rules": r} for k, r in by_keyword.items()])),
                        "array<struct<keyword:string,rules:array<struct<order:int,expression:string,label:string,sure:double>>>>")
    words = F.col("words")
    called = F.flatten(F.transform(F.filter(table, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"]))
    called = F.filter(called, lambda r: F.rlike(words, r["expression"]))
    marked = F.transform(called, lambda r: F.struct(
        *(r[c].alias(c) for c in ("order", "expression", "label", "sure")), F.regexp_replace(words, F.concat(F.lit("(?="), r["expression"], F.lit(")")), F.lit(MARK)).alias("marked")))
    docs = docs.withColumn("marked", F.when(words.isNotNull(), marked)).drop("words")
    return docs.withColumn("found", F.flatten(F.transform("marked", _detections))).drop("marked")


def _with_outermost(docs: DataFrame) -> DataFrame:
    """`detections`: those of `found` (first, last, order, ...) that lie in none of an earlier rule, by place.

    They are taken in stretches, and each is compared with those that reach into its stretch.
    """
    docs = docs.withColumn("found", F.array_sort("found"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("found"), F.lit(1)), F.lit(STRETCH))
    docs = docs.withColumn("stretches", F.transform(starts, lambda start: F.slice("found", start, STRETCH)))
    reaching = lambda some: F.filter("found", lambda y: (y["first"] <= F.try_element_at(some, F.lit(-1))["first"]) & (y["last"] >= F.try_element_at(some, F.lit(1))["first"]))
    docs = docs.withColumn("stretches", F.transform("stretches", lambda some: F.struct(some.alias("some"), reaching(some).alias("near"))))
    outside = lambda x, near: ~F.exists(near, lambda y: (y["order"] < x["order"]) & (y["first"] <= x["first"]) & (y["last"] >= x["last"]))
    return docs.withColumn("detections", F.flatten(F.transform("stretches", lambda s: F.filter(s["some"], lambda x: outside(x, s["near"])))))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses found in each text, one row for each document.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, detections).
    Words are counted from 0 over the whole text; `n_base`, `first_word` and `last_word` are of the
    places of PHRASES. Labels are distinct, sorted and joined by commas; `score` is the certainty of
    the surest detection, 0 without one. `detections` holds (label, first, last, sure) of the
    rules that are left, in the order of the text. Null and empty texts have no words and no labels. Other columns are ignored.
    """
    rules = signature_rules()
    keywords = sorted({k for k, *_ in rules} | {p.split()[0] for p in PHRASES})
    gate = f"(?:^|{BETWEEN})(?i:(?:{'|'.join(keywords)}){VERSION})(?!{WORD})"
    docs = text_columns(docs, key, text).withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(f"{WORD}++")), F.lit(0)).cast("long"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.concat(F.lit(" "), F.trim(F.translate(F.regexp_replace("text", f"{BETWEEN}+", " "), capitals, capitals.lower())), F.lit(" "))
    docs = docs.withColumn("words", F.when(F.col("text").rlike(gate), words)).drop("text")

    docs = _with_outermost(_with_found(docs, rules))
    docs = docs.withColumn("base", F.filter("found", lambda x: x["order"] >= len(rules) - len(PHRASES)))
    labels = lambda *arrays: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(a, lambda x: x["label"]) for a in arrays)))), ","), F.lit(""))
    return docs.select(
        "doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["first"])).cast("long").alias("first_word"), F.array_max(F.transform("base", lambda x: x["first"])).cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("base", "detections").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda x: x["sure"])), F.lit(0.0)).alias("score"),
        F.transform("detections", lambda x: F.struct(x["label"].alias("label"), x["first"].alias("first"), x["last"].alias("last"), x["sure"].alias("sure"))).alias("detections"))
