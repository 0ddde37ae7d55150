"""Files that arrive as text in a table: CSV surveys and JSON city records. All contents are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import random

import pytest

from sportmeter.operators import survey as srv
from sportmeter.sources.files import csv_rows, json_array_rows

COLUMNS = ["Territorio", "Tipo dato", "MISURA_AVQ", "TIME", "Value"]


def files(spark, texts: list[str | None]):
    return spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "file_name string, content string")


def test_csv_texts_read_as_the_csv_module_reads_them(spark):
    rng = random.Random(1)
    values = ["", "a", " b ", "x,y", 'say "no"', "two\nlines", "cr\r\nlf", '"', '""', "é", ",", "\n"]
    texts, expected = [], []
    for end in ("\n", "\r\n"):
        for _ in range(6):
            header = rng.sample(["p", "q, r", 'the "s"', "t"], 4)
            rows = [[rng.choice(values) for _ in header] for _ in range(8)]
            out = io.StringIO(newline="")
            csv.writer(out, lineterminator=end).writerows([header, *rows])
            texts.append(out.getvalue() if rng.random() < 0.5 else out.getvalue().removesuffix(end))
            expected += [(r[header.index("q, r")], r[header.index("p")]) for r in rows]
    got = csv_rows(files(spark, [*texts, None, "", "p,q\n1,2", "q, r"]), ["q, r", "p"]).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def survey_text(rows: list[tuple], header: list[str] = COLUMNS) -> str:
    out = io.StringIO(newline="")
    csv.writer(out).writerows([header, *rows])
    return out.getvalue()


def northern(spark, texts: list[str]) -> list[tuple]:
    rows = srv.survey_rows(csv_rows(files(spark, texts), srv.RAW_COLUMNS))
    return sorted(map(tuple, srv.northern_ranking(srv.yearly_score(srv.percent_rows(rows))).collect()))


def test_northern_territories_are_ranked_in_each_wave(spark):
    often, rarely = "in modo continuativo", "solo qualche attività fisica"
    rows = [("Veneto", often, "HSC", "2020", "50"), ("LIGURIA\nAlta", rarely, "HSC", "2020", "30"), ("Aosta", rarely, "HSC", "2020", "30"), ("Sud", often, "HSC", "2020", "90"),
            ("Veneto", often, "HSC", "2021", ".."), ("Veneto", rarely, "HSC", "2021", "NaN"), ("Veneto", "other", "THV", "2021", "7"), ("Veneto", "other", "HSC", "2019", "7")]
    assert northern(spark, [survey_text(rows), survey_text(rows[:3]), "Territorio,Value\nVeneto,99"]) == [
        (2020, 1, "Veneto", 0.5), (2020, 2, "Aosta", 0.1), (2020, 3, "LIGURIA\nAlta", 0.1), (2021, 1, "Veneto", 0.0)]
    with pytest.raises(Exception, match="unknown survey answer label"):
        northern(spark, [survey_text([("Veneto", "sometimes", "HSC", "2020", "1")])])


def test_only_whole_arrays_of_objects_are_read(spark):
    good = ['[{"a": "1", "b": 2.5}]', ' [ {"a": null}, {} ] ', "[]", '[{"a": "\\u00e9\\"", "c": [1]}]']
    bad = [None, "", "{}", "[1]", "[null]", '["x"]', '[{"a": "1"}', '[{"a": "1"}] x', '[{"a": 1}],[{"a": 2}]', "[[{}]]"]
    got = json_array_rows(files(spark, good + bad), ["a", "b"]).orderBy(*["file_name"]).collect()
    read = {r.file_name: None if r.records is None else [tuple(x) for x in r.records] for r in got}
    assert [read[f"f{i}"] for i in range(4)] == [[("1", "2.5")], [(None, None), (None, None)], [], [('é"', None)]]
    assert [read[f"f{i}"] for i in range(4, 14)] == [None] * 10
