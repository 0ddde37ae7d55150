"""Round trips through the file readers and writers, in a fresh temporary folder."""

from __future__ import annotations

import json

from sportmeter.operators.geography import provinces
from sportmeter.sources import sinks
from sportmeter.sources.files import numbers_from_text, scan_csv, scan_json_array, scan_search_interest
from sportmeter.sources.schemas import PROVINCE_RECORDS, SURVEY_RECORDS


def test_json_array_of_text_records(spark, tmp_path):
    # Made-up provinces export: numbers as text, a total record and a blank trailer record.
    records = [
        {"sigla": "QX", "provincia": "Borgo Finto / Scheindorf", "superficie": "800.5", "residenti": "200000", "num_comuni": "40", "id_regione": "9"},
        {"sigla": "QY", "provincia": "Pietra Inventata", "superficie": "", "residenti": "100000", "num_comuni": "20", "id_regione": "9"},
        {"sigla": "Total", "provincia": "", "superficie": "800.5", "residenti": "300000", "num_comuni": "60", "id_regione": ""},
        {"sigla": "", "provincia": "", "superficie": "", "residenti": "", "num_comuni": "", "id_regione": ""},
    ]
    (tmp_path / "provinces.json").write_text(json.dumps(records, ensure_ascii=False))
    raw = scan_json_array(spark, str(tmp_path / "provinces.json"), PROVINCE_RECORDS)
    assert raw.count() == 4
    clean = {r["province"]: r["name"] for r in provinces(raw).collect()}
    assert clean == {"QX": "Borgo Finto / Scheindorf", "QY": "Pietra Inventata"}
    sizes = {r["sigla"]: r["superficie"] for r in numbers_from_text(raw, ["superficie"]).collect()}
    assert sizes["QX"] == 800.5 and sizes["QY"] is None


def test_headed_csv_round_trip(spark, tmp_path):
    rows = [("IT1", "Colle, Alto", "C1", "in modo saltuario", "HSC", "per 100", 2020, 12.5, None)]
    df = spark.createDataFrame(rows, SURVEY_RECORDS)
    sinks.export_csv(df, str(tmp_path / "survey"))
    back = scan_csv(spark, str(tmp_path / "survey"), SURVEY_RECORDS)
    assert back.collect() == df.collect()


def test_search_interest_exports_by_day_folder(spark, tmp_path):
    for day, rows in {"2022-08-01": "region,sport,palestra,piscina\nValle-Alta,39,93,\nLagomare,,4,5\n",
                      "2022-08-02": "region,sport,palestra,piscina\nValle-Alta,40,90,70\n"}.items():
        folder = tmp_path / "exports" / f"day={day}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(rows)
    df = scan_search_interest(spark, str(tmp_path / "exports"), ["sport", "palestra", "piscina"])
    assert df.columns == ["day", "region", "sport", "palestra", "piscina"]
    got = sorted((str(r["day"]), r["region"], r["sport"]) for r in df.collect())
    assert got == [("2022-08-01", "Lagomare", None), ("2022-08-01", "Valle-Alta", 39), ("2022-08-02", "Valle-Alta", 40)]
