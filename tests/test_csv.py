"""Landed CSV files against Python's csv module. All content is made up."""

from __future__ import annotations

import csv
import random

from momoflow import schema as S
from momoflow.plans import pipeline
from momoflow.sources.csv import extract, header_report, landed_lines


def write_file(folder, name, header, rows, end):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([header, *rows])


def test_fields_equal_those_of_another_reader(spark, tmp_path):
    draw = random.Random(6)
    pieces = ["a", ",", '"', "\n", " ", "é", "\\", "'", "NA", "\t", "", '""', ";"]
    headers = {"one.csv": list(S.FILE_COLUMNS), "two b.csv": [*reversed(S.FILE_COLUMNS)], "three.csv": ["note", *S.REQUIRED_COLUMNS, "x, y"], "plain.csv": list(S.REQUIRED_COLUMNS)}
    for name, header in headers.items():
        cell = (lambda: draw.choice("abc")) if name == "plain.csv" else (lambda: "".join(draw.choices(pieces, k=draw.randint(0, 5))))
        write_file(tmp_path, name, header, [[f"t{i}" if column == "id_transaction" else cell() for column in header] for i in range(60)], "\r\n" if name == "one.csv" else "\n")
    found = extract(landed_lines(spark, str(tmp_path)))
    rows = found.rows.collect()
    assert len(rows) == 240 and found.rejected_files.count() == found.rejected_lines.count() == 0
    got = {(row.fichier, row.id_transaction): row.asDict() for row in rows}
    for name in headers:
        with open(f"{tmp_path}/{name}", encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            for wanted in reader:
                row = got[name, wanted["id_transaction"]]
                assert {column: row[column] for column in wanted} == {column: value or None for column, value in wanted.items()}
                assert all(row[column] is None for column in set(row) - set(wanted) - {"fichier", "num_ligne"})


def test_short_long_and_rejected(spark, tmp_path):
    names = list(S.REQUIRED_COLUMNS)
    full = [f"v{i}" for i in range(9)]
    long = 'x,y"' * 50_000
    write_file(tmp_path, "a.csv", names, [full, full[:4], [*full, ""], [*full, "a", "b", "c"], [long, *full[1:]], ["", *full[1:]]], "\n")
    write_file(tmp_path, "b.csv", names[:-1], [full[:-1]], "\n")
    write_file(tmp_path, "c.csv", [*names, "extra"], [], "\n")
    lines = landed_lines(spark, str(tmp_path))
    found = extract(lines)
    rows = {row.num_ligne: row for row in found.rows.collect()}
    assert sorted(rows) == [2, 3, 6, 7] and rows[3].montant_fcfa == "v3" and rows[3].frais_fcfa is None
    assert rows[6].id_transaction == long and rows[7].id_transaction is None
    assert sorted(row.num_ligne for row in found.rejected_lines.collect()) == [4, 5]
    assert [tuple(row) for row in found.rejected_files.collect()] == [("b.csv", ["statut"])]
    report = {row.fichier: row for row in header_report(lines).collect()}
    assert [(report[name].nb_lignes_donnees, report[name].nb_lignes_mal_formees, report[name].verdict) for name in ("a.csv", "b.csv", "c.csv")] == [(6, 3, "accepte"), (1, 0, "rejete"), (0, 0, "accepte")]
    assert report["c.csv"].colonnes_inconnues == ["extra"]


def test_records_are_put_together_once(spark, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(*args):
        def passed(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        records = landed_lines(*args)
        return records.mapInArrow(passed, records.schema)

    monkeypatch.setattr(pipeline.csvsrc, "landed_lines", counted)
    (tmp_path / "landing").mkdir()
    values = {"montant_fcfa": "100", "date_heure": "2024-05-01 10:00:00"}
    write_file(tmp_path / "landing", "a.csv", S.REQUIRED_COLUMNS, [[values.get(name, f"{i}\n{i}") for name in S.REQUIRED_COLUMNS] for i in range(3)], "\n")
    found = pipeline.clean_landed_files(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert sorted(row.id_transaction for row in found.collect()) == ["0\n0", "1\n1", "2\n2"] and seen.value == 4
