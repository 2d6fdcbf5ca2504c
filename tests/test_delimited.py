"""Delimited text: header handling, stable row numbering, and the credit export path."""

import pytest

from tessera.operators.clean import assemble_features, project_columns
from tessera.sources.credit import CREDIT_COLUMNS, parse_cells
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.digits import attach_labels


def test_semicolon_file_with_header(spark, tmp_path):
    # Made-up laboratory lines for the test.
    text = "fixed acidity;quality\n7.4;5\n7.8;5\n7.4;5\n11.2;6\n"
    path = tmp_path / "red.csv"
    path.write_text(text)
    df = read_delimited(spark, str(path), sep=";")
    rows = df.orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [1, 2, 3, 4]
    assert [r["fixed acidity"] for r in rows] == [7.4, 7.8, 7.4, 11.2]


def test_credit_export_with_blank_first_name_and_repeated_headers(spark, tmp_path):
    # A made-up two-file export: each file repeats the long header names in its first data row.
    head = "," + ",".join(f"X{i}" for i in range(1, 24)) + ",Y\n"
    names = "ID," + ",".join(CREDIT_COLUMNS[:-1]) + ",default payment next month\n"

    def line(i, v):
        return f"{i}," + ",".join([v] * 23) + ",1\n"

    (tmp_path / "a.csv").write_text(head + names + line(1, "10") + line(2, "n/a"))
    (tmp_path / "b.csv").write_text(head + names + line(3, " 2.5 ") + line(4, '"1,204"'))
    raw = read_delimited(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], infer_types=False)
    assert "_c0" in raw.columns
    parsed = parse_cells(raw).orderBy("row_id").collect()
    assert len(parsed) == 4
    assert [r.LIMIT_BAL for r in parsed] == [10.0, None, 2.5, None]


def test_projection_assembly_and_label_pairing(spark):
    df = spark.createDataFrame([(1, 2.0, 3, "x")], "ID int, a double, b int, y string")
    assert project_columns(df, drop=["ID", "missing"]).columns == ["a", "b", "y"]
    assert project_columns(df, keep=["b", "a"]).columns == ["b", "a"]
    row = assemble_features(df, ["b", "a"], target="ID").first()
    assert row.features == [3.0, 2.0] and isinstance(row.ID, float)
    images = spark.createDataFrame([("s", 0, [1]), ("s", 1, [2])], "shard string, position int, pixels array<int>")
    labels = spark.createDataFrame([("s", 0, 7), ("s", 1, 8)], "shard string, position int, label int")
    assert sorted((r.position, r.label) for r in attach_labels(images, labels).collect()) == [(0, 7), (1, 8)]
    with pytest.raises(ValueError, match="differ"):
        attach_labels(images, labels.filter("position = 0"))


def test_cells_come_back_as_they_were(spark, tmp_path):
    """Made-up cells with everything that delimited text could trip over."""
    cells = [None, "", " ", "a,b", ";", '"', '""', 'say "so"', "\\", "\\\"", 'x\\",', "two\nlines", "\n", "win\r\ndows", "\r", "\ttab ", "NaN",
             "null", "#", "１２", "end\\"]
    rows = [(i, a, cells[(7 * i + 3) % len(cells)]) for i, a in enumerate(cells * 3)]
    df = spark.createDataFrame(rows, "place int, `` string, b string").repartition(5)
    for sep in ",;":
        path = str(tmp_path / f"files{ord(sep)}")
        write_delimited(df, path, ["place"], sep)
        back = read_delimited(spark, path, sep=sep, infer_types=False, line_breaks=True)
        assert back.columns == ["_c0", "b", "row_id"]
        assert [tuple(r) for r in back.orderBy("row_id").collect()] == [(a, b, i + 1) for i, a, b in rows]
