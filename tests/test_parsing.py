"""Line parsing: valid rows, quarantine reasons and edge cases, on rows built here."""

from fathom.sources.datasets import conversion_typed, wine_typed
from fathom.sources.libsvm import parse_libsvm

GOOD_WINE = "7;0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;8.8;6"


def test_wine_lines_split_valid_and_quarantined(spark):
    lines = [
        (1, "f", 1, '"fixed acidity";"volatile acidity";"quality"'),
        (2, "f", 2, GOOD_WINE),
        (3, "f", 3, " 7 ;0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;8.8;7\r"),
        (4, "f", 4, "7;0.27;0.36;20.7;NA;45;170;1.001;3;0.45;8.8;6"),
        (5, "f", 5, ""),
        (6, "f", 6, "7;0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;6"),
        (7, "f", 7, "7;0.27;0.36;20.7;0.045;45;170;1.2.3;3;0.45;8.8;6"),
        (8, "f", 8, GOOD_WINE),
        (9, "f", 9, "-1e2;+0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;8.8;6"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    typed = {r["line_id"]: r for r in wine_typed(df).collect()}
    assert typed[1]["reason"] == "header"
    assert typed[2]["reason"] is None and typed[2]["quality"] == 6.0
    assert typed[3]["reason"] is None and typed[3]["fixed_acidity"] == 7.0 and typed[3]["quality"] == 7.0
    assert typed[4]["reason"] == "bad_cell"
    assert typed[5]["reason"] == "cell_count"
    assert typed[6]["reason"] == "cell_count"
    assert typed[7]["reason"] == "bad_cell"
    assert typed[8]["reason"] is None
    assert typed[9]["reason"] is None and typed[9]["fixed_acidity"] == -100.0


def test_conversion_label_must_be_zero_or_one(spark):
    cells = ",".join(["1.5"] * 60)
    lines = [(1, f"0,{cells}"), (2, f"1.0,{cells}"), (3, f"-1,{cells}"), (4, f"0,{cells},"), (5, f"null,{cells}")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    typed = {r["line_id"]: r for r in conversion_typed(df).collect()}
    assert typed[1]["reason"] is None and typed[1]["label"] == 0.0
    assert typed[2]["reason"] is None and typed[2]["label"] == 1.0
    assert typed[3]["reason"] == "bad_label"
    assert typed[4]["reason"] == "cell_count"
    assert typed[5]["reason"] == "bad_cell"
    assert typed[1]["raw_text"] == " ".join(["1.5"] * 60)


def test_libsvm_lines(spark):
    lines = [
        (1, "1 1:2.0 3:4.0"),
        (2, "0 2:1.5  "),
        (3, "3"),
        (4, "1 0:2.0"),
        (5, "1 121:2.0"),
        (6, "1 3:1 2:1"),
        (7, "hello world"),
        (8, "2 5:0 7:-1.5"),
        (9, "1 3:1 3:2"),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    parsed = {r["line_id"]: r for r in parse_libsvm(df, 120).collect()}
    assert parsed[1]["reason"] is None and list(parsed[1]["indices"]) == [0, 2] and list(parsed[1]["values"]) == [2.0, 4.0]
    assert parsed[2]["reason"] is None and list(parsed[2]["indices"]) == [1]
    assert parsed[3]["reason"] is None and list(parsed[3]["indices"]) == [] and parsed[3]["size"] == 120
    assert parsed[4]["reason"] == "index_out_of_range"
    assert parsed[5]["reason"] == "index_out_of_range"
    assert parsed[6]["reason"] == "indices_not_ascending"
    assert parsed[7]["reason"] == "no_label"
    assert parsed[8]["reason"] is None and list(parsed[8]["values"]) == [0.0, -1.5]
    assert parsed[9]["reason"] == "indices_not_ascending"
