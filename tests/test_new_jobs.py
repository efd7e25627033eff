"""Jobs on typed tables and documents, and readers of text files, against NumPy on collected rows."""

import hashlib

import numpy as np
import pytest

from fathom.operators import metrics
from fathom.plans import ingest
from fathom.session import read_table


def _unit(key):
    return int(hashlib.md5(f"11:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_best_threshold_equals_a_search_over_all_scores(spark, data_dir):
    scored = read_table(spark, str(data_dir / "odd"), "scored_rows")
    got = {r["run_id"]: r for r in metrics.decision_thresholds(scored).collect()}
    rows = scored.where("task = 'binary' AND label IS NOT NULL AND score IS NOT NULL").dropDuplicates(["run_id", "row_id"]).toPandas()
    want = 0
    for run, group in rows.groupby("run_id"):
        y, s = group["label"].to_numpy(), group["score"].to_numpy()
        if y.sum() == 0:
            continue
        want += 1
        best = max((2 * y[s >= t].sum() / ((s >= t).sum() + y.sum()), t) for t in np.unique(s))
        assert (got[run]["f1"], got[run]["threshold"]) == pytest.approx(best)
        assert got[run]["recall"] == pytest.approx(y[s >= best[1]].mean() * (s >= best[1]).sum() / y.sum())
    assert want == len(got)


def test_files_of_three_layouts_become_one_table(spark, tmp_path):
    wine = ["a;quality", ";".join(map(str, range(12))), "1;2;3", ";".join(["x"] * 12), " 1 ;" + ";".join(["2.5"] * 11) + "\r"]
    files = {"wine": wine, "song": [",".join(["2001"] + ["1"] * 90)], "sparse": ["3 1:2.5 120:1", "4 0:1", "5"]}
    for name, lines in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt").write_bytes("".join(f"{x}\n" for x in lines).encode())
    got = {(r["dataset"], r["label"], tuple(r["features"])) for r in ingest.labeled_files_load(spark, str(tmp_path)).collect()}
    assert got == {
        ("wine", 11.0, tuple(map(float, range(10)))),
        ("wine", 2.5, (1.0, *[2.5] * 9)),
        ("song", 2001.0, (1.0,) * 90),
        ("sparse", 3.0, (2.5, *[0.0] * 118, 1.0)),
        ("sparse", 5.0, (0.0,) * 120),
    }
