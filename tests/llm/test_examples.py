"""Fill-in-the-middle examples, against a plain version that cuts texts into lists of lines."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fathom.llm import fill_in_middle

ODD = [None, "", "\n", "\n\n\n", "a", "a\n", "\na", "1234567\n", "12345678\n9", "é\n日本語\n👩‍👧\n", "has <S> inside\nno", "x" * 5000, "\n" * 5000, "a<\nP>\n<\nS>", "\r\n\x00\n", "<", "<P"]


def _plain_example(key, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[slice(*s)]) for s in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_cuts_and_can_be_undone(documents, make_prose, rng):
    texts = [*ODD, *ODD, *("\n".join(make_prose(rng.randint(0, 9)) for _ in range(rng.randint(1, 40))) + rng.choice(["", "\n"]) for _ in range(150))]
    rows = [*enumerate(texts, start=-3), (None, "no\nid\n"), (5, "a\nb"), (5, "a\nb")]
    made = fill_in_middle.rearrange(documents(rows), "doc_id", "text")
    got = made.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in got))) == sorted(repr((k, *_plain_example(k, t))) for k, t in rows)
    assert sorted(r["restored"] for r in got) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_a_part_of_the_texts_stays_plain(documents, make_prose):
    made = fill_in_middle.rearrange(documents([(i, make_prose(5)) for i in range(400)]), "doc_id", "text", percent=30, suffix_first_percent=0)
    forms = {r["form"]: r["count"] for r in made.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 80 < forms["psm"] < 160


@pytest.mark.parametrize("end", ["\n", " "])
def test_empty_tables_have_no_examples(documents, end):
    assert fill_in_middle.rearrange(documents([]), "doc_id", "text", end=end).count() == 0
