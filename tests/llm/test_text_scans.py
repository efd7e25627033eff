"""Operators that judge each text alone, against plain versions of the same rules."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import benchmark_overlap, license_texts, personal_data, queries, rule_outliers, tokens, word_pieces
from fathom.llm.words import chunks

ODD = [None, "", " ", "\n\n", "a", "a a a a", "Ünïcödé 日本語 — ok", "x " * 3000, "9" * 3000, "." * 2000, "tab\tand\x0bfeed\x1c!"]


def _digits(s):
    return re.sub("[^0-9]", "", s)


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


PLAIN_SPANS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
]


def test_sure_spans_equal_the_plain_patterns(documents, make_prose):
    # Invented addresses and numbers, some of them overlapping or one character off.
    made_up = ["jo@mail.example.com+x@y.example", "a@b", "10.0.0.255.7", "1.2.3.256", "0010.1.1.1", "4111 1111-1111 1111", "4111111111111112",
               "+1 (017) 555-7713", "+12", "é+49.30.1234567 end", "x@@y.z a@b..c", "1.2.3.4.5.6.7.8", "+1 017 555 7713 4111111111111111"]
    texts = [*ODD, *made_up, " ".join(made_up), make_prose(40) + " " + made_up[0]]
    docs = documents(enumerate(texts))
    found = personal_data.find(docs, "doc_id", "text", personal_data.SpanModel([], 1.0))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", personal_data.as_text(F.col("base")).alias("s")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(PLAIN_SPANS) for m in re.finditer(p, text or "") if ok(m.group()))
        assert got[i] == ",".join(f"{PLAIN_SPANS[k][0]}:{a}:{b}" for a, k, b in spans)


def test_trained_trees_add_spans_and_leave_plain_text_alone(documents, make_prose, rng):
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [f"{make_prose(8)} call +{number(1)} ({number(3)}) {number(3)}-{number(4)} {make_prose(5)} id {number(9)}{make_prose(2)}" for _ in range(300)]
    model = personal_data.fit(documents(enumerate(rows)), "text")
    assert model.trees
    new = documents([(1, "call 1 (017) 555-7713 now"), (2, "the year 2024, page 12"), (3, None)])
    added = {r["doc_id"]: len(r["added"]) for r in personal_data.find(new, "doc_id", "text", model).collect()}
    assert added == {1: 1, 2: 0, 3: 0}


def test_training_without_proposals(documents):
    assert personal_data.fit(documents([]), "text").trees == []


def _plain_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeated_lines, len(repeated)]


def test_rule_statistics_equal_plain_counts(make_prose):
    texts = [*ODD, "a\na\n a\n\n\na", "<b> # $ 5%", *(make_prose(n) + "\n" + make_prose(3) for n in (1, 30, 400)), make_prose(20) * 2]
    got = np.concatenate([rule_outliers.rule_statistics(run)[rule_outliers.COUNTS].to_numpy() for run in chunks(texts, limit=500)])
    assert got.tolist() == [_plain_statistics(t or "") for t in texts]


def test_outlier_forest_rejects_bad_texts_only(spark, make_prose):
    good = [(make_prose(120) + ".", 1) for _ in range(300)]
    bad = [(" ".join(w + "###" for w in make_prose(120).split()), 0) for _ in range(30)]
    forest = rule_outliers.fit(spark.createDataFrame(good[:200] + bad[:20], "text string, good int"), "text", "good")
    new = spark.createDataFrame(good[200:] + bad[20:] + [(None, 0), ("", 0)], "text string, good int")
    wrong = new.select("good", rule_outliers.judge(forest)("text").alias("v")).where("v.kept != (good = 1)").count()
    assert wrong <= 2


def _plain_overlap(text, items):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        other = split(item_text)
        size = min(13, len(other))
        for i in range(len(other) - size + 1) if size else []:
            for j in range(len(words) - size + 1):
                if words[j : j + size] == other[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_equal_a_search_for_every_window(spark, documents, make_prose):
    question, other, short = make_prose(40), make_prose(15), "Vel din, oro?"
    items = [(1, question), (2, other), (10, short), (3, None), (4, "!"), (5, question), (6, "ka " * 30)]
    cut = question.split()
    texts = [*ODD[:-3], question, make_prose(50) + " " + question.upper().replace(" ", ",\n") + " " + make_prose(9), " ".join(cut[5:17]), " ".join(cut[5:18]),
             " ".join(cut[:20] + ["lomo"] + cut[20:]), f"{other} {other}", "x vel DIN oro y", "ka " * 60]
    index = benchmark_overlap.index_items(spark.createDataFrame(items, "item_id int, text string"), "item_id", "text")
    got = documents(enumerate(texts)).select("doc_id", "text", benchmark_overlap.scanner(index)("text").alias("r")).collect()
    for row in got:
        assert (row["r"]["n_words"], row["r"]["n_hit"], row["r"]["items"]) == _plain_overlap(row["text"], items)
        for p in row["r"]["passages"]:
            assert row["text"][p["start"] : p["end"]].strip(" ,\n") == row["text"][p["start"] : p["end"]]


def test_empty_and_oversized_benchmarks(spark, documents, monkeypatch):
    empty = benchmark_overlap.index_items(spark.createDataFrame([], "item_id int, text string"), "item_id", "text")
    assert documents([(1, "a b")]).select(benchmark_overlap.scanner(empty)("text").alias("r")).first()["r"]["n_hit"] == 0
    monkeypatch.setattr(benchmark_overlap, "MAX_ITEM_BYTES", 3)
    with pytest.raises(ValueError):
        benchmark_overlap.index_items(spark.createDataFrame([(1, "long")], "item_id int, text string"), "item_id", "text")


def test_a_large_benchmark_is_scanned_in_parts(spark, documents, make_prose, monkeypatch):
    questions = [make_prose(30) for _ in range(12)]
    shared = " ".join(questions[0].split()[5:25])
    items = spark.createDataFrame([*enumerate(questions), (12, shared), (13, None)], "item_id int, text string")
    texts = [*ODD[:6], questions[0], questions[0], f"{make_prose(9)} {questions[3]}, {questions[7]}", make_prose(50)]
    results = []
    for limit in (4_000_000, 500):
        monkeypatch.setattr(benchmark_overlap, "MAX_ITEM_BYTES", limit)
        found = benchmark_overlap.find(documents(enumerate(texts)), "text", items, "item_id", "text", "r")
        results.append({r["doc_id"]: r["r"].asDict(recursive=True) for r in found.select("doc_id", "r").collect()})
    assert results[0] == results[1] and len(results[1]) == len(texts)
    assert results[1][6]["n_hit"] == 30 and results[1][6]["items"] == ["0", "12"]


def test_licence_notices_are_found_with_their_places(documents, make_prose):
    mit = " ".join(license_texts.TEMPLATES["MIT"][2].split())
    texts = [*ODD[:-3], f"{make_prose(30)}. Released under the MIT License. {make_prose(20)}", f"{make_prose(9)}\nLICENSED### under$$$ the&&& Apache*** License,### Version%%% 2.0.",
             mit.replace("copies", "copy").replace("use,", "use,\n"), "the license of the work"]
    got = [r["n"] for r in documents(enumerate(texts)).select("doc_id", license_texts.scanner()("text").alias("n")).orderBy("doc_id").collect()]
    assert [[n["license"] for n in notices] for notices in got[-4:]] == [["MIT"], ["Apache-2.0"], ["MIT"], []]
    assert not any(got[:-4])
    place = got[-4][0]
    assert texts[-4][place["start"] : place["end"]] == "Released under the MIT License"


def test_related_licences_are_told_apart():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("program", "General Public License", "2"),
        "GPL-3.0": gnu.format("file", "General Public License", "3"),
        "LGPL-2.1": gnu.format("program", "Lesser General Public License", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", "3"),
    }
    cases = [*notices.items(), *((name, t) for name, texts in license_texts.TEMPLATES.items() for t in texts)]
    texts = [" ".join(t.split()).encode() for _, t in cases]
    found = license_texts.find_notices(texts, license_texts.index_templates(license_texts.TEMPLATES))
    assert [[n["license"] for n in notices] for notices in found] == [[name] for name, _ in cases]


@pytest.mark.parametrize("wrap", ["\n", "\r\n", "\n * ", "\n# ", "\n// "])
def test_notices_wrapped_anywhere_keep_their_names(make_prose, rng, wrap):
    cases = []
    for name, templates in license_texts.TEMPLATES.items():
        for words in map(str.split, templates):
            cut = rng.randrange(1, len(words))
            every = rng.randint(4, 12)
            cases.append((name, " ".join(words[:cut]) + wrap + " ".join(words[cut:])))
            cases.append((name, wrap.join(" ".join(words[i : i + every]) for i in range(0, len(words), every))))
    texts = [f"{make_prose(30)} {t} {make_prose(40)}" for _, t in cases]
    found = license_texts.find_notices([t.encode() for t in texts], license_texts.index_templates(license_texts.TEMPLATES))
    assert [[n["license"] for n in notices] for notices in found] == [[name] for name, _ in cases]
    for (_, notice), text, notices in zip(cases, texts, found):
        assert text[notices[0]["start"] : notices[0]["end"]].split()[0] == notice.split()[0]


def test_many_notices_in_one_text(make_prose):
    text = " ".join(f"{make_prose(9)} {license_texts.TEMPLATES[n][0]}" for n in ["MIT", "BSD", "ISC"] * 200)
    found = license_texts.find_notices([b"", text.encode()], license_texts.index_templates(license_texts.TEMPLATES))
    assert found[0] == [] and [n["license"] for n in found[1]] == ["MIT", "BSD", "ISC"] * 200


def test_piece_counts_equal_greedy_longest_matches(make_prose, rng):
    letters = b"abc"
    vocabulary = {bytes(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(25)} | {b"a", b"b"}
    final = {bytes(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(12)} | {b"a", b"b"}
    counter = word_pieces.PieceCounter([*map(tuple, vocabulary), *((*p[:-1], p[-1] + word_pieces.LAST) for p in final)])

    def greedy(word):
        at = count = 0
        while at < len(word):
            fits = [n for n in range(1, len(word) - at + 1) if word[at : at + n] in (final if at + n == len(word) else vocabulary)]
            if not fits:
                return 0
            at, count = at + max(fits), count + 1
        return count

    for _ in range(3000):
        word = bytes(rng.choices(letters, k=rng.randint(1, 14)))
        assert counter.count(word) == greedy(word), word


def test_piece_counts_of_a_table(documents, tmp_path):
    # An invented vocabulary of three pieces.
    (tmp_path / "pieces.json").write_text('{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "ab</w>": 2}}}')
    counts = word_pieces.piece_counts(str(tmp_path / "pieces.json"))
    rows = documents(enumerate(["ab AAB", None, "", "ab x"])).select("doc_id", counts("text").alias("c")).select("doc_id", "c.*").collect()
    assert {tuple(r) for r in rows} == {(0, 3, 0), (1, 0, 0), (2, 0, 0), (3, 2, 1)}


def test_word_piece_counts_of_stored_documents(spark, documents, tmp_path):
    documents(enumerate(["one word", "one word one word", None, ""])).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: (r["n_pieces"], r["n_unknown"]) for r in queries.word_piece_counts(spark, str(tmp_path)).collect()}
    assert found[0][0] >= 2 and found[1] == (2 * found[0][0], 0) and found[2] == found[3] == (0, 0)


def test_ids_by_word_equal_the_tokenizer():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spaced = ["  a", "a  b ", "a \n b", "x\n\ny ", "foo　 bar  \t baz", "it's   ok 'll", "a<|endoftext|>b", "a  b", "\r\n \r\n", "“q” – x… 👩‍👧 hi"]
    texts = [t or "" for t in ODD] + spaced + ["two\nlines of, words.\nEnd", "two\nlines", "a\t\n\tb", "x\x1c y", "é\x85è"]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_ids_of_random_latin_characters_equal_the_tokenizer(rng):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["".join(rng.choices("ab'sé½7.  \n\t\r\x0b\x1f\x85\xa0", k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_only_runs_of_white_space_need_a_split_that_looks_ahead():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert "(?!" not in tokens.SPLIT
    encoder.fast_with_runs = None
    assert all(encoder.encode([b"It's one line,\nand another. ", "Más años".encode()]))
