"""The corpus pipeline on a small made-up folder of tables, with odd rows and an unexpected column."""

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path, make_prose, rng):
    """Clean documents, two copies, a benchmark passage, toxic texts (with made-up insults) and rows without text or id."""
    insult = lambda: " ".join(["zorgat", *make_prose(30).split(), "blunkor"])
    question = make_prose(40)
    clean = [make_prose(80) for _ in range(120)]
    texts = [*clean, clean[3], clean[4].upper() + " ka", f"{make_prose(30)} {question}", None, "", *(insult() for _ in range(60))]
    rows = [(i, t, "en", "site", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    rows += [(None, make_prose(90), None, None, None, None), rows[7]]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string"
    tables = {
        "documents": spark.createDataFrame(rows, columns),
        "labels": spark.createDataFrame([(i, 1, int(i >= 125)) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, question), (2, None)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_decides_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        ids.append(sorted(r["doc_id"] for r in docs.where("doc_id IS NOT NULL").select("doc_id").collect()))
        assert docs.where("doc_id IS NULL").count() == 1
    clean = [*range(120)]
    assert ids[0] == sorted([*clean, 7, 120, 121, 122, 123, 124])
    assert ids[1] == ids[0]
    assert ids[2] == [*clean, 122, 123, 124]
    assert ids[3] == [*clean, 123, 124]


def test_a_whole_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert set(packed["doc_id"].dropna().astype(int)) == {*range(120), 123, 124}


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
