"""The corpus pipeline on made-up rows without ids, repeated rows, and columns named like working columns."""

import numpy as np

import corpus_pipeline


def test_stages_take_odd_rows_and_names(spark):
    rng = np.random.default_rng(6)
    line = "This made-up line is long enough to be shared by many texts"
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 4000, 90)) + f"\n{line}" for _ in range(14)]
    rows = [(i if i % 5 else None, t, "en", "s", "b", 0.5, [7], 3, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[1], rows[0], (2, "too short", *rows[1][2:]), (99, None, *rows[1][2:]), (None, None, None, None, *rows[1][4:])]
    names = "doc_id long, text string, lang string, source string, body string, weight double, ids array<int>, n_tokens int, hash string, pos string"
    docs = spark.createDataFrame(rows, names)
    for name, stage in corpus_pipeline.STAGES:
        before, columns = docs, docs.columns
        out = stage(spark, docs, "")
        docs = spark.createDataFrame(out.collect(), out.schema)
        if name == "quality rules":
            assert docs.count() == 16  # the short and the empty texts are gone, rows without an id are not
        if name == "line dedup":
            assert docs.where(f"text LIKE '%{line}%'").count() < docs.count() == before.count()
        if name == "near-duplicates":
            assert docs.count() == docs.select("text").distinct().count() == 14
        if stage is not corpus_pipeline.encode:
            assert docs.columns[: len(columns)] == columns
    assert docs.count() > 0 and docs.where("n_tokens <> size(ids) OR body <> 'b' OR weight <> 0.5").isEmpty()
