"""Fill-in-the-middle texts and preference-based quality scores, on made-up texts."""

import hashlib
import re

import numpy as np
import pytest

from meteoflow.llm import fill_middle, quality_ranking, queries

SCHEMA = "doc_id long, text string, n string, form string, output string, draws string, features string, good string"
ODD = ["", None, "a", "é", "日本 語x😀y", "two words", "holds <M> itself", "<P", "a<", "x\n\n\ty  z", "ü" * 500 + "abc" * 700, "w " * 30_000 + "é", "same text", "same text"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    i, j = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:i], units[i:j], units[j:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_texts_come_back(spark, tmp_path):
    rows = [(i, text, *["x"] * 6) for i, text in enumerate(ODD * 8)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = fill_middle.fill_middle(docs)
    found = {r.doc_id: tuple(r)[1:] for r in out.withColumn("back", fill_middle.restore(out["output"], out["form"])).collect()}
    assert found == {i: (*expected(i, text), text or "") for i, text, *_ in rows}
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = {r.doc_id: (r.n, r.output_sha256, r.restored_sha256) for r in queries.fill_in_middle(spark, str(tmp_path)).collect()}
    assert digests == {i: (f[0], sha(f[4]), sha(f[5])) for i, f in found.items()}
    assert fill_middle.fill_middle(docs.limit(0)).count() == 0


def test_exception_index_converts_both_ways():
    text = "aé日😀 b" * 40
    index = fill_middle.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert (index.bytes(char), index.chars(byte)) == (byte, char)


def made_up_text(rng, good):
    words = ["".join(rng.choice(list("abcdeio"), rng.integers(2, 9))) for _ in range(rng.integers(20, 200))]
    kind = rng.integers(3)
    if not good:
        words = [w + "###" for w in words] if kind == 0 else [w.upper() + "!!" for w in words] if kind == 1 else [w for w in words for _ in range(9)]
    return " ".join(words) + "."


def test_preferences_carry_over_to_texts_without_labels(spark):
    rng = np.random.default_rng(4)
    good = rng.random(400) < 0.8
    texts = [made_up_text(rng, g) for g in good]
    docs = spark.createDataFrame([(i, t, *["x"] * 6) for i, t in enumerate([*texts, None, "", " \n", "word"])], SCHEMA)
    labels = [(i, int(g)) for i, g in enumerate(good[:200])] + [(0, 1 - int(good[0])), (None, 1), (3, None), (9999, 0)]
    model = quality_ranking.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality_ranking.score(docs, model).collect()}
    assert len(scores) == 404 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.5) == good[i] for i in range(200, 400)]
    assert np.mean(held_out) > 0.97
    assert quality_ranking.score(docs.limit(0), model).count() == 0


def test_without_both_classes_nothing_is_preferred(spark):
    docs = spark.createDataFrame([(1, "some text", *["x"] * 6)], SCHEMA)
    for labels in ([], [(1, 1)]):
        model = quality_ranking.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.score for r in quality_ranking.score(docs, model).collect()] == [0.5]


def test_fitted_weights_have_no_slope_left():
    rng = np.random.default_rng(0)
    better, worse = rng.normal(0.3, 1, (500, 3)), rng.normal(0, 1, (500, 3))
    w = quality_ranking.fit_preferences(better, worse)
    d = better - worse
    loss = lambda w: np.mean(np.log1p(np.exp(-d @ w))) + quality_ranking.RIDGE / 2 * w @ w
    assert all(loss(w) <= loss(w + step) for step in 1e-3 * np.vstack([np.eye(3), -np.eye(3)]))


@pytest.mark.parametrize("text", [b"", b"\n", "日本".encode(), b"a", b"#", b"\xff\xfe"])
def test_odd_texts_have_finite_features(text):
    found = quality_ranking.describe(text)
    assert len(found) == len(quality_ranking.FEATURES) and np.isfinite(found).all()
