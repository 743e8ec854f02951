"""Corpus operators on small made-up tables with odd rows, against plain Python."""

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from meteoflow.llm import (bpe_codec, line_dedup, lm_scoring, minhash_join, mixing, permutation_index, quality_outliers,
                           sharding, suffix_dedup, toxicity)
from meteoflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, extra string, hash string"


def prose(seed, n, vocabulary=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a base with copies and near copies, shared lines, nulls, empty and very long ones."""
    base = prose(1, 300)
    words = base.split()
    texts = [base, base, base.upper(), " ".join(words[:150] + ["other"] + words[151:]), " ".join(words[40:] + ["tail"] * 3)]
    line = "This made-up line is long enough to be shared by many texts"
    texts += [f"{prose(10 + i, 60)}\n  {line} \n{line.lower()}\nend {i}" for i in range(6)]
    texts += [None, "", " \n\t ", "one two", "ü" * 150 + prose(3, 20), "a" * 5000, prose(4, 30_000, 5000), prose(5, 80) + " " + " ".join(words[100:160])]
    return [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 2}", "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert minhash_join.near_duplicates(empty).count() == 0


def test_near_copies_of_near_copies_stay_linked(spark):
    """A made-up chain: each text replaces a few more words, so only neighbours are alike."""
    words, rows = prose(8, 400).split(), []
    for i in range(30):
        rows.append((i, " ".join(words), "en", "s", "", ""))
        for k in range(5):
            words[(i * 5 + k) * 2 % 400] = f"new{i}x{k}"
    found = minhash_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_repeated_strings_match_a_scan(docs, rows, empty):
    seen, want = set(), {}
    for i, t, *_ in rows:
        text = (t or "").encode()
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(text[p : p + 100])
        want[i] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), bytes([0, *gone]).count(b"\0\1"))
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    # made-up texts: a repeated row, another text under the same id, and a later copy of both
    one, other = prose(20, 60), prose(21, 60)
    rows = [(1, one), (1, one), (1, other), (2, one), (3, other + " end"), (None, one)]
    left = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(1, b""), (1, one.encode()), (1, other.encode()), (2, b""), (3, b" end")]
    assert sorted((r.doc_id, bytes(r.kept)) for r in left.collect()) == sorted(want)


def test_suffixes_sort_as_plain_strings():
    rng = np.random.default_rng(0)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1300] = text[200:500]
    suffix = rng.permutation(2800)[:900]
    group = np.sort(rng.integers(0, 5, 900))
    order = suffix_dedup.sort_suffixes(text, suffix_dedup.prefix_hashes(text), suffix, group)
    key = lambda i: (group[i], text[suffix[i] : suffix[i] + 100].tobytes())
    assert [key(i) for i in order] == sorted(map(key, range(900)))


def test_shared_lines_stay_in_the_last_document(docs, rows, empty):
    where = defaultdict(set)
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    for i, t, *_ in rows:
        for x in (t or "").split("\n"):
            where[key(x)].add(i)
    keep = lambda i, x: len(key(x)) < 40 or len(where[key(x)]) < 5 or i == max(where[key(x)])
    want = {i: "\n".join(x for x in (t or "").split("\n") if keep(i, x)) for i, t, *_ in rows}
    out = line_dedup.drop_shared_lines(docs)
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert sum(r._dropped for r in out.collect()) == 10
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_a_hash_over_several_partitions_is_counted_once():
    edge = lambda part, hashes, first, n_first, last, n_last: dict(part=part, hashes=hashes, first=[first], n_first=n_first, last=[last], n_last=n_last)
    edges = [edge(0, 2, 1, 4, 5, 3), edge(1, 1, 5, 2, 5, 2), edge(3, 3, 5, 1, 9, 7)]
    assert line_dedup.around(edges) == {0: (0, 3), 1: (3, 1), 3: (5, 0)}


@pytest.mark.parametrize("text", ["", " ", "Hello  world\n\n x'll 12a", "a b　 c  d", "x" * 3000, "<|endoftext|>a<|endoftext|>", "\x1c \x1f\x85é😀 é", "  lead", "trail  \n "])
def test_bpe_matches_the_public_library(text):
    from tokenizers import Tokenizer

    path = bpe_codec.vocabulary()
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    codec = bpe_codec.codec(path)
    assert np.frombuffer(codec.encode(text), np.int32).tolist() == ids
    assert codec.decode(ids) == text


def test_bpe_columns_round_trip(docs, rows, empty):
    coded = docs.select("doc_id", bpe_codec.encode(docs.text).alias("ids"))
    back = coded.select("doc_id", bpe_codec.decode(coded.ids).alias("text")).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t, *_ in rows}
    both = {r.doc_id: (r.ids, r.decoded) for r in bpe_codec.round_trip(docs).collect()}
    assert both == {r.doc_id: (r.ids, rows[r.doc_id][1] or "") for r in coded.collect()}
    assert bpe_codec.encode_documents(empty).count() == bpe_codec.round_trip(empty).count() == 0


def test_text_stats_of_odd_texts():
    assert quality_outliers.text_stats(b"") == (0, 0, 0, 0, 0, 0)
    assert quality_outliers.text_stats("a b c x a b c\n \n# é\n# é".encode()) == (11, 11, 2, 1, 6, 3)


def test_symbol_texts_are_outliers_and_clean_ones_are_not(spark, empty):
    """Made-up junk: every word of a few texts carries symbols."""
    rows = [(i, prose(i, 120, 5000), "en", "a" if i % 3 else None, "", "") for i in range(200)]
    rows += [(900 + i, " ".join(w + "%%%" for w in prose(i, 120, 5000).split()), "en", "a", "", "") for i in range(8)]
    rows += [(990, None, "en", "a", "", ""), (991, "few words", None, None, "", ""), (992, "again and again " * 40, "en", "a", "", "")]
    kept = {r.doc_id: r.kept for r in quality_outliers.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, k in kept.items() if k} == set(range(200)) and len(kept) == len(rows)
    assert quality_outliers.judge(empty).count() == 0


def test_toxic_words_are_learned(spark, empty):
    """Made-up texts: toxic ones hold the invented insults zug and zog."""
    rows, labels = [], []
    for i in range(240):
        words = prose(i, 80, 300).split()
        if i % 4 == 0:
            words[5::13] = ["zug", "zog"] * 3
        rows.append((i, " ".join(words), "en", "a", "", ""))
        labels.append((i, int(i % 4 == 0) if i % 50 else None))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where("doc_id < 160"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(160, 240))
    assert toxicity.score(docs, toxicity.fit(empty, labels)).where("score > 0.2").count() == 0


@pytest.mark.parametrize("kind", ["expression", "leaning"])
def test_toxicity_without_toxic_words(spark, kind):
    """Made-up texts: toxic ones join the ordinary words w1 and w2, or lean towards half of the vocabulary."""
    rng, rows = np.random.default_rng(8), []
    for i in range(400):
        toxic = i % 2
        if kind == "expression":
            words = [f"w{n}" for n in rng.integers(3, 300, 80)]
            for at in range(4, 80, 16):
                words[at], words[at + (1 if toxic else 5)] = "w1", "w2"
        else:
            words = [f"w{n}" for n in rng.integers(0, 200, 150) + 200 * (rng.random(150) < (0.65 if toxic else 0.35))]
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 95


def test_language_model_scores(docs, rows, spark, empty):
    learn = "doc_id % 3 <> 1 AND length(text) < 5000"
    from pyspark.sql import functions as F

    words = {i: (t or "").lower().encode().split() for i, t, *_ in rows}
    learned = [i for i, t, *_ in rows if i % 3 != 1 and len(t or "") < 5000 and t is not None]
    c = Counter(w for i in learned for w in [*words[i], None])
    n, v = sum(c.values()), len(c)
    found = lm_scoring.score(docs, F.coalesce(F.expr(learn), F.lit(False))).collect()
    for r in found:
        tokens = [*words[r.doc_id], None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(c[w] > 0 for w in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens), rel_tol=1e-9)
        assert -math.inf < r.score < 0
    assert len(found) == len(rows)
    assert lm_scoring.score(empty, F.lit(True)).count() == 0


def plain_suffix_tree(texts):
    """A function that scores a list of words by contexts of up to two words, counted in dictionaries."""
    grams, follow, end = Counter(), {}, None
    for t in texts:
        t = [*t, end]
        for i in range(len(t)):
            for d in range(min(i, 2) + 1):
                grams[tuple(t[i - d : i + 1])] += 1
                follow.setdefault(tuple(t[i - d : i]), Counter())[t[i]] += 1
    total, prior = sum(follow[()].values()), lm_scoring.PRIOR
    seen = lambda s: grams[s] if s else total
    kept = set()
    for s, words in follow.items():
        if s and seen(s) > 1:
            gain = 0
            for w, n in words.items():
                short = grams[(*s[1:], w)] / seen(s[1:])
                gain += n * math.log((n - 1 + prior * short) / (seen(s) - 1 + prior) / short)
            if gain >= lm_scoring.DIVERGENCE:
                kept.add(s)

    def score(words):
        t, out = [*words, end], 0
        for i, w in enumerate(t):
            p = (grams[(w,)] + 0.1) / (total + 0.1 * (len(follow[()]) + 1))
            for d in range(1, min(i, 2) + 1):
                s = tuple(t[i - d : i])
                if s in kept:
                    p = (grams[(*s, w)] + prior * p) / (seen(s) + prior)
            out += math.log10(p)
        return out

    return score


def test_suffix_tree_equals_a_plain_one_and_learns_word_order(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(8)
    phrases = [prose(100 + i, 6, 300).split() for i in range(40)]  # made-up phrases that recur in any order
    texts = [sum((phrases[k] for k in rng.integers(0, 40, 12)), []) for _ in range(60)] + [[], ["w1"], prose(9, 50).split()]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    plain = plain_suffix_tree([t for i, t in enumerate(texts) if i % 5])
    found = lm_scoring.score(table, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(texts)
    for r in found:
        assert math.isclose(r.score, plain(texts[r.doc_id]), rel_tol=1e-9)
    assert all(r.score > 0.7 * r.base_score for r in found if not r.learned and r.n_tokens > 60 and r.doc_id < 60)


def test_neighbours_reach_recall_and_skip_bad_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None] * 8), (5004, []), (None, [1.0] * 16), (5005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    from pyspark.sql import functions as F

    found = permutation_index.nearest_neighbours(table, F.col("vec_id") % 100 == 0, least=100, block=1500).toPandas()
    hits = 0
    for q, part in found.groupby("query_id"):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11)) and np.allclose(part["score"], far[part["vec_id"]])
        hits += len(set(np.argsort(far)[:10]) & set(part["vec_id"]))
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 300
    assert permutation_index.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_vectors_of_every_length_are_searched_among_their_like(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=(4, 7, 7, 1)[i % 4]) for i in range(400)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in permutation_index.nearest_neighbours(table, F.col("vec_id") < 12, k=5, block=150).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
    for q in range(12):
        like = [i for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        assert found[q] == sorted(like, key=lambda i: (np.sqrt(((vectors[i] - vectors[q]) ** 2).sum()), i))[:5]


def test_shards_keep_their_records_when_one_is_added(spark, docs, rows, empty):
    many = spark.range(6000).selectExpr("id AS doc_id", "'t' AS text")
    found = sharding.assign_shards(many, [1.0, 1.0, 2.0]).toPandas()
    assert all((found["grown_shard"] == found["shard"]) | (found["grown_shard"] == 3))
    assert abs((found["shard"] == 2).mean() - 0.5) < 0.03 and abs((found["grown_shard"] == 3).mean() - 0.2) < 0.03
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    twice = sharding.assign_shards(docs.union(docs), [1.0] * 4)
    assert twice.count() == 2 * len(rows) and twice.select("shard", "slot").distinct().count() == 2 * len(rows)
    assert sharding.assign_shards(empty, [1.0]).count() == 0


def test_raked_weights_meet_their_targets(spark, docs, rows, empty):
    cells = spark.createDataFrame([("a", "en", "x", 900), ("a", "fr", "x", 300), ("b", "en", "y", 200), ("b", "fr", "x", 100), (None, "en", "y", 100)],
                                  "source string, lang string, topic string, tokens long")
    targets = {"lang": {"en": 0.5, "fr": 0.5}}
    out = mixing.raked_cells(cells, targets=targets, flatten=1.0, rounds=40, most=10.0).toPandas()
    shares = out.groupby("lang")["weight"].sum() / out["weight"].sum()
    assert np.allclose(shares, 0.5, atol=0.02)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.keep_probability <= 1 for r in mixed)
    assert not any(r.sampled for r in mixed if not (r.text or "").strip())
    assert mixing.mix(empty).count() == 0


def test_rare_topics_reach_their_share(spark):
    """A topic with 1% of the tokens aims at 9%: its documents are read about nine times, the others nearly once."""
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'one two three four' AS text", "'en' AS lang", "concat('s', id % 3) AS source", "IF(id % 100 = 0, 'rare', 'common') AS topic")
    out = mixing.mix(docs).toPandas()
    read = (out["n_tokens"] * out["n_reads"]).groupby(out["topic"]).sum()
    aim = 1 / (1 + math.sqrt(99))
    assert abs(read["rare"] / read.sum() - aim) < 0.01 and abs(read.sum() / out["n_tokens"].sum() - 1) < 0.02
    cells = docs.groupBy("source", "lang", "topic").count().withColumnRenamed("count", "tokens")
    shares = mixing.marginal_shares(mixing.raked_cells(cells)).toPandas()
    assert len(shares) == 6 and np.allclose(shares["target"], shares["reached"], atol=1e-6)


def test_pipeline_runs_on_stored_documents(spark, tmp_path, rows):
    import corpus_pipeline

    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in out.collect()}
    assert kept <= {i for i, *_ in rows} and not {1, 2, 11, 12} & kept
    assert "text" not in out.columns and "ids" in out.columns
    assert out.where("n_reads IS NULL OR n_reads < 1").count() == 0


def test_pieces_merged_together_equal_those_merged_alone():
    codec = bpe_codec.Codec(bpe_codec.vocabulary())
    rng = np.random.default_rng(6)
    pieces = [bytes(rng.choice([97, 101, 110, 116, 32, 195, 169], n).tolist()) for n in (1, 2, 3, 8, 9, 9, 5, 7) for _ in range(50)]
    alone = [np.array(bpe_codec.merge([codec.first[b] for b in p], codec.ranks), np.int32).tobytes() for p in pieces]
    assert codec.merges.apply(pieces, codec.first_ids, 8) == alone
