"""Languages, whitening and ranked search against brute force on small rows, odd rows included."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bindery.llm import language_id, lexical_search, whitening

# Words made up for these tests; each "language" strings together syllables of its own.
SYLLABLES = {"aa": "ka to mi re su no ha".split(), "bb": "sch ung ber ein keit zu ge".split(),
             "cc": "ción ña os ue ll ar de".split()}


def made_up_text(lang, seed, words=40):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(SYLLABLES[lang], random.integers(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    known = [(i, made_up_text(lang, i), lang) for i, lang in enumerate(sorted(SYLLABLES) * 30)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 ... !", "bb"), (1003, made_up_text("aa", 7), None)]
    model = language_id.train_languages(spark.createDataFrame(known + odd, "doc_id bigint, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    asked = [(i, made_up_text(lang, 500 + i).upper(), lang) for i, lang in enumerate(sorted(SYLLABLES) * 10)]
    asked += [(100, None, "und"), (101, "", "und"), (102, " 12 ½ _!", "und"), (103, "ka", "aa"),
              (104, made_up_text("cc", 1, 60_000), "cc"), (104, made_up_text("cc", 1, 60_000), "cc")]
    # Extra columns with the names that the operator uses do no harm.
    rows = spark.createDataFrame(asked, "doc_id bigint, text string, lang string").withColumn("letters", F.lit(1))
    for row in rows.select("text", "lang", language_id.language(model).alias("found")).collect():
        assert row["found"]["lang"] == row["lang"]
        assert 0 <= row["found"]["score"] <= 1


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    model = language_id.train_languages(docs)
    assert docs.select(language_id.language(model)).first()[0] == ("und", 0.0)
    assert docs.limit(0).select(language_id.language(model)).count() == 0


def test_folded_weights_equal_the_kernel():
    texts = [made_up_text(lang, seed) for seed in range(3) for lang in SYLLABLES]
    held = language_id.presence(texts)
    sets = [{tuple(t[i:i + n]) for n in range(1, 5) for i in range(len(t) - n + 1)} for t in texts]
    exact = [[len(a & b) / math.sqrt(len(a) * len(b)) for b in sets] for a in sets]
    assert np.abs(held @ held.T - exact).max() < 0.02  # two sequences may share a place


def test_language_of_sample_documents(spark, data_dir):
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01").join(
        spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id")
    right, all_rows = found.where("held_out and lang is not null and lang_pred != 'und'").agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * all_rows > 0


@pytest.mark.parametrize("width", [3, 70])
def test_whitening_equals_a_full_decomposition(spark, width):
    random = np.random.default_rng(width)
    good = [v.tolist() for v in random.standard_normal((300, width)) * np.linspace(1, 3, width)]
    bad = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [0.5]]
    rows = [(i, v) for i, v in enumerate(good + good[:40] + bad)] + [(None, good[0]), (0, good[0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("x", F.lit(1))
    fitted = whitening.fit_whitening(vectors)
    x = np.floor(64 * np.unique(np.array(good), axis=0)).astype(np.int64)
    spread = (x - x.mean(0)).T @ (x - x.mean(0)) / len(x)
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    assert fitted.n == 300 and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, values, rtol=1e-10) and math.isclose(fitted.total_variance, np.trace(spread))
    assert np.abs(np.abs((fitted.directions * directions).sum(0)) - 1).max() < 1e-10
    got = whitening.whiten(vectors, fitted).collect()
    assert len(got) == 342
    for row in got:
        own = np.floor(64 * np.array(good[0] if row[0] is None else (good + good)[row[0]])).astype(np.int64)
        assert row["deviation"] == sum((300 * int(a) - int(b)) ** 2 for a, b in zip(own, x.sum(0)))
        assert np.allclose(row["whitened"], (own - x.mean(0)) @ fitted.directions / np.sqrt(values), atol=1e-9)


def test_whitening_of_few_vectors(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert whitening.fit_whitening(spark.createDataFrame([(1, None)], kind)) is None
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], kind)
    fitted = whitening.fit_whitening(same)
    assert fitted.n == 1 and [tuple(r) for r in whitening.whiten(same, fitted).collect()] == [(1, 0, []), (2, 0, [])]
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(5)], kind)
    assert len(whitening.fit_whitening(line).variances) == 1


def ranked(docs, items, k):
    """Each item scored against each document, one by one."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [(i, Counter(w.translate(lower) for w in words.findall(t or ""))) for i, t in docs if i is not None]
    split = [(i, c) for i, c in split if c]
    number, length = len(split), sum(sum(c.values()) for _, c in split)
    df, wanted = Counter(w for _, c in split for w in c), {}
    for item, text in items:
        wanted.setdefault(item, set()).update(w.translate(lower) for w in words.findall(text or ""))
    for item, terms in wanted.items():
        scores = []
        for i, c in split:
            m = 50 + (50 * sum(c.values()) * number) // length
            scores.append((sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[w] + 1)))
                               * ((10 ** 9 * c[w]) // (1000 * c[w] + 20 * m)) for w in terms if w in c), i))
        best = sorted((-s, i) for s, i in scores if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def made_up_corpus():
    random = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("The", "éa", "x1", "no") for b in range(30)]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: "  ,\n".join(random.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(int(random.integers(1, 80)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "?! "), (303, text(30_000)), (5, docs[5][1]), (None, text(9)), (304, docs[7][1])]
    items = [(i, text(25)) for i in range(40)] + [(3, text(5)), (4, None), (50, None), (51, "unheard"), (None, text(6))]
    return docs, items + items[:2]


def test_search_equals_brute_force(spark, monkeypatch):
    docs, items = made_up_corpus()
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, term int")
    expected = Counter(ranked(docs, items, 7))
    assert Counter(map(tuple, lexical_search.search(frame, asked, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 200)  # several blocks of items
    assert Counter(map(tuple, lexical_search.search(frame, asked, 7).collect())) == expected
    assert lexical_search.search(frame.limit(0), asked).count() == 0
    assert lexical_search.search(frame, asked.limit(0)).count() == 0


def test_shared_sums_save_additions_and_stay_exact():
    random = np.random.default_rng(5)
    common = random.permutation(300)[:60]
    queries = [np.unique(np.append(random.choice(common, 40, replace=False), random.integers(0, 300, 5))) for _ in range(50)]
    sums, weights = lexical_search.share_sums(queries, 300), random.integers(0, 1000, (300, 8))
    cells = np.vstack([weights, np.zeros((sums.parts - 300, 8), np.int64)])
    assert (sums.add_up(cells) == [weights[q].sum(0) for q in queries]).all()
    assert sums.additions() < 0.7 * sum(len(q) - 1 for q in queries)


def test_larger_tables_compare_a_smaller_share(spark):
    from bindery.llm import neighbours
    shares = []
    for n in (400, 6000):
        x = np.random.default_rng(3).normal(size=(n, 16)) + np.repeat(np.random.default_rng(4).normal(size=(n // 20, 16)), 20, 0)
        points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point bigint, vector array<double>")
        probes = neighbours.probes_needed(points, points.where("point % 50 = 0").select("point"), n, 5)
        x /= np.linalg.norm(x, axis=1)[:, None]
        axes, met = neighbours._axes(16, n), np.zeros((len(x[::50]), n), bool)
        for table in range(neighbours.TABLES):
            near = neighbours._buckets(x[::50], table, axes, min(probes, int(np.prod(axes))))
            met |= (near[:, :, None] == neighbours._buckets(x, table, axes, 1).ravel()).any(axis=1)
        shares.append(met.mean())
    assert shares[1] < 0.7 * shares[0]
