"""Corpus operators against brute force on small rows, odd rows included."""

import gc
import hashlib
import math
import os
import re
import time
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bindery.llm import bpe, contamination, language_model, main_text, near_duplicates, neighbours
from bindery.llm import repeats, token_counts, toxicity, web_archive
from bindery.llm.common import store

WORDS = "the quick brown fox jumps over a lazy dog while seven grey cats watch from an old stone wall".split()


def words(n, seed):
    return " ".join(WORDS[(i * i * 7 + i * seed + seed) % len(WORDS)] + str((i * seed) % 13) for i in range(n))


# Texts made up for these tests: nulls, blanks, repeats, copies and one long text.
PASSAGE = words(60, 3)
TEXTS = [(1, words(200, 5)), (2, None), (3, ""), (4, "  \n "), (5, words(200, 5)), (6, words(90, 7) + " " + PASSAGE),
         (7, PASSAGE + "\n" + words(80, 11)), (8, "one two"), (8, "one two"), (9, words(20_000, 17)),
         (10, "Ünïcode <|endoftext|> ΑΣ it's 　x\x1cy"), (None, words(50, 19)), (11, "a " * 60)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", 0) for i, t in TEXTS],
                                 "doc_id bigint, text string, n_tokens string, spans int")


def as_set(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library_and_are_reused(spark, docs, tokenizers, tmp_path):
    from tokenizers import Tokenizer
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                       for i, t in TEXTS)
    for _ in range(2):
        assert as_set(token_counts.count_tokens(docs, path, str(tmp_path))) == expected
    stored = spark.read.parquet(str(tmp_path))
    assert stored.count() == len({t or "" for _, t in TEXTS})  # the second run encoded nothing


def test_bpe_equals_the_library_both_ways(docs, tokenizers):
    from tokenizers import Tokenizer
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    expected = Counter()
    for i, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    got = Counter((r[0], tuple(r[1]), r[2]) for r in bpe.encode_and_decode(docs, path).collect())
    assert got == expected


def test_bpe_emits_long_words_before_their_end(tokenizers):
    encoder = bpe.BpeEncoder(f"{tokenizers}/word_bpe_49k.json")
    read = []

    def letters():
        for i in range(6000):
            read.append(i)
            yield "theanding"[i * i % 9]
    first = next(encoder.stream(letters()))
    assert first and len(read) <= encoder.window


def test_repeated_passages_equal_brute_force(docs):
    seen, expected = Counter(), Counter()
    split = [(i, (t or "").encode().split()) for i, t in TEXTS]
    for _, w in split:
        seen.update(tuple(w[k:k + 35]) for k in range(len(w) - 34))
    for i, w in split:
        hit = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        expected[i, len(w), len(hit), b" ".join(x for k, x in enumerate(w) if k not in hit).decode()] += 1
    assert as_set(repeats.remove_repeats(docs)) == expected


def test_near_duplicates(spark):
    base = words(300, 23).split()
    near = base[:150] + ["changed"] + base[151:]
    rows = [(4, " ".join(base)), (2, " ".join(near)), (7, " ".join(base)), (5, words(300, 29)), (6, None), (8, " "), (9, "")]
    docs = spark.createDataFrame(rows + [(5, words(300, 29))], "doc_id bigint, text string")
    assert as_set(near_duplicates.near_duplicate_classes(docs)) == Counter(
        {(4, 2): 1, (2, 2): 1, (7, 2): 1, (5, 5): 2, (6, 6): 1, (8, 8): 1, (9, 9): 1})
    assert sorted(r[0] for r in near_duplicates.keep_one_of_each(docs).collect()) == [2, 5, 6, 8, 9]


def test_texts_of_one_template_meet_only_if_they_are_similar(spark):
    # Made-up texts: all share 70% of their words, and each even one has a near copy.
    shared, rows = words(210, 23), []
    for i in range(0, 600, 2):
        own = [f"own{i}x{j}" for j in range(90)]
        rows += [(i, f"{shared} {' '.join(own)}")] + [(i + 1, f"{shared} {' '.join(own[:80])} end{i}")] * (i % 4 == 0)
    texts = spark.createDataFrame([(str(i).encode(), i, t) for i, t in rows], "node binary, group int, text string")
    found = near_duplicates.rare_pairs(texts).collect()
    assert {frozenset((int(r["a"]), int(r["b"]))) for r in found} == {frozenset((i, i + 1)) for i in range(0, 600, 4)}
    assert near_duplicates.rare_pairs(texts.withColumn("group", F.lit(1))).count() == 0
    classes = near_duplicates.near_duplicate_classes(texts.select(F.col("group").alias("doc_id"), "text"))
    assert {tuple(r) for r in classes.collect()} == {(i, i // 2 * 2) for i, _ in rows}


def test_signatures_estimate_weighted_similarity():
    import numpy as np
    ids = np.arange(1, 61, dtype=np.uint64)
    a, b = (ids[:50], np.repeat([1, 9], 25)), (ids[10:], np.repeat([3, 9], 25))
    rows = near_duplicates.signatures([a, b], 4000)
    assert abs((rows[0] == rows[1]).mean() - near_duplicates.similarity(a, b)) < 0.03


def test_contamination_equals_brute_force(spark, docs):
    items = [(1, PASSAGE[:200]), (1, PASSAGE[:200]), (2, "ONE two"), (3, None), (4, "!!"), (5, "never seen")]
    found = contamination.measure_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for i, text in TEXTS:
        w, hit, ids = cut(text), set(), set()
        for item, sought in items:
            s = cut(sought)
            for k in range(max(1, len(s) - 9) if s else 0):
                window = s[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        expected[i, len(w), len(hit), tuple(sorted(ids))] += 1
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in found.collect()) == expected


def test_toxicity_learns_held_out_labels(spark):
    # Made-up texts, of which a fifth hold an invented insult.
    rows = [(i, words(40, i % 97 + 2) + (" you grobbler" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, None)], "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 400"))
    scored = docs.select("toxic", toxicity.toxicity_score(model).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored if r["toxic"] is not None)
    untrained = toxicity.train_toxicity(docs, docs.where("false"))
    assert {r[0] for r in docs.select(toxicity.toxicity_score(untrained)).collect()} == {0.5}


def test_fingerprints_of_a_large_block_take_little_memory(monkeypatch):
    monkeypatch.setattr(repeats, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    numbers = np.random.default_rng(1).integers(0, 50_000, (5_000, 600)).tolist()
    texts = pa.RecordBatch.from_pydict({"key": [i.to_bytes(32) for i in range(5_000)],
                                        "text": [" ".join(map(str, row)) for row in numbers]})
    tracemalloc.start()
    try:
        sent = sum(batch.num_rows for batch in repeats._run_fingerprints(35, 16)(iter([texts])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent >= 17
    assert most < 130e6  # for 17 MB of text


def test_storing_a_table_leaves_no_shuffle_files(spark):
    def shuffled():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager(
            ).getAllFiles().mkString(" ").count("/shuffle_")
    gc.collect()
    before = shuffled()
    stored = store(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.sum("id").alias("n")), "stored_table")
    for _ in range(50):  # the files are deleted in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
    assert stored.count() == 100


def test_language_model_counts_and_beats_single_words(spark, docs):
    scored = language_model.score_texts(docs, F.col("doc_id") == 5).collect()
    assert len(scored) == len(TEXTS)
    counts = Counter(w for i, t in TEXTS if i != 5 for w in [*(t or "").encode().lower().split(), None])
    assert {r["train_tokens"] for r in scored} == {sum(counts.values())}
    assert {r["n_tokens"] for r in scored if r["doc_id"] == 5} == {201}
    total = sum(counts.values()) + len(counts) + 1
    texts = {i: [*(t or "").encode().lower().split(), None] for i, t in TEXTS}
    for r in scored:
        if sum(i == r["doc_id"] for i, _ in TEXTS) == 1:
            assert r["n_known"] == sum(w in counts for w in texts[r["doc_id"]])
            assert abs(r["base_score"] - sum(math.log10((counts[w] + 1) / total) for w in texts[r["doc_id"]])) < 1e-6
    assert sum(r["score"] for r in scored) > sum(r["base_score"] for r in scored)


def test_language_model_tells_words_of_one_class_apart_by_context(spark):
    import random
    # Made-up texts: each of 300 openings is followed by a word of its own; all words end in the same letter.
    pick = random.Random(4)
    pairs = [(f"left{i}a", f"right{i}a") for i in range(300)]
    texts = [" ".join(w for _ in range(100) for w in pick.choice(pairs)) for _ in range(240)]
    usual = " ".join(w for pair in pairs for w in pair)
    swapped = " ".join(w for i, (left, _) in enumerate(pairs) for w in (left, pairs[i - 7][1]))
    rows = [*enumerate(texts), (1000, usual), (1001, swapped)]
    scored = {r["doc_id"]: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") >= 1000).collect()}
    assert abs(scored[1000]["base_score"] - scored[1001]["base_score"]) < 1e-6
    assert scored[1000]["score"] > scored[1001]["score"] + 60


def test_chances_of_the_words_of_a_class_add_up_to_one():
    import numpy as np
    random = np.random.default_rng(6)
    words = np.unique(random.integers(0, 1 << 20, 500).astype(np.uint64) << np.uint64(44) | np.uint64(3))
    mass = random.integers(2, 90, len(words))
    first = np.zeros((18, 16), np.int64)
    np.add.at(first[3], (words >> np.uint64(60)).astype(int), mass)
    vocabulary = language_model.Vocabulary(words, mass - 1, *language_model.last_choices(words, mass, 4))
    all_words, after = np.arange(len(words)), np.full((3, len(words)), 12345, np.uint32)
    untrained = np.exp(language_model.WordModel(first).chances(after, vocabulary, all_words))
    assert np.allclose(untrained, mass / mass.sum(), rtol=0.5) and abs(untrained.sum() - 1) < 1e-4
    weights = random.normal(size=1 << language_model.WORD_BITS).astype(np.float32)
    trained = np.exp(language_model.WordModel(first, weights).chances(after, vocabulary, all_words))
    assert abs(trained.sum() - 1) < 1e-4 and not np.allclose(trained, untrained, rtol=0.5)


def test_small_tables_give_all_neighbours(spark):
    import numpy as np
    x = np.random.default_rng(8).normal(size=(10, 24))
    x[9] = -x[0]
    for size in (2, 4, 10):
        rows = [(i, v.tolist()) for i, v in enumerate([x[0], x[9], *x[1:9]][:size])]
        got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.lit(True))
        assert Counter(r["query_id"] for r in got.collect()) == {i: min(5, size - 1) for i in range(size)}


def test_neighbours_match_brute_force(spark):
    import numpy as np
    x = np.random.default_rng(1).normal(size=(400, 24))
    x[50:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
                                        F.col("vec_id") % 50 == 0).collect()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(0, 400, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(400), -scores))[:5].tolist()
        mine = [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])]
        hits += len(set(best) & set(mine))
    assert hits >= 0.9 * 40
    assert [r["vec_id"] for r in got if r["query_id"] == 0] == [50, 51, 52, 53, 54]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 200
    rows = [(3, "http://a/3", long), (1, None, long), (2, "http://a/\n2", "short"), (4, "http://a/4", "short"), (5, "u", None)]
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path))
    got = {r["page_id"]: (r["record_type"], r["refers_to"], bytes(r["payload"]).decode())
           for r in web_archive.read_records(index.where("page_id != 4")).collect()}
    assert got == {3: ("revisit", 1, ""), 1: ("response", None, long), 2: ("response", None, "short"),
                   5: ("response", None, "")}
    digest = hashlib.sha256(long.encode()).hexdigest()
    assert index.where(F.col("payload_digest") == digest).count() == 2


def test_main_text_leaves_out_what_surrounds_it(spark):
    # Pages made up for this test.
    page = ('<html><body><nav><a href="/">Home</a></nav><div class="post-7"><h1>Title &amp; more</h1><p>First<br>line'
            "<p>Second &eacute;  line</p><div class=comments>Nice!</div></div><footer>end</footer>")
    rows = [(1, "http://h.example/1", page), (2, "http://h.example/2", page.replace("post-7", "post-8")), (3, None, None),
            (4, "http://h.example/4", "plain words")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    expected = "Title & more\n\nFirst line\n\nSecond é line"
    assert {r["page_id"]: r["text"] for r in got.collect()} == {1: expected, 2: expected, 3: "", 4: "plain words"}


def test_main_text_keeps_what_stands_beside_most_of_the_prose(spark):
    # Pages made up for this test: one host, whose fifth page has its text in another container.
    prose = [words(80, i + 2) for i in range(7)]
    strip, menu = "<div class=strip>Open all week</div>", "<div class=more>" + "<p><a href=/>One more</a></p>" * 3 + "</div>"
    pages = [f"<body>{strip}{menu}<article><div class=top><h1>Title {i}</h1></div><p>Lead {i}</p>"
             f"<div class=content><p>{text}</p></div><div class=end>Written by {i}</div></article>" for i, text in enumerate(prose)]
    pages[5] = f"<body>{strip}<div class=story><p>{prose[5]}</p></div><article><div class=content>Short</div></article>"
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    expected = {i: f"Title {i}\n\nLead {i}\n\n{text}\n\nWritten by {i}" for i, text in enumerate(prose)}
    assert {r["page_id"]: r["text"] for r in got.collect()} == expected | {5: f"{prose[5]}\n\nShort"}


def test_marks_on_what_surrounds_the_article_do_not_count():
    # Pages made up for this test.
    text, talk = words(60, 3), "<div class='comment-list'><article>Nice!</article></div>"
    for before, after in (("<div class='content with-sidebar'>", "</div>"), ("<div id=page class=has-sidebar><article>", "</article></div>"),
                          ("<div class=sidebar-right><article>", "</article></div><p>"), ("<div class=widget>", "</div>"),
                          ("<div class='post comments-open'>", "</div>")):
        page = f"<body><div class=site-footer>Contact</div>{before}<p>{text}</p>{talk}{after}"
        assert main_text.main_text(page, None) == text
    assert main_text.main_text(f"<body><p>Short</p><div class=comments>{text}</div>", None) == "Short"


def test_empty_tables(spark, docs, tokenizers, tmp_path):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for result in (token_counts.count_tokens(none, f"{tokenizers}/byte_bpe_50k.json", str(tmp_path / "cache")),
                   bpe.encode_and_decode(none, f"{tokenizers}/word_bpe_49k.json"), repeats.remove_repeats(none),
                   near_duplicates.near_duplicate_classes(none), contamination.measure_contamination(none, items),
                   language_model.score_texts(none, F.lit(False)), main_text.extract_main_text(pages),
                   web_archive.read_records(web_archive.write_archives(pages, str(tmp_path / "archive"))),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
    assert contamination.measure_contamination(docs, items).where("n_hit > 0").count() == 0
