"""Each stage of the pipeline on small odd tables, and all of them in a row."""

import os

import pytest

import corpus_pipeline

from .test_corpus import words

COPY, PASSAGE, ITEM = words(120, 5), words(60, 3), words(12, 41)
# Texts made up for these tests; "vile" stands for toxic words.
TEXTS = {1: COPY, 2: COPY, 3: f"{words(90, 7)} {PASSAGE}", 4: f"{PASSAGE} {words(80, 11)}", 5: f"{words(30, 13)} {ITEM} end",
         6: None, 7: "", 8: " \n ", 9: words(20_000, 17), 10: "vile words " * 9, 11: words(70, 29)}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text or ""), i, "k", None, i) for i, text in [*TEXTS.items(), (11, TEXTS[11])]]
    known = [(100 + i, f"vile words {i} " * 5 if i % 2 else words(40, i), "en", "web", 9, 0, "k", None, i) for i in range(80)]
    # Columns with names that the stages use themselves.
    kind = ("doc_id bigint, text string, lang string, source string, n_chars bigint, spans int, _key string, _kept string, "
            "content_key bigint")
    spark.createDataFrame(rows + known, kind).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, i % 2) for i in range(80)] + [(1, None, None)], "doc_id bigint, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet")


def kept(stage, spark, docs, base):
    result = stage(spark, docs, base)
    assert result.columns == docs.columns
    assert stage(spark, docs.where("false"), base).count() == 0
    return {row["doc_id"]: row for row in result.collect()}


def test_toxic_documents_go(spark, docs, base):
    found = kept(corpus_pipeline.drop_toxic, spark, docs, base)
    assert set(TEXTS) - set(found) == {10}


def test_one_of_each_group_stays(spark, docs, base):
    found = kept(corpus_pipeline.drop_near_duplicates, spark, docs.where("doc_id < 100"), base)
    assert set(TEXTS) - set(found) == {2}


def test_repeated_passages_are_cut(spark, docs, base):
    found = kept(corpus_pipeline.cut_repeats, spark, docs.where("doc_id not in (2, 9) and doc_id < 11"), base)
    changed = {3: words(90, 7), 4: words(80, 11)}
    assert {i: row["text"] for i, row in found.items()} == {i: changed.get(i, TEXTS[i]) for i in found}
    assert {i: row["n_chars"] for i, row in found.items()} == {i: len(changed.get(i, TEXTS[i]) or "") for i in found}
    assert all((row["spans"], row["_key"], row["_kept"], row["content_key"]) == (i, "k", None, i) for i, row in found.items())


def test_documents_with_benchmark_passages_go(spark, docs, base):
    found = kept(corpus_pipeline.drop_contaminated, spark, docs, base)
    assert set(TEXTS) - set(found) == {5}


def test_all_stages(spark, base):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {row["doc_id"]: row["token_ids"] for row in corpus_pipeline.run(spark, base).collect()}
    assert {i for i in rows if i < 100} == {1, 3, 4, 6, 7, 8, 9, 11}
    assert rows[3] == library.encode(words(90, 7), add_special_tokens=False).ids and rows[6] == []
