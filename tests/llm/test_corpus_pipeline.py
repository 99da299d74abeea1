"""The corpus pipeline on a few documents made up for the test."""

import corpus_pipeline


def test_stages_drop_mask_and_pack(spark, tmp_path):
    text = "the river runs between the houses and nobody knows where it ends " * 8
    texts = [text, "12345", None, text, text + "again", "quite another story about a garden, write to me@mail.example soon", "quite"]
    rows = [(i, t, "en", "s", len(t or ""), "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {0, 3, 4, 5, 6}
    assert {0, 5, 6} <= set(kept[1]) <= {0, 4, 5, 6}
    assert "[EMAIL]" in kept[2][5] and kept[2][0] == text
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept[2])


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark, tmp_path):
    rows = [(i, t, None, "s", len(t or "")) for i, t in enumerate(["a quiet garden", "12345", None, "", "été"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {0, 4}


def test_languages_are_named_and_repeated_rows_kept_once(spark, tmp_path):
    one, other = "the river runs between the houses and the garden ", "der fluss und das haus zwischen den bergen "
    rows = [(i, (one if i % 2 else other) * (i + 1), None if i > 7 else ("en" if i % 2 else "de"), "s", 9) for i in range(10)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    named = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.lang) for r in named.collect()} == {(i, "en" if i % 2 else "de") for i in range(10)}
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert {0, 1} <= set(kept) and len(kept) == len(set(kept))


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
