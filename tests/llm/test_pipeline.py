from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_documents, tmp_path):
    labels = spark.createDataFrame([(i, int(i != 7)) for i in range(20)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs, columns = odd_documents, ["doc_id", *corpus_pipeline.COLUMNS]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, before, str(tmp_path)).cache()
        if name != "packing":
            assert docs.columns == columns
        if name == "language":
            assert docs.where("doc_id in (200, 201, 202, 203)").count() == 0 and docs.where("doc_id < 40").count() >= 40
        if name == "near-duplicates":
            assert docs.where("doc_id between 100 and 129").count() <= 1
        if name == "mixing":
            assert docs.select("doc_id").subtract(before.select("doc_id")).count() == 0
    assert docs.count() >= 1


def numbered(spark, rows):
    """Documents (id, text, source) with the columns that the stages carry."""
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")


def test_texts_unlike_every_known_language_are_dropped(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", *corpus_pipeline.COLUMNS)
    finnish = ("Joki virtaa hiljaa vanhan kaupungin halki, ja talvella järvet jäätyvät niin paksulti, että niiden yli voi "
               "kävellä. Keväällä lumi sulaa, linnut palaavat etelästä ja ihmiset istuvat taas pitkään ulkona. ")
    # made-up letters without any language
    letters = " ".join("".join(chr(97 + (i * i * 7 + j * j * 11 + i * j) % 26) for j in range(3 + i % 6)) for i in range(80))
    short = docs.where("lang is not null and n_chars > 200").selectExpr(
        "doc_id + 1000000 AS doc_id", "substring_index(text, ' ', 6) AS text", "CAST(null AS string) AS lang", "source", "n_chars")
    strange = spark.createDataFrame([(-1, finnish * 3, None, "a", 0), (-2, letters, None, "a", 0)], docs.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.union(short).union(strange), sf_mid).collect()}
    assert not kept & {-1, -2}
    for clean in (docs.where("lang is not null"), short):
        ids = {r["doc_id"] for r in clean.where("text rlike '[a-z]{2}'").collect()}
        assert len(ids & kept) >= 0.995 * len(ids)


def test_one_of_each_group_stays_whatever_its_id(spark):
    unique = [f"{a} {b} {a}{b} stands {b}{b} alone {a}{a} here {b}{a}" for a in ("oak", "elm", "fir") for b in ("sun", "fog", "ice")]
    copy = "These words were written down more than once."
    rows = [(None, t, "a") for t in unique] + [(None, copy, "a"), (7, copy, "a"), (7, copy, "a"), (9, copy, "a")]
    got = corpus_pipeline.without_near_duplicates(spark, numbered(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter([(None, t) for t in unique] + [(7, copy)])


def test_mixing_reads_rows_of_one_id_apart(spark):
    rows = [(None if i % 2 else 5, f"text number {i} of this source", "ab"[i % 4 // 2]) for i in range(400)]
    got = Counter(r["text"] for r in corpus_pipeline.mixed(spark, numbered(spark, rows), "").collect())
    assert max(got.values()) <= 3 and 380 <= sum(got.values()) <= 420


def test_run_on_documents_of_a_folder(spark, sf_small):
    assert corpus_pipeline.run(spark, sf_small).count() > 100
