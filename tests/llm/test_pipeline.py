"""The corpus pipeline over made-up documents; credentials and insults are invented for the test."""

import random

import corpus_pipeline


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    say = lambda k: " ".join(word() for _ in range(k))
    clean = [(k, say(80)) for k in range(200)]
    rude = [(1000 + k, f"{say(20)} zorgle {say(5)} blarfy {say(20)} zorgle") for k in range(120)]
    item = say(30)
    odd = [(2000, clean[0][1]), (2001, clean[1][1] + " more"), (2002, say(40) + " " + item), (2003, say(50) + ' token = "' + "ab12" * 8 + '" ' + say(9)),
           (2004, None), (2005, ""), (2006, say(20000))]
    rows = [(k, t, "xx", "src", 1) for k, t in clean + rude + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k >= 1000)) for k, _ in clean[:150] + rude[:80]] + [(3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(200)) | {2003, 2004, 2005, 2006}
    assert "[secret]" in got[2003].text and "ab12" not in got[2003].text
    assert all(got[k].text == t for k, t in clean) and all(len(r.piece_ids or []) > 0 for r in got.values() if r.text)


def test_stages_keep_columns_and_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, id int")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[:6] == docs.columns and out.count() == 0, name
