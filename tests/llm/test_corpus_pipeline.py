"""The stages on made-up documents: each one's decision takes effect on the next."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aeiourstln", k=rng.randrange(2, 8))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean = [(i, say(120), "en", "web", 0) for i in range(60)]
    junk = [(100 + i, " ".join(w + "$$$" for w in say(100).split()), "en", "web", 0) for i in range(40)]
    item = say(30)
    copies = [(200 + i, clean[i][1], "en", "web", 0) for i in range(10)]
    leaks = [(300 + i, f"{say(50)} {item} {say(50)}", "en", "web", 0) for i in range(5)]
    private = [(400, f"{say(80)} jane.doe@mail.example.com {say(20)}", "en", "web", 0),
               (401, say(80) + " " * 1_500_000 + say(40), "en", "web", 0)]
    odd = [(500, None, None, None, None), (None, say(90), "en", None, 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(clean + junk + copies + leaks + private + odd, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i, *_ in clean + junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ids, docs = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert after.schema == docs.schema
        docs = after.checkpoint()
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i, *_ in clean + private} | {None}
    assert ids[0] - {500} == good | {i for i, *_ in copies + leaks}
    assert ids[1] - {500} == good | {i for i, *_ in leaks}
    assert ids[2] - {500} == ids[3] - {500} == ids[4] - {500} == good


def test_run_over_tables(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.columns[:3] == ["doc_id", "piece", "start"] and packed.count() > 50
