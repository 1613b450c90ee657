import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    def text(n):
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))
    # Made-up insults mark the toxic texts.
    bad = [(i, text(30) + " grumblehead " + text(10) + " grumblehead " + text(5) + " nitwit " + text(5)) for i in range(40)]
    shared = text(60)
    clean = [(100 + i, text(60)) for i in range(200)] + [(400, text(20) + shared), (401, shared + text(20))]
    copies = [(500, clean[0][1]), (501, clean[0][1].upper()), (102, clean[2][1]), (None, text(9)), (600, None), (601, "")]
    rows = [(i, t, "en", f"s{(i or 0) % 2}", len(t or "")) for i, t in bad + clean + copies]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i, _ in bad] + [(i, 0) for i, _ in clean], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    def after(name, df):
        out = stages[name](spark, df, str(tmp_path))
        assert out.columns == docs.columns
        return out, sorted((r["doc_id"] or 0) for r in out.collect())
    kept, ids = after("toxicity", docs)
    assert ids == sorted((i or 0) for i, _ in clean + copies)
    kept, ids = after("near copies", kept)
    assert ids == sorted([0, 600, *(i for i, _ in clean)])
    cut, ids = after("repeated passages", kept)
    left = {r["doc_id"]: r for r in cut.collect()}
    assert ids == sorted([0, 600, *(i for i, _ in clean)]) and left[100]["text"] == clean[0][1]
    assert all(len(left[i]["text"]) == left[i]["n_chars"] < 250 and shared[20:200] not in left[i]["text"] for i in (400, 401))
    assert after("source mix", cut)[1]
    assert corpus_pipeline.run(spark, str(tmp_path)).where("n_tokens = size(ids)").count() > 100


def test_stages_keep_other_columns_and_odd_characters(spark, tmp_path):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8)))
    # Made-up texts: the shared passages start and end within characters of several bytes.
    shared = " ".join(word() for _ in range(60))
    texts = ["� \x01 \x01\x03 " + " ".join(word() for _ in range(30)) + " " + a + shared + b for a, b in [("é", "ü"), ("è", "ö")]]
    rows = [(i, t, "en", "s", len(t), i, [i], True, 2.5, i, "x", i) for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_tokens int, ids array<int>, "
                                       "kept boolean, score double, _rows int, size string, copies int")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        got = {r["doc_id"]: r for r in left.collect()}
        assert all(tuple(got[r[0]])[5:] == r[5:] for r in rows), name
        if name == "repeated passages":
            assert all(got[i]["text"].startswith(t[:20]) and got[i]["text"].count("�") == 1 and len(got[i]["text"]) < 260 for i, t in enumerate(texts, 1))
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).first()
    assert last["n_tokens"] == len(last["ids"]) and last["source_n_tokens"] == 1 and last["kept"] is True
