"""The stages one after the other on a small corpus with planted copies, junk and leaks."""

import corpus_pipeline
from text_rows import ODD_TEXTS, documents, prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    items = [(i, prose(700 + i, 40)) for i in range(5)]
    clean = [prose(i, 80, g) for i in range(40) for g in ("aa", "bb")]
    copies = [clean[3], clean[3].upper(), clean[4]]
    junk = [" ".join(f"{w}$$$ ###" for w in prose(i, 60).split()) for i in range(20)]
    leaky = [f"{prose(800 + i, 60)} {text}" for i, text in items]
    texts = clean + copies + junk + leaky + ODD_TEXTS[:4]
    documents(spark, texts, ["aa", "bb"] * 40 + [None] * (len(texts) - 80)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(80)] + [(83, 0, 0)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    done = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in done.select("doc_id").collect()) == list(range(80))
    assert done.where("NOT restored OR n_ids = 0").count() == 0
