"""Language prediction: accuracy on texts that the model hasn't seen, and code lengths by hand."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from text_rows import ODD_TEXTS, documents, prose
from stockledger.llm import language


def trained(spark):
    langs = ["aa", "bb"] * 30
    return language.train(documents(spark, [prose(i, 80, g) for i, g in enumerate(langs)] + [None, "no label"],
                                    [*langs, "aa", None]), least=4)


def test_held_out_accuracy_and_odd_texts(spark):
    model = trained(spark)
    langs = ["aa", "bb"] * 20
    docs = documents(spark, [prose(1000 + i, 12, g) for i, g in enumerate(langs)] + ODD_TEXTS)
    rows = docs.select("doc_id", language.predict(F.col("text"), spark, model).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang for r in rows[:40]] == langs
    assert all(0 <= r.p.score <= 1 for r in rows)
    nothing = [t is None or not any(c.isalpha() for c in t) for t in ODD_TEXTS]
    assert [r.p.lang == language.UNKNOWN for r in rows[40:]] == nothing


def test_code_lengths_equal_a_walk_through_the_contexts(spark):
    model = trained(spark)
    text = "Abc\x07 fgh iou"
    data = [model.classes[b] for b in text.lower().encode()]
    bits = np.zeros(2)
    for i, kind in enumerate(data):
        node = 0
        for back in range(1, min(i, model.order) + 1):
            longer = model.steps[node, data[i - back]]
            if not longer:
                break
            node = longer
        bits += model.costs[node, kind]
    got, size = language.code_lengths(model, pa.array(["xyz", text, None]))
    assert np.allclose(got[1], bits) and size.tolist() == [3, len(text), 0]
    assert np.all(np.exp2(-model.costs.astype(float)).sum(1) <= 1 + 1e-3)


def test_without_labels_nothing_is_known(spark):
    docs = documents(spark, ["some text"])
    model = language.train(docs)
    assert docs.select(language.predict(F.col("text"), spark, model)["lang"]).first()[0] == language.UNKNOWN


def test_copies_of_a_text_count_once(spark):
    few, many = [prose(i, 80, "aa") for i in range(3)], [prose(i, 80, "bb") for i in range(8)]
    once = language.train(documents(spark, few + many, ["aa"] * 3 + ["bb"] * 8), documents=8, least=4)
    copied = language.train(documents(spark, few * 400 + many, ["aa"] * 1200 + ["bb"] * 8), documents=8, least=4)
    assert np.array_equal(once.costs, copied.costs) and np.array_equal(once.steps, copied.steps)
    bits, size = language.code_lengths(copied, pa.array(few))
    assert (bits[:, 0] < 4 * size).all()
