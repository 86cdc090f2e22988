import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.llm import toxicity
from tidewater.llm.toxicity import best_threshold, choose_thresholds, drop_toxic, fit, score_documents, score_toxicity

LABELS = "doc_id bigint, quality int, toxic int"


def labelled_rows(n=600):
    """Made up: a nonsense stem with many endings stands for toxic words; it differs by language."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(n):
        lang = ("en", "de")[i % 2]
        words = ["".join(rng.choices(["ta", "re", "on", "li", "me"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(len(words))] = ("grumf", "zwackel")[i % 2] + rng.choice(["", "a", "en", "ing", "us", "ist"])
        rows.append((i, " ".join(words), lang, "web"))
        labels.append((i, 1, toxic))
    return rows, labels


def learn(docs, *labels):
    fitted = fit(docs, *labels)
    return fitted.weights, choose_thresholds(fitted, score_documents(docs, fitted))


def test_held_out_texts_are_told_apart(spark, documents):
    rows, labels = labelled_rows()
    df = documents(rows)
    weights, thresholds = learn(df, spark.createDataFrame(labels, LABELS), F.col("doc_id") % 4 != 2)
    out = {r.doc_id: r for r in score_toxicity(df, weights, thresholds).where("doc_id % 4 = 2").collect()}
    truth = {i: t for i, _, t in labels if i % 4 == 2}
    assert np.mean([(out[i].toxicity >= 0.3) == t for i, t in truth.items()]) > 0.93
    assert np.mean([out[i].is_toxic == t for i, t in truth.items()]) > 0.93


def test_odd_rows_and_labels(spark, documents, odd_rows):
    rows, labels = labelled_rows(80)
    strange = [(1, None, None), (None, 1, 1), (4, 0, 7), (99999, 1, 1), (5, 1, 1), (5, 1, 1)]
    df = documents(odd_rows + [(None, "x", None, None)])
    learnt = learn(documents(rows).unionByName(df), spark.createDataFrame(labels + strange, LABELS))
    out = score_toxicity(df, *learnt)
    assert out.columns == [*df.columns, "toxicity", "is_toxic"]
    assert out.where("toxicity BETWEEN 0 AND 1 AND is_toxic IS NOT NULL").count() == df.count()
    assert score_toxicity(documents([]), *learnt).count() == 0


def test_nothing_to_learn_from(spark, documents, odd_rows):
    learnt = learn(documents(odd_rows), spark.createDataFrame([], LABELS))
    assert score_toxicity(documents(odd_rows), *learnt).where("is_toxic").count() == 0


@pytest.mark.parametrize("most", [1000, 60])
def test_thresholds_come_from_all_labelled_texts(spark, documents, monkeypatch, most):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", most)
    seen = []

    def watched(scores, toxic, n):
        seen.append((int(n.sum()), int((toxic * n).sum())))
        return best_threshold(scores, toxic, n)

    monkeypatch.setattr(toxicity, "best_threshold", watched)
    rows, labels = labelled_rows()
    learn(documents(rows), spark.createDataFrame(labels, LABELS))
    assert sorted(seen) == sorted((300, sum(t for i, _, t in labels if i % 2 == k)) for k in (0, 1))


def test_threshold_counts_entries_as_often_as_they_stand_for():
    scores, toxic, n = np.array([0.9, 0.5, 0.5, 0.1]), np.array([1, 1, 0, 0]), np.array([12, 3, 40, 500])
    assert best_threshold(scores, toxic, n) == best_threshold(*(np.repeat(x, n) for x in (scores, toxic))) == 0.7


def test_threshold_splits_between_scores():
    scores = np.array([0.9] * 12 + [0.2] * 30)
    assert best_threshold(scores, (scores > 0.5).astype(int)) == pytest.approx(0.55)


def test_rows_that_stay_are_unchanged(spark, documents, odd_rows):
    rows, labels = labelled_rows(200)
    df = documents(rows + odd_rows).withColumn("toxicity", F.lit("own")).withColumn("is_toxic", F.lit("own"))
    kept = drop_toxic(df, spark.createDataFrame(labels, LABELS))
    assert kept.columns == df.columns and 0 < kept.count() < df.count()
    assert kept.exceptAll(df).isEmpty()


def test_scores_match_a_plain_forward_pass():
    texts = [b"one two three", b"", b"two two grumf", b"a"]
    weights = toxicity.train(texts * 3, np.array([0, 0, 1, 0] * 3))

    def plain(text):
        words = text.translate(toxicity.PLAIN_TABLE).split() + [b""]
        vectors = [sum(weights["embedding"][b] for b in toxicity.features(w)) for w in words]
        pooled = []
        for width in toxicity.WIDTHS:
            filters = weights[f"filter{width}"]
            flows = [sum(vectors[at + k] @ filters[k] for k in range(width) if at + k < len(words)) for at in range(len(words))]
            pooled.append(np.max(flows, axis=0))
        return pooled

    pooled, *_ = toxicity.pool(weights, *toxicity.number_words(texts))
    assert np.allclose(pooled, [np.concatenate(plain(t)) for t in texts], atol=1e-5)
