"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed rows for the word and for its first
letters, so unseen forms of a known word are close to it.  Filters over one,
two and three neighbouring words are max-pooled over the whole text and meet
in one logistic unit.  Training is plain NumPy on a bounded sample of labelled
texts; scoring runs in every task with the weights broadcast.

A text's score depends on nothing but its words.  The threshold for a verdict
is calibrated for each language on all labelled texts, each scored by weights
that were fitted without it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import store
from ..session import work_path
from ..shipping import ship_by_value
from .texts import PLAIN_TABLE, as_bytes

ship_by_value(__name__)

#: At most so many labelled texts of each class are sampled for training.
SAMPLE_PER_CLASS = 1000
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4  # of each width
THRESHOLD = 0.3  # where a language has too few texts to calibrate one
_PREFIXES = (4, 5, 6)
_EPOCHS = 6
_LEAST_STEPS = 300  # a small sample is gone through more often
_BATCH = 64
_CHUNK_WORDS = 1 << 18
_FOLDS = 4  # of the sample; each is scored by weights fitted to the others


def features(word: bytes) -> list[int]:
    """Buckets of a word and of its first letters."""
    letters = word.decode("utf-8", "replace")
    return [zlib.crc32(word) % BUCKETS,
            *(zlib.crc32(b"<" + letters[:n].encode()) % BUCKETS for n in _PREFIXES)]


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of the distinct words, word numbers of all texts in a row, and where each text begins.

    Every text ends with an empty word, so none is without words.
    """
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    starts = []
    for text in texts:
        starts.append(len(ids))
        ids += [numbers.setdefault(w, len(numbers)) for w in text.translate(PLAIN_TABLE).split()]
        ids.append(numbers.setdefault(b"", len(numbers)))
    return np.array([features(w) for w in numbers]), np.array(ids), np.array(starts)


def _windows(by_place: list[np.ndarray], ids: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Filter outputs at every word: the sum over its next neighbours, stopping at the text's end."""
    out = by_place[0][ids]
    for k, values in enumerate(by_place[1:], 1):
        inside = np.arange(len(ids)) + k <= last
        out[inside] += values[ids[np.flatnonzero(inside) + k]]
    return out


def pool(weights: dict, buckets: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest output of each filter in each text, and the word where it is."""
    vectors = weights["embedding"][buckets].sum(axis=1)
    ends = np.append(starts[1:], len(ids))
    last = np.repeat(ends - 1, ends - starts)
    best, places = [], []
    for width in WIDTHS:
        out = _windows([vectors @ weights[f"filter{width}"][k] for k in range(width)], ids, last)
        top = np.maximum.reduceat(out, starts)
        best.append(top)
        places.append(np.stack([start + out[start:end].argmax(axis=0) for start, end in zip(starts, ends)])
                      if weights.get("training") else np.zeros_like(top, dtype=np.int64))
    return np.concatenate(best, axis=1), np.concatenate(places, axis=1)


def probability(weights: dict, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ weights["out"] + weights["bias"], -30, 30)))


def _first_weights(buckets: np.ndarray, ids: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> dict:
    """Random weights, but the first dimension holds how much more often toxic texts have a bucket."""
    rng = np.random.default_rng(7)
    texts = np.repeat(np.arange(len(starts)), np.diff([*starts, len(ids)]))
    seen = np.unique(texts[:, None] * BUCKETS + buckets[ids])
    text, bucket = seen // BUCKETS, seen % BUCKETS
    share = max(toxic.mean(), 1e-6)
    bad = np.bincount(bucket[toxic[text] == 1], minlength=BUCKETS)
    every = np.bincount(bucket, minlength=BUCKETS)
    embedding = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    embedding[:, 0] = np.log((bad + share) / (every + 1) / share + 1e-3) * (every / (every + 3))
    weights = {"embedding": embedding, "bias": -3.0, "out": np.full(FILTERS * len(WIDTHS), 0.5)}
    for width in WIDTHS:
        weights[f"filter{width}"] = rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS))
        weights[f"filter{width}"][:, 0] = 1.0 / width
    return weights


def train(texts: list[bytes], toxic: np.ndarray, rate: float = 0.05) -> dict:
    """Weights fitted by gradient descent (Adagrad) on the log loss."""
    coded = number_words(texts)
    buckets, ids, starts = coded
    ends = np.append(starts[1:], len(ids))
    weights = _first_weights(*coded, toxic)
    if 0 < toxic.sum() < len(toxic):
        sums = {k: np.full_like(v, 1e-3) for k, v in weights.items()}
        rng = np.random.default_rng(11)
        for _ in range(max(_EPOCHS, _LEAST_STEPS * _BATCH // len(texts))):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), _BATCH):
                batch = order[at:at + _BATCH]
                own = np.concatenate([ids[starts[i]:ends[i]] for i in batch])
                begin = np.cumsum([0, *(ends[i] - starts[i] for i in batch[:-1])])
                distinct, own = np.unique(own, return_inverse=True)
                steps = _gradients(weights, buckets[distinct], own, begin, toxic[batch])
                for name, step in steps.items():
                    sums[name] = sums[name] + step ** 2
                    weights[name] = weights[name] - rate * step / np.sqrt(sums[name])
    return {k: np.asarray(v, np.float32) for k, v in weights.items()}


def _gradients(weights: dict, buckets: np.ndarray, ids: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> dict:
    pooled, places = pool({**weights, "training": True}, buckets, ids, starts)
    error = (probability(weights, pooled) - toxic) / len(toxic)
    steps = {"out": np.maximum(pooled, 0).T @ error, "bias": error.sum(),
             "embedding": np.zeros_like(weights["embedding"])}
    back = np.where(pooled > 0, error[:, None] * weights["out"], 0)
    vectors = weights["embedding"][buckets].sum(axis=1)
    ends = np.append(starts[1:], len(ids))
    for n, width in enumerate(WIDTHS):
        own = slice(n * FILTERS, (n + 1) * FILTERS)
        filters = weights[f"filter{width}"]
        step = np.zeros_like(filters)
        for k in range(width):
            at = places[:, own] + k
            inside = at < ends[:, None]
            word = ids[np.minimum(at, len(ids) - 1)]
            flow = np.where(inside, back[:, own], 0)
            step[k] = np.einsum("tfd,tf->df", vectors[word], flow)
            np.add.at(steps["embedding"], buckets[word], (flow[..., None] * filters[k].T)[:, :, None, :])
        steps[f"filter{width}"] = step
    return steps


def score(weights: dict, texts: list[bytes]) -> np.ndarray:
    return probability(weights, pool(weights, *number_words(texts))[0]) if texts else np.zeros(0)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, n: np.ndarray | None = None) -> float:
    """The threshold with the highest F1, halfway to the next lower score; ``THRESHOLD`` below 10 toxic texts.

    ``n`` tells how many texts each entry stands for, else one.
    """
    n = np.ones(len(scores), np.int64) if n is None else n
    if (toxic * n).sum() < 10:
        return THRESHOLD
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum((toxic * n)[order])
    last = np.append(np.diff(scores[order]) != 0, True)  # tied scores fall on one side
    f1 = np.where(last, 2 * hits / (np.cumsum(n[order]) + hits[-1]), 0)
    at = int(f1.argmax())
    lower = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((scores[order[at]] + lower) / 2)


class Fitted(NamedTuple):
    """A trained classifier, and what its thresholds are chosen from."""

    weights: dict
    known: pd.DataFrame         # ``lang, toxic, score, n`` of the sampled texts
    others: DataFrame | None    # ``doc_id, toxic`` of the labelled texts outside the sample


def count_scores(scored: DataFrame, labelled: DataFrame) -> pd.DataFrame:
    """``lang, toxic, score, n``: how many ``labelled`` texts have each score, in steps of 1% of the odds.

    Scores are joined to the labels, not texts, so no text is shuffled.
    """
    score = F.least(F.greatest("toxicity", F.lit(1e-9)), F.lit(1 - 1e-9))
    texts = scored.where("doc_id IS NOT NULL AND has_text AND lang IS NOT NULL")
    odds = texts.select("doc_id", "lang", F.round(F.ln(score / (1 - score)), 2).alias("odds"))
    found = odds.join(labelled, "doc_id").groupBy("lang", "toxic", "odds").agg(F.count(F.lit(1)).alias("n")).toPandas()
    return found.assign(score=1 / (1 + np.exp(-found["odds"].astype(float)))).drop(columns="odds")


def score_documents(docs: DataFrame, fitted: Fitted) -> DataFrame:
    """``doc_id, lang, has_text, toxicity`` of every row, stored, so that thresholds and verdicts share one scoring."""
    rows = docs.select("doc_id", "text", "lang", F.col("text").isNotNull().alias("has_text"))
    scored = score_toxicity(rows, fitted.weights, {}).select("doc_id", "lang", "has_text", "toxicity")
    return store(scored, work_path(docs.sparkSession, "toxicity-scores"))


def choose_thresholds(fitted: Fitted, scored: DataFrame) -> dict[str, float]:
    """The best threshold for each language, from all labelled texts."""
    known = fitted.known
    if fitted.others is not None:
        known = pd.concat([known, count_scores(scored, fitted.others)])
    return {lang: best_threshold(*(rows[c].to_numpy() for c in ("score", "toxic", "n")))
            for lang, rows in known.groupby("lang")}


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> Fitted:
    """Weights from up to ``SAMPLE_PER_CLASS`` labelled texts of each class.

    ``learn`` selects the rows of ``labels`` that may be used.  Unlabelled rows
    and labels without a text are ignored.  The weights are fitted without
    every fourth sampled text.  They score these and all labelled texts outside
    the sample; the other sampled texts are scored by weights fitted without them.
    """
    labelled = labels.where(F.coalesce(learn, F.lit(False)) if learn is not None else F.lit(True))
    labelled = labelled.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)").distinct()
    chosen = labelled.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_PER_CLASS).union(
        labelled.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_PER_CLASS))
    chosen = store(chosen, work_path(docs.sparkSession, "label-sample"))
    rows = docs.select("doc_id", "text", "lang").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = rows.toPandas().sort_values(["doc_id", "text", "toxic"], ignore_index=True)
    texts = [x.encode() for x in sample["text"]]
    toxic = sample["toxic"].to_numpy(dtype=np.int64)
    if not texts:
        return Fitted({}, pd.DataFrame({"lang": [], "toxic": [], "score": [], "n": []}), None)
    # The sample has more toxic texts than the labelled rows: move the scores back to their share.
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    shift = 0.0
    if counts.get(0) and counts.get(1) and 0 < toxic.sum() < len(toxic):
        shift = math.log(counts[1] / counts[0] * (len(toxic) - toxic.sum()) / toxic.sum())
    scores, folds = np.zeros(len(texts)), np.arange(len(texts)) % _FOLDS
    for fold in range(min(_FOLDS, len(texts)) if len(texts) > 1 else 0):
        aside = folds == fold
        weights = train([t for t, a in zip(texts, aside) if not a], toxic[~aside])
        weights["bias"] += shift
        scores[aside] = score(weights, [t for t, a in zip(texts, aside) if a])
    if len(texts) == 1:
        weights = train(texts, toxic)
    known = sample[["lang", "toxic"]].assign(score=scores, n=1)
    more = max(counts.values()) > SAMPLE_PER_CLASS
    return Fitted(weights, known, labelled.join(F.broadcast(chosen), ["doc_id", "toxic"], "left_anti") if more else None)


def score_toxicity(docs: DataFrame, weights: dict, thresholds: dict[str, float]) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``, by the threshold of the row's language.

    A null text counts as empty; without any labelled text to learn from, all
    scores are 0.  A null or unknown language has the threshold ``THRESHOLD``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in docs.columns if c not in ("toxicity", "is_toxic")]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            scores, part, size = [], [], 0
            for text in texts:
                part.append(text)
                size += len(text) // 6 + 1
                if size > _CHUNK_WORDS:
                    scores.append(score(shared.value, part) if shared.value else np.zeros(len(part)))
                    part, size = [], 0
            scores.append(score(shared.value, part) if shared.value else np.zeros(len(part)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores), pa.float64())],
                                             names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema).withColumn("is_toxic", F.col("toxicity") >= limit(thresholds))


def limit(thresholds: dict[str, float]) -> Column:
    """The threshold of a row's language."""
    found = F.lit(THRESHOLD)
    for lang, threshold in thresholds.items():  # one for each language with labels
        found = F.when(F.col("lang") == lang, threshold).otherwise(found)
    return found


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` below the threshold of their language, all columns unchanged."""
    fitted = fit(docs, labels)
    thresholds = choose_thresholds(fitted, score_documents(docs, fitted))
    keyed = docs.withColumnsRenamed({c: f"__doc_{i}" for i, c in enumerate(docs.columns) if c not in ("text", "lang")})
    kept = score_toxicity(keyed, fitted.weights, thresholds).where("NOT is_toxic")
    return kept.select(*(F.col(c if c in ("text", "lang") else f"__doc_{i}").alias(c) for i, c in enumerate(docs.columns)))
