import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.llm import language_model
from tidewater.llm.language_model import CountFilter, build_filter, count_keys, pair_keys, score_texts, token_keys
from tidewater.session import checkpoint_root


def plain_tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def plain_base(rows, held_out):
    counts = Counter(t for d, text in rows if not held_out(d) for t in plain_tokens(text))
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    return sorted(((d, len(plain_tokens(t)), sum(counts[w] > 0 for w in plain_tokens(t)), total,
                    round(sum(math.log10((counts[w] + 0.1) / scale) for w in plain_tokens(t)), 6)) for d, t in rows), key=str)


def sentences(rng, n):
    """Made up: each word is mostly followed by its own successor."""
    word, out = 0, []
    for _ in range(n):
        word = (word * 7 + 1) % 101 if rng.random() < 0.9 else rng.randrange(101)
        out.append(f"w{word}")
    return " ".join(out)


@pytest.mark.parametrize("frequent", [1 << 19, 4])
def test_base_scores_are_exact_for_frequent_and_rare_words(documents, odd_rows, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(2)
    rows = odd_rows + [(100 + i, sentences(rng, 50) + f" own{i}") for i in range(40)]
    out = score_texts(documents(rows), F.col("doc_id") % 4 == 0).collect()
    found = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in out), key=str)
    assert found == plain_base(rows, lambda d: d is not None and d % 4 == 0)
    assert all(r.score <= 0 for r in out)


def test_pairs_help_on_held_out_texts(documents):
    rng = random.Random(4)
    rows = [(i, sentences(rng, 300)) for i in range(200)]
    held = score_texts(documents(rows), F.col("doc_id") % 10 == 0).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] / held[2] > held[1] / held[2] + 0.5


def test_filter_gives_counts_back_within_a_power_of_two(documents):
    rows = [(i, "a b " * (i % 5) + "c") for i in range(50)]
    counts = count_keys(documents(rows))
    stored = {r.key: r.n for r in counts.collect()}
    levels = Counter((bool(k & 1), n.bit_length() - 1) for k, n in stored.items())
    model = CountFilter(build_filter(counts, levels))
    found = model.counts(np.array(list(stored), np.int64).view(np.uint64))
    assert all(n / 2 < f <= 1.5 * n for n, f in zip(stored.values(), found))
    keys = token_keys(b"a b")
    assert stored[int(pair_keys(keys[1:2], keys[:1]).view(np.int64)[0])] == 100
    unknown = np.random.default_rng(1).integers(0, 2**63, 10_000, dtype=np.uint64)
    assert (model.counts(unknown) > 0).mean() < 0.05


def test_no_count_is_dropped_when_the_filter_outgrows_a_broadcast(documents, odd_rows, monkeypatch):
    rng = random.Random(6)
    df = documents(odd_rows + [(100 + i, sentences(rng, 60) + f" own{i} own{i}") for i in range(60)])
    monkeypatch.setattr(language_model, "REGION_BITS", 1 << 12)
    results = []
    for most in (1 << 20, 1 << 10):
        monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", most)
        rows = score_texts(df, F.col("doc_id") % 4 == 0).collect()
        results.append(sorted((str(r.doc_id), r.n_tokens, r.base_score, r.score) for r in rows))
    assert len(results[0]) == df.count()
    assert [r[:2] for r in results[0]] == [r[:2] for r in results[1]]
    assert [r[3] for r in results[0]] == pytest.approx([r[3] for r in results[1]])


def test_a_large_filter_leaves_few_files_behind(spark, documents, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(2000)) for _ in range(60)]
    monkeypatch.setattr(language_model, "REGION_BITS", 1 << 12)
    monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", 1 << 10)

    def files():
        shuffled = Path(spark.sparkContext._temp_dir).parents[1].glob("blockmgr-*/*/shuffle_*.data")
        stored = (p for p in Path(checkpoint_root(spark)).rglob("*") if p.is_file())
        return {p: p.stat().st_size for p in (*shuffled, *stored)}

    before = files()
    assert score_texts(documents(list(enumerate(texts))), F.lit(False)).count() == 60
    assert sum(size for path, size in files().items() if path not in before) < 6 * sum(map(len, texts))


def test_pairs_found_once_are_counted(documents):
    keys = token_keys(b"a b")
    stored = {r.key: r.n for r in count_keys(documents([(1, "a b"), (2, "b")])).collect()}
    assert stored[int(pair_keys(keys[1:2], keys[:1]).view(np.int64)[0])] == 1


def test_empty_table(documents):
    assert score_texts(documents([]), F.lit(False)).count() == 0
