import re

import pytest
from tidewater.llm import contamination
from tidewater.llm.contamination import drop_contaminated, find_passages


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_find(text, items, length):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(length, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


ITEMS = [(1, "What is the capital of the small island, and why is it so far away?"), (10, "Two words"), (2, ""), (3, None),
         (4, "the capital of the small island, and why is it so far"), (None, "an item without any id at all"),
         (10, "Two words"), (5, "a a a a a a a a a a a a")]


@pytest.mark.parametrize("block", [8 << 20, 60])
def test_words_and_items_match_a_plain_search(spark, documents, odd_rows, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    rows = odd_rows + [
        (20, "so: what IS the-capital of the small island and why is it so far away! two, words two"),
        (21, "the capital of the small island and why is it"), (22, "the capital of the small island and why is"),
        (23, "a " * 11 + "b " + "a " * 9), (24, "an item without any id at all, really"), (25, "two two words words"),
        (26, "Où ça? «Two Words», 日本 — two\nwords…")]
    out = find_passages(documents(rows).select("doc_id", "text"), benchmark).collect()
    found = sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in out), key=str)
    assert found == sorted(((d, *plain_find(t, ITEMS, 10)) for d, t in rows), key=str)
    for row in out:
        for s in row.spans:
            passage = row.text[s.first_char:s.end_char]
            assert plain_words(passage) == plain_words(row.text)[s.start:s.end]
            assert plain_words(passage[0]) and plain_words(passage[-1])
            assert len(plain_words(row.text[:s.first_char])) == s.start


def test_clean_rows_stay_as_they_are(spark, documents, odd_rows):
    benchmark = spark.createDataFrame([(1, "the mit license")], "item_id int, text string")
    df = documents(odd_rows)
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    clean = [tuple(r) for r in df.collect() if not plain_find(r.text, [(1, "the mit license")], 10)[1]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)
    assert drop_contaminated(documents([]), benchmark).count() == 0
    assert drop_contaminated(df, benchmark.limit(0)).count() == df.count()


def test_columns_named_like_the_results_are_replaced(spark, documents):
    df = documents([(1, "so the mit license it is")]).selectExpr("doc_id", "text", "'a' AS n_words", "'b' AS spans", "'c' AS items")
    found = find_passages(df, spark.createDataFrame([(1, "the mit license")], "item_id int, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "spans", "items"]
    assert [(r.n_words, [tuple(x) for x in r.spans], r["items"]) for r in found.collect()] == [(6, [(1, 4, 3, 18)], ["1"])]
