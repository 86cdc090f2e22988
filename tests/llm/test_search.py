import math
import re
from collections import Counter

from tidewater.llm import search
from tidewater.llm.search import rank_documents

ITEMS = "item_id bigint, text string, doc_id string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]


def plain(docs, items, top=10):
    """Scores every document for every item."""
    bags = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    count, total = len(bags), sum(sum(b.values()) for _, b in bags)
    having = Counter(w for _, b in bags for w in b)
    ranked = []
    for item in {i for i, _ in items}:
        words = {w for i, t in items if i == item for w in terms(t)}
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * having[w] + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in words & bag.keys())
            scores += [(-score, doc is None, doc)] if score else []
        ranked += [(item, place, doc, -score) for place, (score, _, doc) in enumerate(sorted(scores, key=str_last)[:top], 1)]
    return sorted(ranked, key=str)


def str_last(entry):
    score, missing, doc = entry
    return score, missing, doc or 0


def ranked(spark, documents, docs, items, **options):
    benchmark = spark.createDataFrame([(*i, "own", 7) for i in items], ITEMS)
    return sorted((tuple(r) for r in rank_documents(documents(docs), benchmark, **options).collect()), key=str)


def test_ranks_match_a_search_through_all_documents(spark, documents, odd_rows):
    prose = [(100 + i, " ".join(f"w{i * k % 11}" for k in range(1, 5 + i % 17))) for i in range(120)]
    copies = [(500 - i, "One two, THREE w1") for i in range(40)]  # more equal documents than a result lists
    items = [(1, "w1 w2 w3 w3"), (2, "one; two café"), (3, "MIT licence license"), (4, None), (5, "--"), (6, "unheard"),
             (7, "w4"), (7, "w5 w6"), (None, "w7 word")]
    docs = prose + copies + odd_rows
    assert ranked(spark, documents, docs, items) == plain(docs, items)
    assert ranked(spark, documents, docs, items, top=3) == plain(docs, items, 3)


def test_items_searched_in_parts_give_the_same_ranks(spark, documents, monkeypatch):
    docs = [(i, f"alpha w{i % 7} w{i % 5} w{i % 3}") for i in range(60)]
    items = [(i, f"w{i} w{i + 1}") for i in range(6)]
    monkeypatch.setattr(search, "PART_BYTES", 12)
    monkeypatch.setattr(search, "_CELLS", 20)
    assert ranked(spark, documents, docs, items) == plain(docs, items)


def test_empty_tables(spark, documents):
    assert ranked(spark, documents, [], [(1, "a")]) == []
    assert ranked(spark, documents, [(1, "a")], []) == []
    assert ranked(spark, documents, [(1, None)], [(1, "a")]) == []
