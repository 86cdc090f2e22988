import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from tidewater.llm.lines import drop_common_lines, keep_runs


def line_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain_drop(rows, min_docs):
    owners = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owners[line_key(line)].add(doc_id)
    common = {k for k, ids in owners.items() if k and len(ids) >= min_docs}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if line_key(x) not in common]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def found(df, min_docs):
    out = drop_common_lines(df, min_docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    return sorted((tuple(r) for r in out.collect()), key=str)


def test_kept_text_matches_a_plain_drop(documents, odd_rows):
    rows = odd_rows + [(100 + i, f"own {i}\n Shared LINE\t\n\nmid {i % 3}\nshared line\nend É" + "\n" * (i % 2))
                       for i in range(12)]
    for min_docs in (2, 4, 10, 13):
        assert found(documents(rows), min_docs) == plain_drop(rows, min_docs)


def test_all_lines_lost_and_an_empty_table(documents):
    rows = [(i, "same\nsame") for i in range(5)]
    assert found(documents(rows), 5) == plain_drop(rows, 5)
    assert drop_common_lines(documents([])).count() == 0


def test_bitmaps_hold_runs_of_kept_lines(documents):
    rows = [(i, f"a{i}\nb{i}\nshared\nc{i}") for i in range(3)]
    runs = [[tuple(x) for x in r.runs] for r in keep_runs(documents(rows), 3).collect()]
    assert all(r[0] == (0, 2) and r[1][0] == 3 for r in runs) and len(runs) == 3


def test_columns_named_like_the_bitmaps_stay(documents):
    rows = [(i, f"own {i}\nsame") for i in range(5)]
    df = documents(rows).withColumns({"runs": F.lit("mine"), "n_lost": F.lit(7)})
    kept = drop_common_lines(df, 5)
    assert {(r.text, r.runs, r.n_lost, r.n_dropped) for r in kept.collect()} == {(f"own {i}", "mine", 7, 1) for i in range(5)}
