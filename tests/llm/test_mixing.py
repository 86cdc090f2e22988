import pytest
from tidewater.llm.mixing import mix_documents, position, source_targets, training_positions
from pyspark.sql import functions as F


def plain_targets(sizes, share=1.5):
    """Hand out by weight, stop the full sources, and share what is left again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = {s: 0.0 for s in names}, share * sum(sizes.values())
    open_ = [s for s in names if sizes[s]]
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        given = {s: min(left * weight[s] / total, 2 * sizes[s] - target[s]) for s in open_}
        for s, words in given.items():
            target[s] += words
        left -= sum(given.values())
        open_ = [s for s in open_ if target[s] < 2 * sizes[s] - 1e-9]
    return target


def rows_by_source():
    counts = {"a": 40, "b": 400, "Ü": 60, "c": 5, None: 90, "z": 200}
    return [(n * 1000 + i, "w " * (i % 9 + 1), "en", source)
            for n, (source, count) in enumerate(counts.items()) for i in range(count)]


def test_targets_match_sharing_by_hand(spark):
    sizes = {"a": 10, "b": 5000, "c": 300, "d": 0, "é": 70, None: 900}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_each_source_gives_its_target_and_reruns_agree(documents):
    rows = rows_by_source()
    found = training_positions(documents(rows)).collect()
    again = training_positions(documents(rows, partitions=7)).collect()
    assert sorted(found, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)
    source = {r[0]: r[3] for r in rows}
    for name in set(source.values()):
        own = [r for r in found if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 9
    assert all(r.taken == len(r.positions) * r.size <= 2 * r.size for r in found)
    assert all(0 <= p <= 1 for r in found for p in r.positions)


def test_positions_invert_the_summed_weight(spark):
    times = spark.range(101).select((F.col("id") / 100).alias("t"), F.explode(F.lit([-0.5, 0.0, 0.5])).alias("ramp"))
    due = (1 - F.col("ramp")) * F.col("t") + F.col("ramp") * F.col("t") ** 2
    assert times.select(F.max(F.abs(position(due, F.col("ramp")) - F.col("t")))).first()[0] < 1e-9


def test_mixed_rows_are_repeated_whole_and_in_order(documents):
    df = documents(rows_by_source() + [(5, "x y", "en", "a"), (5, "x y", "en", "a")])
    taken = {}
    for r in training_positions(df).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(r.positions)
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {d: n for d, n in taken.items() if n}


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    found = training_positions(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert all(r.taken == 0 for r in found if r.size == 0)
    assert training_positions(documents([])).count() == 0


def test_copies_in_several_sources_count_for_each(documents):
    rows = [(1, "same words", "en", source) for source in ("a", "b", None)] + [(2, "x " * 9, "en", "a")]
    positions = training_positions(documents(rows))
    taken = {(r.doc_id, r.source): len(r.positions) for r in positions.collect()}
    mixed = {(r.doc_id, r.source): r["count"] for r in mix_documents(documents(rows)).groupBy("doc_id", "source").count().collect()}
    assert mixed == {k: n for k, n in taken.items() if n}
