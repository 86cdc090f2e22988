import numpy as np
from tidewater.llm import vector_duplicates
from tidewater.llm.vector_duplicates import near_duplicate_vectors

VECTORS = "vec_id bigint, embedding array<double>, label int, node string, unit string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "own", "own") for r in rows], VECTORS).repartition(4)


def plain(rows, least=0.93):
    """Compares all pairs, then spreads the smallest id along the links."""
    def cosine(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]) or None in a[1] + b[1]:
            return 0.0
        x, y = np.array(a[1]), np.array(b[1])
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return x @ y / size if np.isfinite(size) and size else 0.0

    near = [[j for j, b in enumerate(rows) if j != i and cosine(a, b) >= least] for i, a in enumerate(rows)]
    lowest = [r[0] for r in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((r[0], len(n), low, r[0] == low) for r, n, low in zip(rows, near, lowest))


def found(df):
    return sorted(tuple(r) for r in near_duplicate_vectors(df).collect())


def near_copies(seed, groups, size, length=24):
    """Made up: groups of vectors around the same one, some just above the least cosine and some just below."""
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(groups):
        centre = rng.normal(size=length)
        for _ in range(size):
            vector = centre / np.linalg.norm(centre) + rng.normal(size=length) * rng.choice([0.0, 0.02, 0.05, 0.08])
            rows.append((len(rows) * 37 % 1009, vector.tolist(), group % 3))
    return rows


def test_links_and_groups_match_a_comparison_of_all_pairs(spark):
    rows = near_copies(1, 12, 25)
    assert found(table(spark, rows)) == plain(rows)


def test_a_crowded_cell_is_cut_into_blocks_without_loss(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)
    monkeypatch.setattr(vector_duplicates, "_SLICE", 7)
    rows = near_copies(2, 3, 100)
    assert found(table(spark, rows)) == plain(rows)


def test_odd_rows_stay_alone_and_copies_link(spark):
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1),
            (6, [1.0, 0.0], None), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 1), (9, [2.0, 0.0], 1), (10, [1e200, -0.0], 1),
            (11, [1.0, 0.0], 2), (12, [1.0, 0.0, 0.0], 1), (13, [-1.0, 0.0], 1)]
    expected = {i: (0, i, True) for i in range(1, 14)} | {8: (2, 8, True), 9: (2, 8, False), 10: (2, 8, False)}
    assert {r[0]: tuple(r[1:]) for r in found(table(spark, rows))} == expected
    assert found(table(spark, [])) == []


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (None, [0.0, 1.0], 1)]
    got = [tuple(r) for r in near_duplicate_vectors(table(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True)], key=str)


def test_cells_lose_few_links_among_many_vectors(spark):
    """Made up: pairs at the least cosine, so that many are divided by a border between cells."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        a, b = rng.normal(size=(2, 64))
        a /= np.linalg.norm(a)
        b -= a * (a @ b)
        rows += [(2 * i, a.tolist(), 1), (2 * i + 1, (0.935 * a + (1 - 0.935 ** 2) ** 0.5 * b / np.linalg.norm(b)).tolist(), 1)]
    linked = near_duplicate_vectors(table(spark, rows)).where("n_links > 0").count()
    assert linked >= 0.999 * len(rows)
