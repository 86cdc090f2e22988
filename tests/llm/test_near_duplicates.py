import random
import re

import pytest
import xxhash
from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import keep_first_of_groups, near_duplicate_groups, near_links


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, bits=2):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    lowest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in set(group)}
    return sorted(((d, p, lowest[g]) for (d, _), p, g in zip(rows, prints, group)), key=str)


def found_groups(df):
    return sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(df).collect()), key=str)


def near_copies(seed=3, n=150):
    """Made up: long texts in which one or two words change, some in chains."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = []
    for base in range(6):
        words = rng.choices(vocabulary, k=400)
        for _ in range(n // 6):
            words = list(words)
            words[rng.randrange(400)] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 151, " ".join(words)))
    return rows


def test_groups_match_a_plain_search_over_all_pairs(documents, odd_rows):
    rows = near_copies() + [(1000 + (d or 0), t) for d, t in odd_rows if d != 7]
    assert found_groups(documents(rows)) == plain_groups(rows)


@pytest.mark.parametrize("crowd", [0, 3, 64])
def test_links_connect_what_is_near_at_any_crowding(spark, crowd):
    """Flips in either half, in both and at the sign bit; a star around one fingerprint; random ones."""
    rng = random.Random(5)
    prints = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))}
    for base in list(prints)[:12]:
        for _ in range(12):
            prints.add(base ^ 1 << rng.choice((0, 31, 32, 63, rng.randrange(64))) ^ 1 << rng.randrange(64))
            base = rng.choice((base, max(prints)))
    signed = sorted(x - 2**64 if x >> 63 else x for x in prints)
    links = near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint"), crowd=crowd)
    assert all(0 < ((r.fingerprint ^ r.hub) % 2**64).bit_count() <= 2 for r in links.collect())

    lowest = {x: x for x in signed}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    for _ in signed:
        for a, b in near:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {x: found.get(x, x) for x in signed} == lowest
    assert near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint"), 0, crowd).count() == 0


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    assert found_groups(documents(odd_rows)) == plain_groups(odd_rows)
    assert near_duplicate_groups(documents([])).count() == 0


def test_one_row_of_each_group_stays_with_all_columns(documents, odd_rows):
    one_text_each = [r for i, r in enumerate(odd_rows) if i != 5]
    df = documents([(1000 + d, t) for d, t in near_copies(n=60)] + one_text_each)
    kept = keep_first_of_groups(df)
    assert kept.columns == df.columns
    groups = {c for _, _, c in found_groups(df)}
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(groups, key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(200)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 200)}}
