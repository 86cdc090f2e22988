import base64
import random
import re

import pytest
from tidewater.llm.quality import quality_report


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, again = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            again.update(i + k for i in places for k in range(5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again),
            n < 10 or 100 * len(again) > 20 * n)


def prose(rng, n):
    """Made up: words of random syllables."""
    return " ".join("".join(rng.choices(["ta", "re", "on", "li", "me", "su", "éa"], k=rng.randint(1, 4))) for _ in range(n))


def test_counts_match_a_plain_count(documents, odd_rows):
    rng = random.Random(5)
    rows = [r for r in odd_rows if r[0] != 7] + [(20 + i, "\n".join(prose(rng, 8) for _ in range(i)) + "\na b\na b\n#<x>|")
                                                 for i in range(30)]
    rows += [(60, "a b c d e f a b c d e"), (61, "a a a a a a"), (62, "one two three four five " * 2)]
    found = sorted((tuple(r)[:7] for r in quality_report(documents(rows)).collect()), key=str)
    assert found == sorted(((d, *plain_counts(t)) for d, t in rows), key=str)


def noise(rng, size):
    """Made up: encoded random bytes in words of 40 letters."""
    text = base64.b64encode(rng.randbytes(size)).decode()
    return " ".join(text[i:i + 40] for i in range(0, size, 40))


@pytest.fixture(scope="module")
def good_texts(spark, sf_dir):
    """Texts of every language that are labelled as good and pass the counted rules."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    good = docs.join(spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id"), "doc_id")
    failed = {r.doc_id for r in quality_report(good).where("base_failed").collect()}
    return [(r.text, r.lang) for r in good.orderBy("doc_id").collect() if r.doc_id not in failed]


def test_bands_keep_prose_of_every_language_and_length(documents, good_texts):
    texts = [text for text, _ in good_texts]
    for lang in {lang for _, lang in good_texts}:
        own = [text for text, of in good_texts if of == lang]
        texts += ["\n".join(own[:n]) for n in (2, 10, 100)]
    # Made up: an alphabet of two bytes each.
    texts += [text.translate({ord("a") + i: 0x430 + i for i in range(26)}) for text in texts[:50]]
    rejected = quality_report(documents(list(enumerate(texts)))).where("NOT kept AND NOT base_failed")
    assert len({lang for _, lang in good_texts}) == 4 and rejected.count() == 0


def test_bands_reject_noise_and_repetition_at_every_length(documents, good_texts):
    rng = random.Random(6)
    prose = "\n".join(text for text, _ in good_texts)
    rows = [(size, noise(rng, size)) for size in (1000, 5000, 20_000, 200_000)]
    rows += [(1 + n, " ".join(f"item {i % 10} of the list costs {i} coins" for i in range(n))) for n in (30, 300, 3000, 30_000)]
    rows += [(2, "".join(f"{w} {w} {w} {w} " for w in prose[:400].split())),
             (3, prose[:6000] + " " + noise(rng, 3000)),  # a bad end
             (4, prose[:120_000] + " " + noise(rng, 29_000) + " " + prose[:30_000])]  # a long bad stretch
    kept = {r.doc_id: r.kept for r in quality_report(documents(rows)).collect()}
    assert kept == {i: False for i, _ in rows}


def test_empty_table(documents):
    assert quality_report(documents([])).count() == 0
