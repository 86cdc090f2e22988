import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tidewater.llm import simple8b, tokens
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.lists(st.tuples(st.integers(0, 2**60 - 1), st.integers(1, 300))), st.integers(0, 59))
@settings(max_examples=200, deadline=None)
def test_codes_come_back(runs, shift):
    values = np.array([v >> shift for v, n in runs for _ in range(n)], np.uint64)
    words, offsets = simple8b.encode(values)
    assert (simple8b.decode(words, len(values)) == values).all()
    for block, at in enumerate(offsets):  # any block can be read alone
        own = values[block * simple8b.BLOCK:(block + 1) * simple8b.BLOCK]
        assert (simple8b.decode(words[at:[*offsets, len(words)][block + 1]], len(own)) == own).all()


def test_pieces_give_the_ids_of_the_whole_text(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_SEGMENT_CHARS", 50)
    monkeypatch.setattr(tokens, "_MAX_PIECES", 40)
    coder = Tokenizer.from_file(tokenizer)
    encoder = tokens.PieceEncoder(coder, {})
    rng = random.Random(8)
    parts = [" ", "  ", "\n", " \n ", "\t", "word", "It's", "'ll", "é", "1", "23", "...", " ", "　", "\x1f", "\x85",
             "<|endoftext|>", "日本", "🙂"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        ids = [int(i) for part in encoder.encode(text) for i in part]
        assert ids == coder.encode(text, add_special_tokens=False).ids, text


def test_early_pieces_stay_known(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_PIECES", 40)
    seen = {}
    encoder = tokens.PieceEncoder(Tokenizer.from_file(tokenizer), seen)
    for text in ("early", *(f"later{i}" for i in range(100))):
        list(encoder.encode(text))
    assert "early" in seen and len(seen) <= 41


def test_files_hold_every_document_in_order(spark, documents, odd_rows, tokenizer, tmp_path):
    rows = odd_rows + [(-5, "minus"), (50, "word " * 300_000)]
    shards = tokens.write_tokens(documents(rows), tokenizer, str(tmp_path / "shards"))
    df = tokens.read_tokens(spark, shards, documents([]).schema["doc_id"].dataType)
    found = sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])
    coder = Tokenizer.from_file(tokenizer)
    expected = {}
    for doc_id, text in rows:
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    assert [r[0] for r in found] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    start = 0
    for doc_id, at, n, crc in found:
        assert at == start and (n, crc) in expected[doc_id]
        start += n


def test_empty_table(spark, documents, tokenizer, tmp_path):
    shards = tokens.write_tokens(documents([]), tokenizer, str(tmp_path / "none"))
    assert tokens.read_tokens(spark, shards, documents([]).schema["doc_id"].dataType).count() == 0
