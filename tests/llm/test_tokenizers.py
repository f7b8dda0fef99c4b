"""Token counts, BPE encoding and token files against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.config import new_run_dir
from kerbside.llm import bpe, token_counts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(FOLDER, "byte_bpe_50k.json")
WORD_BPE = os.path.join(FOLDER, "word_bpe_49k.json")

ODD_TEXTS = [
    None, "", " ", "  \n \t x", "a<|endoftext|>b", "It's  two   spaces\n\n end ", "é漢字\U0001f600 ́x", "word, word. Word!\nNext",
    "x" * 5000, "repeated row", "repeated row", "\x1c\x1d odd spaces \u00a0", "1234 567", "<|startoftext|> A",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(9, "repeated row", "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def _ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_trie_encodes_random_strings_like_the_library():
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder_text = f.read()
    encoder, texts = bpe.Encoder(encoder_text), []
    library = Tokenizer.from_file(BYTE_BPE)
    letters = ["a", "th", "e", "in", " ", "  ", "\n", "é", "ß", "12", ".", "...", "'s", "漢", "<|endoftext|>", "aaaa", "The"]
    choose = random.Random(5)
    for _ in range(3000):
        text = "".join(choose.choice(letters) for _ in range(choose.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == text == library.decode(ids, skip_special_tokens=False)
        texts.append(text)
    encoder = bpe.Encoder(encoder_text)
    for text, ids in zip(texts, encoder.encode_each(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.joined(ids).decode() == ",".join(map(str, ids))


def test_memory_limits_change_no_result():
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    text = "several words of several lengths, and some of them again: several words"
    want = encoder.encode(text)
    encoder.values.limit = encoder.values.block_chars = 3
    assert encoder.encode(text) == want == encoder.encode(text)
    assert [ids.tolist() for ids in encoder.encode_each([text, "", text])] == [want, [], want]


def test_encode_decode_and_round_trip(docs):
    encoded = bpe.encode(docs, BYTE_BPE)
    back = bpe.decode(encoded.withColumnRenamed("text", "before"), BYTE_BPE)
    for row in back.collect():
        assert row.ids == _ids(BYTE_BPE, row.before)
        assert row.text == (row.before or "")
    texts = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect())
    found = sorted(bpe.round_trip(docs, BYTE_BPE).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [r.decoded_sha256 for r in found] == [hashlib.sha256(t.encode()).hexdigest() for _, _, t in texts]


def test_ids_returned_in_several_parts(docs, monkeypatch):
    monkeypatch.setattr(bpe, "_PART_BYTES", 8)  # read by the tasks, which get this module's code
    for row in bpe.encode(docs.coalesce(1), BYTE_BPE).collect():
        assert row.ids == _ids(BYTE_BPE, row.text)


def test_counts_and_cache(spark, docs):
    cache = new_run_dir(spark, "test-cache")
    want = sorted(((d.doc_id is None, d.doc_id or 0), len((d.text or "").encode()), len(_ids(BYTE_BPE, d.text))) for d in docs.collect())
    for _ in range(2):
        found = token_counts.token_counts(docs, BYTE_BPE, cache).collect()
        assert sorted(((r.doc_id is None, r.doc_id or 0), r.n_bytes, r.n_tokens) for r in found) == want
        # The second run finds every content in the cache and appends none.
        assert spark.read.parquet(cache).count() == len({d.text or "" for d in docs.collect()})
    assert token_counts.token_counts(docs.limit(0), BYTE_BPE, cache).count() == 0


def test_token_files(spark, docs):
    folder = new_run_dir(spark, "test-files")
    token_files.write_token_files(docs, WORD_BPE, folder, end_id=1, shard_docs=4)
    stored = token_files.stored_documents(spark, folder).orderBy("start").collect()
    assert [r.key for r in stored] == sorted((d.doc_id for d in docs.collect()), key=lambda k: (k is not None, k or 0))
    start = 0
    for row in stored:
        assert row.start == start
        start += row.n_tokens
    files = token_files.TokenFiles(token_files.full_address(spark, folder))
    by_key = {r.key: r for r in stored}
    for i, text in enumerate(ODD_TEXTS):
        ids = [*_ids(WORD_BPE, text), 1]
        assert all(found.tolist() == ids for found in files.get(i))
        assert len(files.get(i)) == (2 if i == 9 else 1)
        assert by_key[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert files.get(-1) == files.get(10**12) == []


def test_token_files_of_no_documents(spark, docs):
    folder = new_run_dir(spark, "test-files")
    token_files.write_token_files(docs.limit(0), WORD_BPE, folder, end_id=1)
    assert token_files.stored_documents(spark, folder).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 5000])
def test_perfect_hash_fills_every_slot_once(n):
    keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
    index = token_files.PerfectHash.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).sum() <= 1
