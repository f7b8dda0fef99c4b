"""Byte-pair encoding of whole corpora by a prefix-sharing trie, and decoding.

The encoding of a word ends in one certain token; what precedes that token is the
encoding of a shorter prefix. So the encodings of all prefixes of a word are known
from one number per prefix, its last token. The distinct words of a block of texts
form a byte trie, which their sorted order walks depth-first: the path to the
current node is all that is kept, the number is computed once at each node, and a
word's tokens are read off by stepping back from its end.

A token can be last when it is a suffix of the prefix and when merging would never
join bytes across the boundary between it and the last token before it.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tokenizer_file import TokenizerFile, added_tokens, byte_letters, kept_by_worker, load_splitter
from kerbside.llm.words import TextValues

_NEVER = 1 << 62
# Pairs of tokens whose fit is remembered.
_KNOWN_PAIRS = 150_000
# Ids are handed back to Spark in parts of about this size.
_PART_BYTES = 4_000_000


class Vocabulary:
    """Tokens as bytes, and which of them can stand side by side in an encoding."""

    def __init__(self, text: str):
        file = json.loads(text)
        model, letters = file["model"], byte_letters()
        ids = model["vocab"]
        self.bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items() if letters.keys() >= set(t)}
        self.token = {b: i for i, b in self.bytes.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (ids[left], ids[right]), ids[left + right]
            if made in self.parts or any(p in self.parts and self.rank[self.parts[p]] > rank for p in pair):
                raise ValueError(f"merge {rank} makes a token twice or uses one that a later merge makes")
            self.rank[pair], self.parts[made] = rank, pair
        self.longest = max(map(len, self.token))
        self.bytes |= {t["id"]: t["content"].encode() for t in file["added_tokens"]}
        self.size = {i: len(b) for i, b in self.bytes.items()}
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.known: dict[tuple[int, int], bool] = {}  # what adjoins has found
        self._whole: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at a token's left (0) or right (1) edge as it grows, each with the rank that ends it."""
        found = self._edges.get((token, side))
        if found is None:
            found = [(token, _NEVER)]
            if token in self.parts:
                pair = self.parts[token]
                inner = self.edge(pair[side], side)
                found = [*inner[:-1], (pair[side], self.rank[pair]), *found]
            self._edges[token, side] = found
        return found

    def apart(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether no merge ranked below ``until`` joins bytes across the boundary of a and b."""
        right, left = self.edge(a, 1), self.edge(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            # Of equal merges the leftmost comes first: x's lies left of the boundary's, y's right.
            rank = self.rank.get((x, y), _NEVER)
            if rank < until and rank < x_ends and rank <= y_ends:
                return False
            if min(x_ends, y_ends) >= until:
                return True
            i, j = (i + 1, j) if x_ends <= y_ends else (i, j + 1)

    def adjoins(self, a: int, b: int) -> bool:
        """Whether b can follow a in an encoding, or start one if a is -1."""
        found = self.known.get((a, b))
        if found is None:
            if len(self.known) > _KNOWN_PAIRS:
                self.known.clear()
            found = self.known[a, b] = self.whole(b) and (a < 0 or self.apart(a, b))
        return found

    def whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this one token."""
        found = self._whole.get(token)
        if found is None:
            found = token not in self.parts or (
                all(map(self.whole, self.parts[token]))
                and self.apart(*self.parts[token], until=self.rank[self.parts[token]])
            )
            self._whole[token] = found
        return found


def walk_trie(vocabulary: Vocabulary, words: Iterable[bytes]) -> Iterator[list[int]]:
    """Each word's encoding. Of sorted words, the prefixes that they share are encoded once."""
    token_of, adjoins, longest = vocabulary.token.get, vocabulary.adjoins, vocabulary.longest
    known, size = vocabulary.known.get, vocabulary.size
    before, last = b"", [-1]  # last tokens of the prefixes on the path, by length
    for word in words:
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del last[shared + 1 :]
        for n in range(shared + 1, len(word) + 1):
            for start in range(n - 1, max(0, n - longest) - 1, -1):  # only one token fits, and most are short
                token = token_of(word[start:n])
                if token is not None:
                    pair = (last[start], token)
                    fits = known(pair)
                    if adjoins(*pair) if fits is None else fits:
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for the byte {word[n - 1]}")
        ids, n = [], len(word)
        while n:
            ids.append(last[n])
            n -= size[last[n]]
        yield ids[::-1]
        before = word


class Encoder:
    """Whole texts to token ids and back, as the tokenizer's own library gives them."""

    def __init__(self, text: str, words: int = 1_000_000, block_chars: int = 16_000_000):
        self.vocabulary = Vocabulary(text)
        self.splitter = load_splitter(text)
        added = added_tokens(text)
        self.added = {t: array("i", [i]).tobytes() for t, i in added.items()}
        self.split = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        # Ids are joined as bytes, four to an id.
        self.values = TextValues(
            self._chunk, b"".join, list(added), word=lambda word: next(self._words([word])), words=self._words,
            limit=words, block_chars=block_chars,
        )
        pieces = self.vocabulary.bytes
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.decimals = np.array([f"{i}," for i in range(len(self.pieces))], "S")

    def _words(self, words: Iterable[str]) -> Iterator[bytes]:
        for ids in walk_trie(self.vocabulary, map(str.encode, words)):
            yield array("i", ids).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        found: list[bytes] = []
        for piece in self.split.split(chunk) if self.split else [chunk]:
            if piece in self.added:
                found.append(self.added[piece])
            elif piece:
                found += self._words(piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece))
        return b"".join(found)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.values(text), "i4").tolist()

    def encode_each(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of all ``texts``, in order; quicker than one text at a time."""
        return (np.frombuffer(found, "i4") for found in self.values.each(texts))

    def decode(self, ids: Iterable[int]) -> str:
        """The ids' bytes as text; bytes that are no valid UTF-8 give U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")

    def joined(self, ids: np.ndarray) -> bytes:
        """The decimal ids, separated by commas."""
        # Fixed-width entries are padded with zero bytes.
        return self.decimals[ids].tobytes().replace(b"\0", b"")[:-1]


def _lists(ids: bytearray, ends: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "i4")))


def _texts(batch: pa.Array) -> Iterator[str]:
    return (item.as_py() or "" for item in batch)


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col`` (replaced if present).

    For byte-level BPE files of the ``tokenizers`` library without a normaliser;
    no begin or end tokens are added. Null and empty texts have an empty list;
    all rows and other columns, repeated rows included, are kept.
    """
    shared = TokenizerFile(docs.sparkSession, tokenizer_path).shared

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The ids themselves take much memory here, so fewer words are kept.
        encoder = kept_by_worker(shared, lambda text: Encoder(text, words=250_000, block_chars=2_000_000))
        for batch in batches:
            found, ends = bytearray(), [0]
            for value in encoder.values.each(_texts(batch)):
                found += value
                ends.append(len(found) // 4)
                if len(found) > _PART_BYTES:
                    yield _lists(found, ends)
                    found, ends = bytearray(), [0]
            yield _lists(found, ends)

    return docs.withColumn(ids_col, ids(text_col))


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of each id list in ``text_col`` (replaced if present); null lists give null."""
    shared = TokenizerFile(encoded.sparkSession, tokenizer_path).shared

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_by_worker(shared, Encoder)
        for batch in batches:
            yield pa.array([None if not x.is_valid else encoder.decode(x.as_py()) for x in batch], pa.string())

    return encoded.withColumn(text_col, text(ids_col))


def round_trip(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them, without storing either.

    One row per input row: ``id_col``, n_tokens, ids_sha256 (of the decimal ids
    joined by commas) and decoded_sha256. Null texts count as empty.
    """
    shared = TokenizerFile(docs.sparkSession, tokenizer_path).shared
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_by_worker(shared, Encoder)
        for batch in batches:
            rows = []
            for ids in encoder.encode_each(_texts(batch)):
                rows.append({
                    "n_tokens": len(ids),
                    "ids_sha256": hashlib.sha256(encoder.joined(ids)).hexdigest(),
                    "decoded_sha256": hashlib.sha256(encoder.decode(ids.tolist()).encode()).hexdigest(),
                })
            yield pa.array(rows, kind)

    return docs.select(id_col, digests(text_col).alias("found")).select(id_col, "found.*")
