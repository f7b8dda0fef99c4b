"""Licence notices in texts, with how much of the notice is there and where.

Each notice's word n-grams are hashed, and winnowing keeps the least hash of every
few neighbours as its fingerprints. An inverted index leads from a fingerprint to
the notices that have it and to its place there. A text's n-grams that are in the
index give candidate notices and the diagonal on which they would lie; a banded
alignment along that diagonal finds the words that both share.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.license_texts import COMMON_WORDS, LICENSE_TEXTS

_WORD = re.compile(r"(?a)[a-z0-9]+")


class _WordCodes(dict):
    def __missing__(self, word: str) -> int:
        code = self[word] = zlib.crc32(word.encode())
        return code


class LicenseIndex:
    """Fingerprints of notices: n-grams of ``gram`` words, the least of every ``window`` neighbours."""

    def __init__(self, texts: Mapping[str, Sequence[str]], gram: int = 3, window: int = 4, band: int = 12):
        self.gram, self.band = gram, band
        self.notices = [(name, _WORD.findall(t.lower())) for name, wordings in texts.items() for t in wordings]
        # In a notice of one line, the words that name the licence must all be there.
        self.needed = [set(words) - COMMON_WORDS if len(words) < 20 else set() for _, words in self.notices]
        self.codes = _WordCodes()
        places: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.notices):
            hashes = self._hashes(words)
            width = min(window, len(hashes))
            for i in sorted({i + int(hashes[i : i + width].argmin()) for i in range(len(hashes) - width + 1)}):
                places.setdefault(int(hashes[i]), []).append((number, i))
        self.places = places
        self.prints = np.array(sorted(places), np.uint64)

    def _hashes(self, words: list[str]) -> np.ndarray:
        codes = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        n = max(0, len(codes) - self.gram + 1)
        with np.errstate(over="ignore"):
            found = np.zeros(n, np.uint64)
            for i in range(self.gram):
                found = (found ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            return found ^ (found >> np.uint64(32))

    def find(self, text: str, least_coverage: float) -> list[dict]:
        """Notices of which at least ``least_coverage`` of the words stand in ``text``, in order, by start.

        Of findings that overlap, the one with most words in common stays.
        """
        if len(self.codes) > 500_000:
            self.codes.clear()
        lower = text.lower() if text.isascii() else "".join(c.lower() if c.isascii() else c for c in text)
        words = _WORD.findall(lower)
        hashes = self._hashes(words)
        near = np.searchsorted(self.prints, hashes).clip(max=len(self.prints) - 1)
        hits = np.flatnonzero(self.prints[near] == hashes)
        if not len(hits):
            return []
        spans = [m.span() for m in _WORD.finditer(lower)]
        diagonals = sorted({(n, int(i) - at) for i in hits for n, at in self.places[int(hashes[i])]})
        found = []
        for number, diagonal in diagonals:
            name, notice = self.notices[number]
            # Under half the notice's length, so that no band holds two whole occurrences.
            band = min(self.band, (len(notice) - 1) // 2)
            needed = self.needed[number]
            around = words[max(0, diagonal - band) : max(0, diagonal + len(notice) + band)]
            if not needed.issubset(around):
                continue
            shared, first, end = self._align(notice, words, diagonal, band)
            if shared >= least_coverage * len(notice) and needed.issubset(words[first : end + 1]):
                found.append((shared, shared / len(notice), name, first, end))
        kept: list[tuple] = []  # in order of their places, none overlapping
        for f in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            at = bisect(kept, f[3], key=lambda k: k[3])
            if (at == 0 or kept[at - 1][4] < f[3]) and (at == len(kept) or f[4] < kept[at][3]):
                kept.insert(at, f)
        return [
            {"license": name, "coverage": coverage, "start": spans[first][0], "end": spans[end][1]}
            for _, coverage, name, first, end in kept
        ]

    def _align(self, notice: list[str], words: list[str], diagonal: int, band: int) -> tuple[int, int, int]:
        """Most words in common, in order, within the band; and the first and last such word's place."""
        width = 2 * band + 1
        # Cell j of row i stands for the word at i + diagonal - band + j: (common words, -first, -last).
        row = [(0, 0, 0)] * (width + 1)
        for i, word in enumerate(notice):
            start, now = i + diagonal - band, []
            left = (0, 0, 0)
            for j in range(width):
                at = start + j
                best = max(left, row[j + 1])
                if 0 <= at < len(words) and words[at] == word:
                    common, first, _ = row[j]
                    best = max(best, (common + 1, first if common else -at, -at))
                now.append(best)
                left = best
            row = [*now, (0, 0, 0)]
        common, first, last = max(row)
        return common, -first, -last


def scan_licenses(
    docs: DataFrame,
    texts: Mapping[str, Sequence[str]] = LICENSE_TEXTS,
    least_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per notice found: ``id_col``, license, coverage, start and end (code points, end exclusive).

    Null and empty texts and texts without a notice give no rows; a repeated
    document's findings are repeated.
    """
    kind = pa.list_(pa.struct([
        ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())
    ]))

    @F.arrow_udf("array<struct<license: string, coverage: double, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = LicenseIndex(texts)
        for batch in batches:
            yield pa.array([index.find(t.as_py() or "", least_coverage) for t in batch], kind)

    return docs.select(F.col(id_col), F.explode(scan(text_col)).alias("found")).select(id_col, "found.*")
