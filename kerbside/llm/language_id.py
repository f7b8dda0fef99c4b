"""Language of texts by character models with interpolated Kneser-Ney smoothing.

One model per language gives each character's probability after the characters
before it. The language under which a text needs the fewest nats per character
wins; a text that needs far more than the language's own texts do is rejected.

All languages share one table per order: the hashes of its n-grams, sorted, beside a
row of log probabilities, one for each language. So a text's characters are looked
up once, not once per language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
_ALPHABET = 65_536  # characters that an unseen one is drawn from
_NO_LETTERS = re.compile(r"[\W\d_]+")


def folded(text: str) -> str:
    """Lower-case letters, with one space for anything else; empty if there is no letter."""
    found = _NO_LETTERS.sub(" ", text.lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def _codes(text: str) -> np.ndarray:
    padded = " " * (ORDER - 1) + text + " "
    return np.frombuffer(padded.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of the n-grams whose first, second, ... characters stand in ``columns``."""
    with np.errstate(over="ignore"):
        found = np.full(len(columns[0]), len(columns), np.uint64)
        for c in columns:
            found = (found ^ c) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(29)
        return found


def _find(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places in the sorted ``table``, -1 where absent."""
    places = np.searchsorted(table, hashes)
    places[places == len(table)] = 0
    return np.where(table[places] == hashes, places, -1)


@dataclass
class Models:
    """Per order: sorted n-gram hashes with log probabilities, and sorted context hashes with log weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def nats(self, text: str, block: int = 1_000_000) -> np.ndarray:
        """Mean nats per character of the folded ``text`` under each language."""
        codes, total = _codes(text), np.zeros(len(self.languages))
        for start in range(ORDER - 1, len(codes), block):
            total += self._sum(codes[start - ORDER + 1 : start + block])
        return -total / (len(codes) - ORDER + 1)

    def _sum(self, codes: np.ndarray) -> np.ndarray:
        n = len(codes) - ORDER + 1
        columns = [codes[i : i + n] for i in range(ORDER)]
        total = np.zeros(len(self.languages))
        for k in range(ORDER, 0, -1):
            hashes, logs = self.grams[k - 1]
            places = _find(hashes, _hash(columns[-k:]))
            seen = places >= 0
            total += np.bincount(places[seen], minlength=len(hashes)) @ logs
            columns = [c[~seen] for c in columns]
            if not len(columns[0]):
                return total
            hashes, logs = self.contexts[k - 1]
            places = _find(hashes, _hash(columns[-k:-1])) if k > 1 else np.zeros(len(columns[0]), int)
            total += np.bincount(places[places >= 0], minlength=len(hashes)) @ logs
        return total - len(columns[0]) * math.log(_ALPHABET)


def build_models(counts: dict[str, dict[str, int]]) -> Models:
    """From each language's counts of ``ORDER``-grams."""
    languages = sorted(counts)
    by_order: list[list[Counter]] = [[] for _ in range(ORDER)]
    for language in languages:
        own = Counter(counts[language])
        by_order[ORDER - 1].append(own)
        for k in range(ORDER - 1, 0, -1):
            # Shorter n-grams count the different characters that they follow.
            own = Counter(g[1:] for g in own)
            by_order[k - 1].append(own)
    models = Models(languages, [], [])
    lower: dict[str, np.ndarray] = {}
    for k in range(1, ORDER + 1):
        probability, weight = {}, {}
        for place, own in enumerate(by_order[k - 1]):
            ones, twos = (sum(c == n for c in own.values()) for n in (1, 2))
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            total, kinds = Counter(), Counter()
            for g, c in own.items():
                total[g[:-1]] += c
                kinds[g[:-1]] += 1
            for context in total:
                weight.setdefault(context, np.ones(len(languages)))[place] = discount * kinds[context] / total[context]
            for g, c in own.items():
                probability.setdefault(g, np.zeros(len(languages)))[place] = (c - discount) / total[g[:-1]]
        for g, p in probability.items():
            p += weight[g[:-1]] * (lower[g[1:]] if k > 1 else 1 / _ALPHABET)
        lower = probability
        models.grams.append(_table(probability, len(languages)))
        models.contexts.append(_table(weight, len(languages)))
    return models


def _table(values: dict[str, np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    keys = list(values)
    codes = [np.array([ord(g[i]) for g in keys], np.uint64) for i in range(len(keys[0]))] if keys and keys[0] else []
    hashes = _hash(codes) if codes else np.zeros(len(keys), np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log(np.array([values[g] for g in keys]).reshape(-1, width))[order]


@dataclass
class LanguageId:
    """Models with what their own languages' texts need: nats per character, and how far texts stray."""

    models: Models
    usual: dict[str, float]
    spread: dict[str, float]
    scale: float

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """(language, confidence from 0 to 1, whether the text is accepted as being in it)."""
        text = folded(text or "")
        if not text or not self.models.languages:
            return UNKNOWN, 0.0, False
        nats = self.models.nats(text)
        odds = np.exp((nats.min() - nats) * min(len(text), 200) * self.scale)
        best = self.models.languages[int(nats.argmin())]
        limit = 1.25 * self.usual[best] + 6 * self.spread[best] / math.sqrt(len(text))
        return best, float(1 / odds.sum()), bool(nats.min() <= limit)


def fit(
    docs: DataFrame, chars_per_language: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageId:
    """Learn from the labelled rows of ``docs``.

    The models are fitted on a sample of whole texts with about
    ``chars_per_language`` characters in each language, chosen by a hash of the id,
    so that they stay small; at least one text of each language is always counted.
    One in five of the others is kept out of the counts and shows what texts of its
    language usually need.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sizes = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("size"), F.min(place).alias("first")).collect()
    if not sizes:
        return LanguageId(Models([], [], []), {}, {}, 1.0)
    firsts = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, r.first)))[F.col("lang")]
    shares = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, min(1.0, chars_per_language / r.size))))[F.col("lang")]
    sample = rows.filter((place < shares * 1_000_000) | (place == firsts))
    held = (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0) & (place > firsts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = " " * (ORDER - 1) + folded(text) + " "
                counts.setdefault(lang, Counter()).update(text[i : i + ORDER] for i in range(len(text) - ORDER + 1))
        rows = [{"lang": lang, "gram": g, "n": n} for lang, own in counts.items() for g, n in own.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())]))

    grams = sample.filter(~held).select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
    counts: dict[str, dict[str, int]] = {}
    for r in grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r.lang, {})[r.gram] = r.n
    models = build_models(counts)

    shared = docs.sparkSession.sparkContext.broadcast((models.languages, models.grams, models.contexts))

    @F.arrow_udf("array<double>")
    def needed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Models(*shared.value)
        for batch in batches:
            texts = [folded(t.as_py()) for t in batch]
            yield pa.array([[*own.nats(t), len(t)] if t else None for t in texts], pa.list_(pa.float64()))

    # A filter on the result would compute it twice, in a second Python worker for each task.
    shown = [r for r in sample.filter(held).select("lang", needed("text").alias("nats")).collect() if r.nats]
    usual, spread = {}, {}
    for place, lang in enumerate(models.languages):
        own = np.array([(r.nats[place], r.nats[-1]) for r in shown if r.lang == lang]).reshape(-1, 2)
        usual[lang] = float(np.median(own[:, 0])) if len(own) else math.log(30)
        spread[lang] = float(np.median(np.abs(own[:, 0] - usual[lang]) * np.sqrt(own[:, 1]))) * 1.5 if len(own) else 3.0
    return LanguageId(models, usual, spread, _scale(models.languages, shown))


def _scale(languages: list[str], shown: list) -> float:
    """The factor on nats under which the confidence fits how often the best language is right."""
    rows = [r for r in shown if r.lang in languages]
    if not rows:
        return 1.0
    nats = np.array([r.nats[:-1] for r in rows])
    sizes = np.minimum(np.array([r.nats[-1] for r in rows]), 200)[:, None]
    right = np.array([languages.index(r.lang) for r in rows])

    def loss(scale: float) -> float:
        logits = -(nats - nats.min(1, keepdims=True)) * sizes * scale
        return float(np.mean(np.log(np.exp(logits).sum(1)) - logits[np.arange(len(rows)), right]))

    return min((2.0**-i for i in range(10)), key=loss)


def with_language(docs: DataFrame, fitted: LanguageId, text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct (lang, score, accepted) in the column ``name``, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted.
    Repeated rows and other columns are kept.
    """
    m = fitted.models
    shared = docs.sparkSession.sparkContext.broadcast(
        ((m.languages, m.grams, m.contexts), fitted.usual, fitted.spread, fitted.scale)
    )
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("lang string, score double, accepted boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, *rest = shared.value
        own = LanguageId(Models(*tables), *rest)
        for batch in batches:
            yield pa.array([dict(zip(("lang", "score", "accepted"), own.judge(t.as_py()), strict=True)) for t in batch], kind)

    return docs.withColumn(name, judge(text_col))
