"""Secrets in texts: known shapes, and literals assigned to names that tell of a secret.

The text is read as source code or configuration: pairs of a name and what is
assigned to it, be it quoted, joined from parts, an indented block, an XML element or part
of a string that holds such syntax itself. A name assigned to another passes its literal on, so a harmless name
that ends up as a password is found where the literal stands. Literals are scored
by the names they reach and by how random they look; private keys in PEM form are found
under any name. Three fixed shapes are always
reported: assignments to a few well-known names, access key ids, and long hex runs.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A name and what assigns to it: name = , "name": , name := , --name= , name: type = , item["name"] = ,
# call("name", . Only the name is consumed, so that an assignment inside a value is found as well.
_PAIR = re.compile(
    r"""(?a)(?<![\w.-])(?:--?)?(?P<name>[A-Za-z_][\w.-]*+)(?=(?P<op>"""
    r"""\\*+["'`]?+\]?+(?:\??[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?:[\[<|][\w., \t|<>\[\]]*+|[ \t]++(?:\|[\w., \t|<>\[\]]*+)?)?+"""
    r"""=(?![=>])[ \t]*+(?=[A-Za-z]{0,2}["'`])|[ \t]*+(?::=|=>|=(?![=~])|:(?!:))[ \t]*+)|["'][ \t]*+,[ \t]*+(?=["'])))"""
)
_ELEMENT = re.compile(
    r"(?a)<(?P<name>[A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+(?P<cdata><!\[CDATA\[)?(?P<value>[^<]*+)</"
)
# Opening quotes, after a prefix such as b or f, and with the backslashes of a string inside a string.
_OPENING = re.compile(r"""(?a)(?:[A-Za-z$@]{1,2}(?=["'`]))?(\\*+)("{3}|'{3}|["'`])""")
_CLOSING = {q: re.compile(rf"(?<!\\)(\\*+){q}|\n") for q in "\"'`"}
# Between the parts of one literal: an operator, or only spaces.
_JOIN = re.compile(r"(?:\s|\\\n)*+(?:\+|\|\||(?<=\s)\.{1,2}(?=\s))(?:\s|\\\n)*+|[ \t]++(?=[\"'])")
_JOIN_IN_BRACKETS = re.compile(_JOIN.pattern + r"|\s++(?=[\"'])")
_BRACKET = re.compile(r"\(\s*+")
# An indented block below the name, as in YAML; each line starts with the first one's spaces.
_BLOCK = re.compile(r"[|>][-+\d]{0,2}[ \t]*+\r?\n(?=(?P<indent>[ \t]++))")
_INDENTED = re.compile(r"(?P<indent>[ \t]++)[^\n]*+(?:\n(?P=indent)[^\n]*+)*+")
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]<\\]++""")
_IDENTIFIER = re.compile(r"""(?a)(?:\$\{?)?([A-Za-z_][\w.-]*+)\}?(?=[\s+,;)\]}"']|\Z)""")
# Words in a name, and how strongly each tells of a secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.6, "signing": 0.5, "key": 0.4,
}
# Last words of names that hold something about a secret, not the secret.
_ABOUT = {
    "hint", "length", "size", "count", "limit", "policy", "prompt", "label", "description", "type", "format", "field", "name",
    "file", "path", "url", "uri", "expiry", "expires",
}
# A private key up to its end line, or as far as lines of key characters go.
_PEM = re.compile(
    r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]{0,40}-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{40,}+)*+)"
)
_PLACEHOLDER = re.compile(r"(?ai)(?:your|enter|please|example|change_?me|placeholder|dummy|xxx|todo|null|none|true|false|<)")
_LINE_BREAK = re.compile(r"\s*+\n\s*+")
_LEAST_SIZE = 8
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """From 0 to 1: how much a name's words tell of a secret."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    if words and words[-1] in _ABOUT:
        return 0.0
    words += [a + b for a, b in zip(words, words[1:], strict=False)]
    return min(1.0, sum(_SENSITIVE.get(w, 0.0) for w in words))


def literal_score(literal: str, phrase: bool = False, size: int | None = None) -> float:
    """From 0 to 1: how much a literal looks like generated characters, or like several words if a ``phrase`` may be.

    ``size`` is the length of the whole value, where the literal is only a part of it.
    """
    n = len(literal)
    if not n or (size or n) < _LEAST_SIZE or (" " in literal and not phrase) or _PLACEHOLDER.match(literal):
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(any(test(c) for c in literal) for test in (str.isdigit, str.islower, str.isupper))
    return min(1.0, entropy / 4) * (1.0 if kinds > 1 or " " in literal else 0.5)


def find_secrets(text: str, least_score: float = 0.5) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of each secret, in that order."""
    found = {(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6}
    found |= {(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)}
    found |= {(m.start(), 2, m.end()) for m in _HEX.finditer(text)}
    found |= {(start, 3, end) for start, end in _named(text, least_score)}
    if "PRIVATE KEY" in text:
        named = [s for s in found if s[1] == 3]
        keys = [m.span() for m in _PEM.finditer(text)]
        found |= {(a, 3, b) for a, b in keys if not any(start <= a and b <= end for start, _, end in named)}
    return sorted(found)


@dataclass(slots=True, eq=False)
class _Value:
    """What one assignment gives a name: literals written there, and values of other names."""

    score: float  # of the most telling name that the value reaches
    spans: list[tuple[int, int]] = field(default_factory=list)
    others: list[_Value] = field(default_factory=list)
    size: int = 0  # characters in all, counted up to the least size of a secret


def _string(text: str, at: int) -> tuple[int, int, int] | None:
    """Start and end of the quoted literal at ``at``, and where its quotes end.

    A quote inside a string inside a string has as many backslashes as its level needs.
    """
    opening = _OPENING.match(text, at)
    if not opening:
        return None
    level, quote, start = len(opening[1]), opening[2], opening.end()
    if len(quote) == 3:
        end = text.find(quote, start)
        return None if end < 0 else (start, end, end + 3)
    for closing in _CLOSING[quote].finditer(text, start):
        if closing[0] == "\n":
            return None
        slashes = len(closing[1])
        if slashes < level or (slashes - level) // (level + 1) % 2 == 0:
            return start, closing.end() - 1 - min(slashes, level), closing.end()
    return None


def _expression(text: str, at: int, names: dict[str, _Value], value: _Value, join: bool) -> int:
    """Add the literals and known names at ``at`` to ``value``, joined ones too if ``join``; returns their end."""
    bracket = _BRACKET.match(text, at)
    at, joins = (bracket.end(), _JOIN_IN_BRACKETS) if bracket else (at, _JOIN)
    end = at
    while True:
        if string := _string(text, at):
            *span, end = string
            inner = _IDENTIFIER.fullmatch(text, *span) if text.startswith("$", span[0]) else None
        else:
            span, inner = None, _IDENTIFIER.match(text, at)
        if inner and inner[1] in names:
            value.others.append(names[inner[1]])
            end = max(end, inner.end())
        elif span:
            value.spans.append(tuple(span))
        else:
            return end
        following = joins.match(text, end) if join else None
        if not following:
            return end
        at = following.end()


def _assigned(text: str) -> Iterator[_Value]:
    """The value of every assignment, in order; each refers only to earlier ones."""
    names: dict[str, _Value] = {}
    joined = run_end = 0
    bare: _Value | None = None  # the last unquoted value of a telling name
    entry = ""  # what a pair called name or key holds, to name the value that follows
    for m in _PAIR.finditer(text):
        name, start, at = m["name"], m.start("name"), m.end("op")
        if m["op"].rstrip().endswith(",") and text[max(0, start - 2) : start - 1] != "(":
            continue
        score = max(name_score(name), name_score(entry) if name.lower() == "value" else 0.0)
        if bare and score and start < run_end:
            # An unquoted value ends where the next telling name begins.
            (first, _), = bare.spans
            bare.spans = [(first, first + len(text[first:start].rstrip("-&?:/")))]
            bare = None
        value = _Value(score)
        if block := _BLOCK.match(text, at):
            line = text.rfind("\n", 0, start) + 1
            if not text[line:start].startswith(block["indent"]):
                value.spans.append(_INDENTED.match(text, block.end()).span())
        else:
            end = _expression(text, at, names, value, at >= joined)
            joined = max(joined, end)
            if not value.spans and not value.others and (at < run_end or (run := _BARE.match(text, at))):
                run_end = run_end if at < run_end else run.end()
                value.spans.append((at, run_end))
                bare = value if score else bare
        names[name] = value
        entry = ""
        if name.lower() in ("name", "key") and value.spans:
            entry = text[slice(*value.spans[0])]
        yield value
    for m in _ELEMENT.finditer(text) if "</" in text else ():
        start, end = m.span("value")
        content = text[start:end].rstrip().removesuffix("]]>" if m["cdata"] else "")
        yield _Value(name_score(m["name"]), [(start, start + len(content))])


def _named(text: str, least_score: float) -> Iterator[tuple[int, int]]:
    values = list(_assigned(text))
    for value in values:
        size = sum(end - start for start, end in value.spans) + sum(v.size for v in value.others)
        value.size = min(_LEAST_SIZE, size)
    for value in reversed(values):
        for other in value.others:
            other.score, other.size = max(other.score, value.score), max(other.size, value.size)
    telling = [v for v in values if v.score >= least_score and v.spans]
    done = 0
    found = []
    for value in sorted(telling, key=lambda v: (v.spans[0], -v.score)):
        # What lies inside a secret is reported with it.
        if value.spans[-1][1] > done:
            literal = _LINE_BREAK.sub("", "".join(text[start:end] for start, end in value.spans))
            if value.score * literal_score(literal, value.score >= 0.9, value.size) >= least_score:
                found += [s for s in value.spans if s[1] > s[0]]
                done = value.spans[-1][1]
    yield from found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of every secret in code points, by start;
    base_sha256 is the digest of that list without the kind ``named``. Null and empty
    texts have none; repeated rows and null ids are kept.
    """
    counts = [("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64())]
    kind = pa.struct([*counts, ("base_sha256", pa.string()), ("spans", pa.string())])

    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for item in batch:
                spans = find_secrets(item.as_py() or "")
                base = [s for s in spans if s[1] < 3]
                sizes = Counter(s[1] for s in base)
                rows.append({
                    "n_assign": sizes[0], "n_access": sizes[1], "n_hex": sizes[2],
                    "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(spans),
                })
            yield pa.array(rows, kind)

    return docs.select(id_col, scan(text_col).alias("found")).select(id_col, "found.*")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; overlapping ones share one mark. Null stays null."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if not x.is_valid else redacted(x.as_py(), mark) for x in batch], pa.string())

    return docs.withColumn(text_col, redact(text_col))


def redacted(text: str, mark: str) -> str:
    parts, done = [], 0
    for start, _, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])
