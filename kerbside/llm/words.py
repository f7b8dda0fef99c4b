"""Values of texts put together from the values of their words, each computed once.

A subword tokenizer never forms a token across the boundary between a visible
character and a following space, so a text's tokens are those of its
space-delimited chunks. A corpus repeats its words, so a memory of chunks spares
most of the tokenizer's work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import Any

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# ASCII marks but for the apostrophe, which starts contractions, and "<", which starts added tokens.
_MARKS = r"!\"#$%&()*+,\-./:;=>?@\[\\\]^_`{|}~"
# Common letters, marks and single line ends: every subword tokenizer splits these alike.
_PLAIN = re.compile(f" ?+(?:(?:[{_LETTERS}]++|[{_MARKS}]++)++\n?+)++")
_PARTS = re.compile(f" ?[{_LETTERS}]+| ?[{_MARKS}]+|\n")
# A space after other white space: such a run may form one token.
_SPACE_RUN = re.compile(r" (?<=\s )")


class WordMemory(dict):
    """Chunk to value; a missing chunk is valued on its first look-up.

    A single word with its leading space is the chunk of the same name, so it is
    kept once; ``parts`` holds what follows another part without a space.
    """

    def __init__(
        self, value: Callable[[str], Any], join: Callable[[Iterable], Any], lead: str, word: Callable[[str], Any]
    ):
        super().__init__()
        self.value, self.join, self.lead, self.word = value, join, lead, word
        self.parts: dict[str, Any] = {}

    def __missing__(self, chunk: str) -> Any:
        parts = self.split(chunk)
        if not parts:
            found = self.value(self.lead + chunk)
        elif len(parts) == 1:
            found = self.word(parts[0])
        else:
            found = self.join([self._part(p) for p in parts])
        self[chunk] = found
        return found

    def split(self, chunk: str) -> list[str]:
        """The chunk's words and marks; none if only the tokenizer itself can split it."""
        text = self.lead + chunk
        return _PARTS.findall(text) if _PLAIN.fullmatch(text) else []

    def _part(self, part: str) -> Any:
        if part.startswith(self.lead):
            return self[part[len(self.lead) :]]
        if part not in self.parts:
            self.parts[part] = self.word(part)
        return self.parts[part]

    def learn(self, chunks: set[str], words: Callable[[list[str]], Iterable]) -> None:
        """Value all new words and marks of ``chunks`` by one call of ``words``, in ascending order."""
        new = {part for chunk in chunks if chunk not in self for part in self.split(chunk)} - self.parts.keys()
        ordered = sorted(p for p in new if not p.startswith(self.lead) or p[len(self.lead) :] not in self)
        for part, found in zip(ordered, words(ordered), strict=True):
            if part.startswith(self.lead):
                self[part[len(self.lead) :]] = found
            else:
                self.parts[part] = found


class TextValues:
    """A text's value from those of its chunks: ``join`` of what ``value`` gives for each.

    ``drops_spaces`` says that the tokenizer ignores white space; else a space
    belongs to the word after it. ``added`` are strings taken as one token. The
    memories of chunks and of words are emptied beyond ``limit`` entries, which
    changes no result. ``word`` may be a quicker ``value`` for single words and
    marks, which are never split further; ``words`` one for many of them at once,
    which ``each`` uses.
    """

    def __init__(
        self,
        value: Callable[[str], Any],
        join: Callable[[Iterable], Any],
        added: Collection[str],
        drops_spaces: bool = False,
        limit: int = 600_000,
        word: Callable[[str], Any] | None = None,
        words: Callable[[list[str]], Iterable] | None = None,
        block_chars: int = 16_000_000,
    ):
        self.value, self.join, self.drops_spaces, self.limit = value, join, drops_spaces, limit
        self.words, self.block_chars = words, block_chars
        self.unsplit = any(c.isspace() for t in added for c in t)
        if not all(t.startswith("<") for t in added):
            self.unsplit = True
        self.memory = WordMemory(value, join, "" if drops_spaces else " ", word or value)

    def __call__(self, text: str) -> Any:
        self._forget()
        return self._value(text)

    def each(self, texts: Iterable[str]) -> Iterator[Any]:
        """The values of all ``texts``, in order; the new words of a block of texts are valued together."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= self.block_chars:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[Any]:
        self._forget()
        if self.words:
            self.memory.learn(set().union(*(t.split(" ") for t in texts if not self._whole(t))), self.words)
        return map(self._value, texts)

    def _forget(self) -> None:
        if len(self.memory) + len(self.memory.parts) > self.limit:
            self.memory.clear()
            self.memory.parts.clear()

    def _whole(self, text: str) -> bool:
        """Whether the text cannot be taken apart at its spaces."""
        return self.unsplit or (not self.drops_spaces and _SPACE_RUN.search(text) is not None)

    def _value(self, text: str) -> Any:
        if self._whole(text):
            return self.value(text)
        if self.drops_spaces:
            return self.join(map(self.memory.__getitem__, text.split(" ")))
        first, *rest = text.split(" ")
        return self.join([self.value(first), self.join(map(self.memory.__getitem__, rest))])
