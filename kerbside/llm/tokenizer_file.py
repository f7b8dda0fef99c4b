"""A tokenizer's JSON file, read on the driver and handed to the tasks."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession


class TokenizerFile:
    """The file's text, its digest (which names the tokenizer's version) and a broadcast copy.

    Vocabulary files hold a few megabytes; tasks need no access to the path.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            self.text = f.read()
        self.version = hashlib.sha256(self.text.encode()).hexdigest()
        self.shared: Broadcast[dict] = spark.sparkContext.broadcast({"text": self.text})


def kept_by_worker(shared: Broadcast[dict], make: Callable[[str], Any]) -> Any:
    """What ``make`` builds from the tokenizer's text, made once in each Python worker.

    A worker keeps a broadcast value from one task to the next, and what earlier
    tasks have learned about words with it.
    """
    if "made" not in shared.value:
        shared.value["made"] = make(shared.value["text"])
    return shared.value["made"]


def default_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def load_library(text: str):
    """The file as a ``tokenizers.Tokenizer`` that neither cuts nor pads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task owns one core
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(text)
    found.no_truncation()
    found.no_padding()
    return found


def load_splitter(text: str):
    """The file's pre-tokenizer alone, without the memory that its vocabulary takes."""
    from tokenizers import Tokenizer

    file = json.loads(text)
    model = file["model"] | {"vocab": {}, "merges": []}
    return Tokenizer.from_str(json.dumps(file | {"model": model, "added_tokens": [], "post_processor": None})).pre_tokenizer


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, to that byte.

    Visible Latin-1 characters stand for their own byte; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def word_encoder(library) -> Callable[[str], list[int]]:
    """Ids of a single word or mark of a byte-level tokenizer, without the cost of encoding a text.

    A space before the word counts unless the tokenizer ignores white space.
    """
    letters = {byte: letter for letter, byte in byte_letters().items()}
    drops_spaces = not library.encode(" ", add_special_tokens=False).ids
    both = string.ascii_lowercase + string.ascii_uppercase
    lowers = library.normalizer and library.normalizer.normalize_str(both) == both.lower()

    def ids(word: str) -> list[int]:
        if drops_spaces:
            word = word.strip()
        if lowers and word.isascii() and word.isalpha():
            word = word.lower()
        elif library.normalizer:
            word = library.normalizer.normalize_str(word)
        return [t.id for t in library.model.tokenize(word.encode().decode("latin-1").translate(letters))] if word else []

    return ids


def added_tokens(text: str) -> dict[str, int]:
    """Strings that the tokenizer takes as one token wherever they occur, and their ids."""
    return {t["content"]: t["id"] for t in json.loads(text)["added_tokens"]}
