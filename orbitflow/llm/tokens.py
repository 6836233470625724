"""Encodes whole texts with a public tokenizer inside Spark tasks."""

from __future__ import annotations

import os
from array import array

from tokenizers import Tokenizer

from orbitflow.llm.common import prepared

# Words kept with their ids in each Python worker, and the longest such word in
# bytes: about 200 MB at most. Once full, new words are encoded anew each time.
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
PUNCTUATION = b".,;:!?%&$#*"


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Token ids for a tokenizer that drops white space.

    Such a tokenizer never merges across a space, so a text's ids are those of
    its words one after the other. Encoding each distinct word once is several
    times faster than encoding whole texts, and gives the same ids. Maps a word
    to its ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str) -> None:
        super().__init__({b"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        # Letters and the punctuation after them are always encoded apart.
        core = word.rstrip(PUNCTUATION)
        if core != word and core[-1:].isalnum():
            return self[core] + self[word[len(core) :]]
        if word.isalpha() and word.islower():  # only ASCII letters: nothing to normalise or split
            found = [token.id for token in self.merge(word.decode())]
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(self) < CACHED_WORDS and len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole text in UTF-8; a null text has none."""
        return b"".join(map(self.__getitem__, _split(text or b"")))


def _split(data: bytes) -> list[bytes]:
    # The tokenizer ignores case, so A and a can share an entry, unless the text
    # may hold a special token or a letter that composes with a combining mark.
    if b"<|" not in data and b"\xcc" not in data:
        data = data.lower()
    return data.replace(b"\n", b" ").split(b" ")


def encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return prepared(definition, lambda: WordEncoder(definition))


def read_definition(path: str) -> str:
    """The tokenizer file's text, read on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    kinds = [step.get("type") for step in _steps(text)]
    if "Split" not in kinds:
        raise ValueError(f"{path} does not split texts at white space; ids of single words would differ")
    return text


def _steps(definition: str) -> list[dict]:
    import json

    splitter = json.loads(definition).get("pre_tokenizer") or {}
    return splitter.get("pretokenizers", [splitter])
