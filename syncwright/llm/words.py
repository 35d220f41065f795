"""Token ids and pre-tokens of texts, looked up word by word.

Tokenizer libraries spend most of their time on words they have met before.
The helpers here cut a text at places where the tokenizer cuts it anyway, ask
the library once for each different word, and keep the answers in the worker.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

#: Words a worker keeps before it starts afresh; about 200 bytes each.
CACHED_WORDS = 1_000_000
#: Lower-case Latin letters, perhaps with a mark that ends a sentence or a part of one.
_LETTERS = re.compile("[a-zß-öø-ÿ]+[.,]?")


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies show for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = (b for b in range(256) if b not in set(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Merges:
    """The merges of a byte-level tokenizer alone, for text that is already split."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = CharDelimiterSplit("\n")
        self.characters = {b: c for b, c in byte_characters().items() if b != ord("\n")}

    def ids(self, parts: list[str]) -> list[int]:
        """The ids of all parts, none of which holds a line break."""
        lines = ("\n".join(parts[at:at + 100]) for at in range(0, len(parts), 100))
        shown = [text.encode().decode("latin-1").translate(self.characters) for text in lines]
        return [*chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(shown, add_special_tokens=False))]


class WordIds:
    """Ids of texts under a tokenizer that drops white space and case.

    A word has a number, by which ``sizes`` gives how many ids it has and ``first``
    where they begin in ``ids``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Merges(self.tokenizer)
        vocab, word_end = self.tokenizer.get_vocab(with_added_tokens=False), self.tokenizer.model.end_of_word_suffix or ""
        self.shows_all = all(c in vocab and c + word_end in vocab for c in byte_characters().values())
        self.characters = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in vocab.items():
            self.characters[i] = len(token.removesuffix(word_end))
        self.forget()

    def forget(self) -> None:
        self.numbers = defaultdict(count().__next__)
        self.sizes, self.first, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")

    def of(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit bytes; none for null."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        # Arrow finds the different words, which are then looked up once.
        cut = pc.split_pattern(pa.array([_spaced(text or "") for text in texts], pa.string()), " ")
        words = cut.values.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        number = np.fromiter(map(self.numbers.__getitem__, different), np.int64, len(different))
        if new := [*islice(self.numbers, len(self.sizes), None)]:
            self._encode(new)
        word, ends = number[words.indices.to_numpy()], cut.offsets.to_numpy()
        size = self.sizes[word]
        before = np.append(0, size.cumsum())
        found = self.ids[np.arange(before[-1]) + np.repeat(self.first[word] - before[:-1], size)]
        edges = before[ends].tolist()
        return [found[start:end].tobytes() for start, end in zip(edges, edges[1:])]

    def _encode(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        plain, others = [], []
        for i, match in enumerate(map(_LETTERS.fullmatch, words)):
            (plain if match and self.shows_all else others).append(i)
        # Normalising and splitting leave letters as they are and part a mark from them.
        shown = "\n".join(map(words.__getitem__, plain)).replace(".", "\n.").replace(",", "\n,")
        ids = np.array(self.merges.ids(shown.split("\n") if plain else []), np.int64)
        ends = np.array([len(words[i].encode()) for i in plain], np.int64).cumsum()
        parts = np.diff(np.searchsorted(self.characters[ids].cumsum(), ends, side="right"), prepend=0)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)]
        n = np.concatenate([parts, np.array([*map(len, encoded)], np.int64)])
        sizes, first = np.empty((2, len(words)), np.int64)
        order = plain + others
        sizes[order], first[order] = n, len(self.ids) + n.cumsum() - n
        self.sizes, self.first = np.append(self.sizes, sizes), np.append(self.first, first)
        self.ids = np.concatenate([self.ids, ids.astype("<u4"), np.array([*chain.from_iterable(encoded)], "<u4")])


def _spaced(text: str) -> str:
    """``text`` in lower case, if that is plain, and with spaces for line breaks."""
    if "<|" not in text and _latin(text):  # names of special tokens keep their case
        text = text.lower()
    return text.replace("\n", " ")


def _latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def latin_letters(word: str) -> bool:
    """Whether ``word`` is letters below U+0100 alone."""
    return word.isalpha() and _latin(word)


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's cache for the tokenizer file at ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
    return WordIds(path)


# A single space between two visible characters always starts a pre-token of
# byte-level vocabularies, so a text can be cut there.
_GAP = re.compile(r" (?<=\S )(?=\S)")


def spaced_words(text: str) -> list[str]:
    """``text`` as its first word and the words that follow a single space.

    Runs of white space stay inside the words, so joining them with spaces gives
    the text back.
    """
    return _GAP.split(text)
