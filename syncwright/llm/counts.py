"""Token counts of texts under a byte-level vocabulary, without encoding most of them.

Most pre-tokens of ordinary text are vocabulary entries. Which entries encode
alone as exactly one token is settled once for the vocabulary, before any text
is read; a pre-token among them counts as one, and only the others are merged.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from syncwright.llm.words import CACHED_WORDS, spaced_words

COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that the merges turn into one token when they stand
    alone. An entry that its own merges never reach is left out."""
    model = tokenizer.model
    return frozenset(s for s in tokenizer.get_vocab(with_added_tokens=False)
                     if len(model.tokenize(s)) == 1)


class SpacedWordCounts(dict):
    """Token counts of words that follow a space, filled on first use."""

    def __init__(self, path: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer, self.whole = Tokenizer.from_file(path), whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.count(" " + word)
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(1 if part in self.whole else len(self.tokenizer.model.tokenize(part))
                   for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def of(self, text: str) -> int:
        first, *rest = spaced_words(text)
        return self.count(first) + sum(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def _counts(path: str, whole: frozenset[str]) -> SpacedWordCounts:
    return SpacedWordCounts(path, whole)


def count_tokens(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes (UTF-8) and tokens of every whole text.

    ``tokenizer`` is the path of a byte-level tokenizer file. Strings of its
    special tokens inside a text count as that token. Null and empty texts have
    0 of both. One row per input row: ``doc_id, n_bytes, n_tokens``.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(Tokenizer.from_file(tokenizer)))

    def count(batches):
        counts = _counts(tokenizer, whole.value)
        for batch in batches:
            ids, texts = batch.columns
            texts = ["" if t is None else t for t in texts.to_pylist()]
            yield pa.record_batch([ids, pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array(map(counts.of, texts), pa.int64())], schema=COUNTS)

    return docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string")) \
        .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
