"""Made-up documents that every text operator has to cope with."""

import os

import pytest

from syncwright.session import configure

LINE = "This made-up line is long enough to be seen in several documents."
COPY = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", LINE, f"{LINE}\nmore", f" {LINE.upper()} \nx\n{LINE}", f"a\n{LINE}",
    f"b\n{LINE}\n", COPY, COPY, COPY + " end", COPY.upper(), "ä Ä ß, İstanbul ΑΣ.  two  spaces \n \t tab\x1c",
    "don't <|endoftext|> <|ENDOFTEXT|> ### x: </turn> \\", "漢字かな交じり文" * 20, "### $$$ %%% " * 30,
    "same words again and over " * 40, " ".join(f"n{i}" for i in range(30_000)), "x" * 2_000,
]


@pytest.fixture(scope="session")
def docs(spark):
    """Ids with a gap, and columns whose names the operators use themselves."""
    configure(spark)
    rows = [(3 * i, text, "en" if i % 2 else None, "s", "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, id string, component int").repartition(3)


@pytest.fixture(scope="session")
def texts():
    return {3 * i: text for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
