import os

import pytest
from tokenizers import Tokenizer

#: Texts made up for the tests: empty, only white space, odd spaces, marks and controls, special tokens, and long runs.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\nline\r\nends ", "don't 's ' s", "one, two;three", "a\x1cb \x1c c",
    "Ünïcödé ΑΣ İ \u0301x", "\U0001f600 \U0001f600\U0001f600", "<|endoftext|> and <|startoftext|>x", "12 345 6789",
    "x" * 40_000, " " * 20_000, "again and " * 9_000, "\u00a0nbsp\u00a0 \u2003em", "a  b   c    d" * 500,
]


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Encodes one text with the tokenizers library alone."""
    loaded = {}

    def encode(name: str, text: str | None) -> list[int]:
        tokenizer = loaded.setdefault(name, Tokenizer.from_file(tokenizer_path(name)))
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.fixture(scope="session")
def texts(spark, sf01):
    """Stored documents and the odd texts, with a repeated row and a NULL key."""
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf01}/documents.parquet").orderBy("doc_id").limit(150).collect()]
    return [*docs, *((10_000 + i, text) for i, text in enumerate(ODD_TEXTS)), docs[3], (None, "a row without a key")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
