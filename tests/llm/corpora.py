"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from toolcrib.llm.jobs import TOKENIZER_FILE
from toolcrib.llm.tokenizing import vocabulary_path
from toolcrib.sources.constants import create_local_dataframe

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ré",
    "tu",
    "ven",
    "sch",
    "ña",
    "or",
    "bi",
    "zü",
    "pe",
    "語",
    "st",
    "a",
    "ing",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "it's  we'll   I'M 'quoted' x'd\n\n\nend  ",
    "tab\tsplit\x0bvertical\x0cfeed\rreturn\x1cfile\x85next\xa0hard   wide 　",
    "nul\x00byte 👩‍👩‍👧 é ½ ٣٤ 1,234.5 <|endoftext|> #$%&|<>*",
    "x" * 3000,
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0]
        for _ in range(num_words)
    ).strip()


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a near duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_dirty_rows(texts: list[str | None]) -> tuple[list[tuple], dict[int, str]]:
    """Return shuffled document rows and the expected text for each ID.

    The rows include edge-case texts, sparse IDs, a null ID, a duplicate row and a duplicate ID.
    """
    rows = [(7 * i - 20, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    expected_texts = {doc_id: text or "" for doc_id, text in rows}
    rows += [(None, "a row without an id"), rows[0], (rows[1][0], None)]
    random.Random(0).shuffle(rows)
    return rows, expected_texts


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str, name: str = TOKENIZER_FILE) -> list[int]:
    """Return the token IDs from encoding the full text with the ``tokenizers`` library."""
    return _load_tokenizer(name).encode(text, add_special_tokens=False).ids
