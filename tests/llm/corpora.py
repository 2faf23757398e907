"""Small synthetic corpora and reference implementations for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crowdtone.operators.shaping import create_local_df

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "words",
    "lines",
    "kept",
    "digest",
    "text_hash",
    "ids",
    "size",
    "shard",
    "count",
    "a.b",
)

_SYLLABLES = (
    "an",
    "bel",
    "cor",
    "di",
    "en",
    "fa",
    "gü",
    "ho",
    "is",
    "ké",
    "lu",
    "mon",
    "or",
    "pra",
    "sti",
    "ver",
)


def make_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: int, n_words: int) -> str:
    """Generate text with nine words per sentence and three sentences per line."""
    separators = [
        ".\n" if n % 27 == 26 else ". " if n % 9 == 8 else " " for n in range(n_words)
    ]
    return "".join(
        word + separator
        for word, separator in zip(make_words(seed, n_words), separators)
    ).strip()


FOOTER = "All rights reserved by nobody at all."
EDGE_CASE_TEXTS = (
    "It's 3.14, isn't it?  They'll   say\tso.\r\n\r\n  Indented\x0bline\x0c \n",
    "no\xa0break\xa0 \xa0here 　wide\x85next\x1cunit᠎vowel​zero \x00nul",
    "a  <|endoftext|>b\n <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "Éa é ́ İSTANBUL ΟΔΟΣ. Straße, ÿ 漢字かな 👩‍👩‍👧 🇬🇧 \U0001e4d0\U00031350x ¼ ٣",
)
EDGE_CASE_ROWS = (
    *[(n, f"{make_prose(n, 60 + 40 * n)}\n{FOOTER}") for n in range(12)],
    *enumerate(EDGE_CASE_TEXTS, 20),
    (30, None),
    (31, ""),
    (32, " \n\t "),
    (33, "word"),
    (34, make_prose(34, 25_000)),
    (35, "x" * 9_000),
    (-7, make_prose(7, 90)),
    (2**63 - 1, make_prose(63, 90)),
    *[(40, make_prose(40, 80))] * 3,
    (41, make_prose(41, 70)),
    (41, make_prose(42, 70)),
    (None, f"{make_prose(43, 70)}\n{FOOTER}"),
    (None, make_prose(40, 80)),
    (None, None),
)


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding the standard corpus columns and ``CLASHING_COLUMNS``."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string")
    standard_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return docs.withColumns(
        standard_columns | dict.fromkeys(CLASHING_COLUMNS, F.lit("theirs"))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Rows in the order that ``tests.support.rows`` gives."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def load_reference_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_reference(path: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )


def cluster_by_brute_force(
    ids: Sequence[int | None], is_linked
) -> list[tuple[int | None, int | None, int]]:
    """Find connected components by calling ``is_linked`` on every pair of row indices.

    Return ``(id, minimum id in its component, number of links)`` for each row.
    """
    indices = range(len(ids))
    neighbours = [
        [other for other in indices if other != row and is_linked(row, other)]
        for row in indices
    ]
    component_ids: dict[int, int | None] = {}
    for row in indices:
        visited, frontier = set(), set() if row in component_ids else {row}
        while frontier:
            visited |= frontier
            frontier = {
                other for member in frontier for other in neighbours[member]
            } - visited
        component_ids |= dict.fromkeys(
            visited, min((ids[i] for i in visited if ids[i] is not None), default=None)
        )
    return sort_rows(
        (ids[row], component_ids[row], len(neighbours[row])) for row in indices
    )
