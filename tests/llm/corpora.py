"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
_CONFLICTING_NAMES = (
    "data key row count copy digest group doc version offset start stop size words score kept shard slot leaks"
    " n_words licenses pattern component removed_spans KEPT_BYTES _rank"
).split()

_SYLLABLES = "ka ri mo te lu san vé do ßu pi na or".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{tag}x{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (-7, "\0 Ünï code  \U0001f45f\ttabs\vand\ffeeds\r\n\nİ K"),
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "one"),
        (9005, generate_text("long", long_text_words)),
        *[(9006, generate_text("twice", 60))] * 3,
        (9007, generate_text("first text", 50)),
        (9007, generate_text("second text", 50)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples; other columns are null."""
    return make_df(
        DOCUMENT_SCHEMA, [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a name that needs escaping and a map column."""
    edge_case_columns = {"a.b `c`": lit(1), "tags": create_map(lit("a"), lit(1))}
    return docs.withColumns(
        dict.fromkeys(_CONFLICTING_NAMES, lit("extra")) | edge_case_columns
    )
