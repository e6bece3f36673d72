"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "_id",
    "_version",
    "_row",
    "_salt",
    "_columns",
    "_block",
    "_word",
    "_bits",
    "_name",
    "_holder",
    "blob",
    "size",
    "score",
    "verdict",
    "row",
    "node",
    "runs",
    "kept",
    "start",
    "rank",
    "words",
    "lines",
    "item_id",
    "copies",
    "block",
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'other' AS {name}" for name in CLASHING_COLUMNS if name not in df.columns),
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text, ...)`` rows, with extra columns to catch name collisions."""
    return with_clashing_columns(
        make_df(spark, rows, "doc_id bigint, text string" + extra_schema)
    ).repartition(3)


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka to mi ré su na lo pe vi du"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [random_text(rng, 1)] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows(seed: int = 0) -> list[Row]:
    """Generate exact duplicates, near duplicates and shared passages, plus null, empty, repeated and very long rows."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(3, 40)) for _ in range(12)]
    texts = [
        "\n".join(
            rng.choice(passages) if rng.random() < 0.4 else random_text(rng, 20)
            for _ in range(rng.randint(1, 7))
        )
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:12]), rng.randint(0, 3))
        for _ in range(60)
    ]
    long_text = "\n".join(random_text(rng, 1000) for _ in range(20))
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 3),
        "la " * 3000,
        "la " * 2000,
        "x" * 5000,
    ]
    texts += [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two",
        " one\ttwo\n",
        "É 𝄞",
        "é 𝄞",
        "a\xa0b",
        "12 34 !?",
    ]
    rng.shuffle(texts)
    rows: list[Row] = list(enumerate(texts, -5))
    duplicate_row = (1000, "\n".join(random_text(rng, 30) for _ in range(3)))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (None, random_text(rng, 25)),
        (1001, None),
        (1001, None),
    ]


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0] or 0
