"""Small corpora that are made up for the tests."""

import os
import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_dicts, frame

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ke li mo nu ra sé ti vo zü pan der".split()


def prose(seed: object, num_words: int) -> str:
    """Generate synthetic text with a long-tailed word distribution and about a dozen words per line."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, range(12, 0, -1), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


def make_edge_case_rows(
    long_doc_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows, a duplicate ID, and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, prose("no id", 40)),
        (None, None),
        (903, prose("twice", 40)),
        (903, prose("twice", 40)),
        (904, prose("one id", 40)),
        (904, prose("two texts", 40)),
        (
            -905,
            "ÀB ſ\u212a\xa0x\x1cy\x85z\u2028 J\u030c 😀 \x00 \x01 <|endoftext|> IT'S 12345 中文",
        ),
        (906, prose("long", long_doc_words)),
        (907, "a" * 3000),
    ]


def corpus(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    return frame(spark, DOCS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column for each of `names`, a column with a dot in its name, and a map column."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")), "map(1, 2) AS pairs"
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples sorted by `sort_rows`, selecting only `columns` if given."""
    return sort_rows(
        [
            tuple(row.values())
            for row in collect_dicts(df.select(*columns) if columns else df)
        ]
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"
