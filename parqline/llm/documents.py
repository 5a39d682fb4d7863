"""Document keys and word tokenization helpers shared by the operators."""

from collections.abc import Iterable
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

_HASH_SEED = 42

# IDs may be null or duplicated, so documents use a composite key of ID and text hash. It is also
# the sort key, with null IDs last. Rows with the same key are treated as the same document.
DOC_KEY_COLUMNS = ("doc", "version")
DOC_KEY_EXPRS = (
    f"coalesce(bigint(doc_id), {2**63 - 1}L) AS doc",
    "xxhash64(coalesce(text, '')) AS version",
)


def wrap_rows(df: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct alongside its document key to avoid column name collisions in joins."""
    return df.selectExpr("struct(*) AS row", *DOC_KEY_EXPRS)


def unwrap_rows(df: DataFrame, **source_columns: str) -> DataFrame:
    """Flatten the `row` struct into columns. Each keyword adds or replaces a column from the named source column."""
    row = df["row"]
    for name, source_column in source_columns.items():
        row = row.withField(name, df[source_column])
    return df.select(row.alias("row")).select("row.*")


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value, using the same seed as Spark's `xxhash64`."""
    return np.fromiter(map(xxh64_intdigest, values, repeat(_HASH_SEED)), np.uint64)
