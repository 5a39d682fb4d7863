"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
Every stage except the last returns the ``documents`` columns. This module belongs to ``parqline.llm``.

Run ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` to write the sequences as Parquet.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parqline.llm.packing import assemble_sequences, pack_pieces
from parqline.llm.queries import (
    SEQUENCE_CAPACITY,
    read_table,
    build_training_pieces,
    with_toxicity,
)
from parqline.llm.repeats import remove_repeats
from parqline.llm.secret_scan import redact_secrets
from parqline.llm.simhash import drop_near_duplicates
from parqline.scratch import materialize_step
from parqline.session import build_session

# Stages preserve these columns, including nulls, and drop all others. Empty input produces empty output.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    Null text is treated as empty, and duplicate rows get the same prediction. Without labels, no rows are dropped.
    """
    return (
        with_toxicity(docs.select(DOCUMENT_COLUMNS), sf_dir)
        .filter("NOT toxic")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of near-duplicates.

    Exact duplicate rows are also deduplicated. All texts that are null or contain no words form one group.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes, keeping the first occurrence.

    Documents emptied by the removal are dropped, while those already null or empty are kept. Rows with the
    same ID and text count as one document and get the same result.
    """
    deduplicated_df = remove_repeats(docs.select(DOCUMENT_COLUMNS), min_bytes=100)
    return _update_char_counts(
        deduplicated_df.filter("n_removed = 0 OR text != ''"), "n_removed > 0"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder. All rows are kept, and null text stays null."""
    return _update_char_counts(
        redact_secrets(docs.select(DOCUMENT_COLUMNS)), "n_secrets > 0"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces into sequences. Null or empty text yields only the end token.

    Returns one row per piece, including its `token_ids`, in the format expected by `assemble_sequences`.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents and their labels"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


def _update_char_counts(docs: DataFrame, condition: str) -> DataFrame:
    return docs.withColumn(
        "n_chars", expr(f"if({condition}, length(text), n_chars)")
    ).select(DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
