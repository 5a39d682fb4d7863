"""Queries that run each operator on its full input table. Each query takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``. Large
output values are replaced with digests so that two runs can be compared row by row.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from parqline.llm.byte_bpe import encode, read_ranks
from parqline.llm.kneser_ney import score_documents, train_model
from parqline.llm.multi_index import build_index, search
from parqline.llm.multiset_hash import with_fingerprint
from parqline.llm.packing import Capacity, pack_pieces
from parqline.llm.repeats import find_repeats
from parqline.llm.secret_scan import RULES, find_secrets
from parqline.llm.simhash import find_near_duplicates
from parqline.llm.site_templates import extract_text
from parqline.llm.token_pieces import tokenize_pieces
from parqline.llm.toxicity import classify, train_classifier
from parqline.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Every piece has at least one token, so the token limit is the only binding constraint.
SEQUENCE_CAPACITY = Capacity(SEQUENCE_TOKENS, documents=SEQUENCE_TOKENS)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding its site template."""
    texts_df = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split. Null ids are never held out."""
    held_out_expr = "crc32(string(doc_id)) % 5 <=> 1 AS held_out"
    docs_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_expr, "text"
    )
    model = train_model(docs_df.filter("NOT held_out"))
    return score_documents(docs_df, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate passages of 100+ bytes and a digest of the remaining text."""
    return find_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secret findings, plus the spans of all findings."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    secrets_df = find_secrets(_read_texts(spark, data_dir))
    return secrets_df.selectExpr(
        "*", "filter(secrets, found -> size(found.encodings) = 0) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, found -> found.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's assignment."""
    pieces_df = build_training_pieces(_read_texts(spark, data_dir), tokenizer_dir)
    digests_df = pieces_df.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(token_ids) AS ids_crc32"
    )
    return pack_pieces(digests_df, SEQUENCE_CAPACITY)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its connected component."""
    components_df = find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return with_fingerprint(_read_texts(spark, data_dir)).drop("text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks = read_ranks(_tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    return encode(_read_texts(spark, data_dir), ranks, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity label and probability."""
    return with_toxicity(_read_texts(spark, data_dir), data_dir).select(
        "doc_id", "toxic", "toxic_probability"
    )


def with_toxicity(docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier chain (`low_quality`, then `toxic`) on the labels in `data_dir` and apply it to `docs_df`."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    categories_df = labels_df.selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic"
    )
    return classify(
        docs_df, train_classifier(docs_df, categories_df, ["low_quality", "toxic"])
    )


def build_training_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs_df` with the word-level BPE vocabulary and split the tokens into pieces that fit a sequence."""
    path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    return tokenize_pieces(
        docs_df, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, word_by_word=True
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR]}/{filename}"
