"""Write records as JSON Lines part files, one folder per upload, and validate the output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from parqline.functions.json_encoding import (
    cast_map_keys,
    with_json_line,
    to_string_key_type,
)
from parqline.functions.json_parsing import parse_object
from parqline.functions.keys import is_visible, encode_path_segment
from parqline.functions.sql import pushdown_barrier, aliased_columns, text
from parqline.operators.ordered import running_count, scan_split_by_skew
from parqline.operators.payloads import compare_records, pack_payloads
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize
from parqline.sources.folders import exists, qualify_path
from parqline.sources.line_files import (
    split_into_blocks,
    summarize_blocks,
    write_line_files,
)
from parqline.sources.listing import list_under, require_complete_listing
from parqline.sources.parquet import literal_path
from parqline.sources.publish import write_folders
from parqline.sources.scans import decoded, limit_listing_parallelism

RECORDS_PER_PART = 250_000


def write_sized_parts(
    records: DataFrame, root: str, records_per_part: int = RECORDS_PER_PART
) -> DataFrame:
    """Write each `input_key` to its own folder, overwriting existing contents. See `add_sized_parts`."""
    spark = records.sparkSession
    write_parts = partial(add_sized_parts, records, records_per_part=records_per_part)
    return write_folders(spark, qualify_path(spark, root), write_parts)


def add_sized_parts(
    records: DataFrame,
    root: str,
    records_per_part: int = RECORDS_PER_PART,
    prefix: str = "part",
) -> DataFrame:
    """Write each upload in `row_no` order as part files of `records_per_part` records.

    Parts are numbered from 0, and the last one may be smaller. File names and contents are
    deterministic, so the write is idempotent. Non-skewed uploads are shuffled once; skewed
    uploads are repartitioned by part number.
    Returns one row per part, with `input_key`, `file` and `line_count`.
    """
    if records_per_part < 1:
        raise ValueError("A part must hold at least one record")
    part_no = f"(_place - 1) DIV {records_per_part}"
    non_skewed, skewed = scan_split_by_skew(
        records, ["input_key"], ["row_no"], {"_place": running_count()}
    )
    ordered = non_skewed.sortWithinPartitions("input_key", "row_no")
    if skewed is not None:
        ordered = ordered.union(
            skewed.repartition(
                "input_key", *aliased_columns(part=part_no)
            ).sortWithinPartitions("input_key", "row_no")
        )

    is_part_start = f"(_place - 1) % {records_per_part} = 0"
    file_path = f"format_string('%s/%s-%012d.json', {encode_path_segment('input_key')}, {text(prefix)}, {part_no})"
    lines = with_json_line(
        ordered, (name for name in records.columns if name != "input_key")
    ).selectExpr(
        f"CASE WHEN {is_part_start} THEN {file_path} END AS file",
        f"CASE WHEN {is_part_start} THEN input_key END AS input_key",
        "line",
    )
    return write_line_files(lines, qualify_path(records.sparkSession, root))


def describe_parts(uploads: DataFrame, root: str) -> DataFrame:
    """Read the part files of each `input_key` and return their line counts and first and last `row_no`."""
    blocks = summarize_blocks(_list_part_blocks(uploads, root))
    parts = blocks.groupBy("input_key", "name").agg(
        *aliased_columns(
            line_count="sum(line_count)",
            first="min_by(first_line, block_start)",
            last="max_by(last_line, block_start)",
        )
    )
    return parts.selectExpr(
        "input_key",
        r"bigint(regexp_extract(name, r'([0-9]+)\.json$')) AS part_no",
        "line_count",
        "bigint(get_json_object(first, '$.row_no')) AS first_row_no",
        "bigint(get_json_object(last, '$.row_no')) AS last_row_no",
    )


def read_parts(
    uploads: DataFrame,
    root: str,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read every raw `line` in the folder of each `input_key`. Names must be ones Spark's file source accepts.

    If given, `summarize` aggregates all `(folder, line)` rows under `root` to one row per `folder`, which is
    returned instead of that upload's lines. The files are then scanned once, and the join shuffles no lines.
    """
    spark = uploads.sparkSession
    root = qualify_path(spark, root)
    paths = [literal_path(root)] if exists(spark, root) else []
    with limit_listing_parallelism(spark):
        raw_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    folder = decoded(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    lines = raw_lines.selectExpr(_folder_expr(folder), "value AS line")
    folder_keys = materialize(
        _with_folder(uploads.select("input_key").distinct()), "folders"
    )
    rows, probe = (summarize(lines), folder_keys) if summarize else (lines, lines)
    return lookup_join(rows, folder_keys, ["folder"], probe=probe).select(
        "input_key", *rows.drop("folder").columns
    )


def verify_parts(records: DataFrame, root: str) -> DataFrame:
    """Compare each upload's payloads with the lines in its folder, by content only.

    A malformed line never matches a record, even one whose values are all null.
    """
    source = _with_folder(pack_payloads(records))
    schema = source.schema["payload"].dataType
    record_expr = pushdown_barrier(
        parse_object("line", to_string_key_type(schema)), "record"
    )

    def compare_with_source(key: str, lines: DataFrame) -> DataFrame:
        parsed = lines.selectExpr(key, record_expr)
        return compare_records(
            source,
            parsed.selectExpr(key, f"{cast_map_keys('record', schema)} AS payload"),
            key,
        )

    if "map<" in schema.simpleString():
        # Casting map keys can fail, so filter out lines from other uploads under `root` first.
        return compare_with_source("input_key", read_parts(records, root))
    return read_parts(records, root, partial(compare_with_source, "folder"))


def _with_folder(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", _folder_expr(encode_path_segment("input_key")))


def _folder_expr(name_expr: str) -> str:
    """Build the `folder` join key. Nulls map to an invalid folder name, so joins neither drop nor check for them."""
    return f"coalesce({name_expr}, '/') AS folder"


def _list_part_blocks(uploads: DataFrame, root: str) -> DataFrame:
    folder = f"concat({text(qualify_path(uploads.sparkSession, root) + '/')}, {encode_path_segment('input_key')})"
    files = require_complete_listing(
        list_under(
            uploads.select("input_key").distinct().selectExpr("*", f"{folder} AS root")
        )
    )
    return split_into_blocks(
        files.filter(is_visible("name")).select(
            "input_key", "name", "path", "size_bytes"
        )
    )
