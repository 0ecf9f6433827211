"""Read CSV files into a headers DataFrame and a raw records DataFrame, the input to all CSV operators.

Spark's multi-line CSV reader assigns each file to a single task. This module reads files line by line in
parallel splits, then reassembles records that contain quoted line breaks. Any number of lines can be merged,
provided they form a correctly quoted record. Otherwise the quote is treated as a stray quote, and only the
line containing it is malformed.
"""

import codecs
import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.files import Files, FileInfo, escape_glob, open_in_task
from wakeline.functions.columns import (
    create_local_df,
    create_empty_df,
    source_file,
    union_all,
)
from wakeline.functions.csv_text import (
    UNTERMINATED_RECORD,
    WELL_QUOTED_RECORD,
    is_blank,
)
from wakeline.functions.forms import regexp_full_match
from wakeline.operators.ordering import (
    following,
    add_row_numbers_without_shuffle,
    previous,
    total_before,
    with_running_aggregates,
)
from wakeline.operators.skew import broadcast_if_small, join_broadcast_or_salted
from wakeline.workspace import materialize

STREAMED_SPLIT_BYTES = 16 * 2**20

_MAX_PUSHED_FILE_IDS = 500


@dataclass(frozen=True)
class CsvFiles:
    """``files`` has ``file_id``, ``file_path`` and ``header_line``; ``records`` has ``file_id``,
    ``record_id`` and ``raw_text``. IDs may be of any type, and ``record_id`` increases in file order.
    """

    files: DataFrame
    records: DataFrame

    def where(self, condition: Column) -> "CsvFiles":
        """Filter files by a condition. If few match, collect them once and push their IDs down to the record scan."""
        files = self.files.where(condition)
        if (
            len(file_rows := files.take(_MAX_PUSHED_FILE_IDS + 1))
            > _MAX_PUSHED_FILE_IDS
        ):
            return CsvFiles(files, self.records)
        records = self.records.where(
            F.col("file_id").isin([file.file_id for file in file_rows])
        )
        return CsvFiles(
            create_local_df(files.sparkSession, file_rows, files.schema), records
        )


def read_csv_folder(spark: SparkSession, folder: str) -> CsvFiles:
    """Recursively read every ``*.csv`` file in a folder, with file paths relative to that folder."""
    files = Files(spark, folder)
    absolute_path = F.regexp_replace("file_id", r"\A\w+:(//[^/]*)?", "")
    relative_path = F.substr(
        absolute_path, F.lit(len(files.absolute(folder).rstrip("/")) + 2)
    )
    return _build_csv_files(
        _read_lines(spark, files.find(folder, ".csv")).withColumn(
            "file_id", relative_path
        )
    )


def read_csv_files(spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
    return _build_csv_files(
        _read_lines(
            spark, (file for path in paths for file in Files(spark, path).find(path))
        )
    )


def _read_lines(spark: SparkSession, files: Iterable[FileInfo]) -> DataFrame:
    """Return ``file_id`` (the file's location), ``split`` and ``line``, in file order within each split."""
    visible_paths = []
    hidden_splits = []
    dfs = [create_empty_df(spark, "file_id string, split bigint, line string")]
    for location, size, _ in dict.fromkeys(files):
        if location.rpartition("/")[2].startswith(("_", ".")):
            start_offsets = range(0, size, STREAMED_SPLIT_BYTES)
            hidden_splits += [
                (location, start, start + STREAMED_SPLIT_BYTES)
                for start in start_offsets
            ]
        else:
            visible_paths.append(escape_glob(location))
    if visible_paths:
        visible_df = spark.read.text(visible_paths, lineSep="\n")
        dfs.append(
            visible_df.select(source_file(), "_metadata.file_block_start", "value")
        )
    if hidden_splits:
        splits_df = create_local_df(
            spark, hidden_splits, "location string, start bigint, end bigint"
        )
        hidden_df = splits_df.repartition(len(hidden_splits)).mapInArrow(
            _read_split_lines, "file string, start bigint, text string"
        )
        dfs.append(hidden_df.select("file", "start", F.explode(F.split("text", "\n"))))
    return union_all(df.toDF(*dfs[0].columns) for df in dfs)


def _read_split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start in each split of hidden files (``_`` or ``.`` prefix), which Spark's readers skip."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with io.BufferedReader(open_in_task(split["location"])) as file:
            if split["start"]:
                file.seek(split["start"] - 1)
                file.readline()
            elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                file.seek(0)
            if (remaining := split["end"] - file.tell()) > 0 and (
                lines := file.read(remaining - 1) + file.readline()
            ):
                text = lines.removesuffix(b"\n").decode(errors="replace")
                yield pa.record_batch(
                    {
                        "file": [split["location"]],
                        "start": [split["start"]],
                        "text": [text],
                    }
                )


def _build_csv_files(lines_df: DataFrame) -> CsvFiles:
    """Separate headers from records. The file ID is the path, and the record ID is the record's first line number."""
    merged_df = _merge_multiline_records(
        add_row_numbers_without_shuffle(lines_df, ["file_id"], "split", "line_no")
    )
    raw_text = F.regexp_replace("line", r"\r\z", "").alias("raw_text")
    records = merged_df.select("file_id", F.col("line_no").alias("record_id"), raw_text)
    headers = materialize(
        records.where(~is_blank(F.col("raw_text")))
        .groupBy("file_id")
        .agg(
            F.min("record_id").alias("record_id"),
            F.min_by("raw_text", "record_id").alias("header_line"),
        )
    )
    join_keys = ["file_id", "record_id"]
    return CsvFiles(
        headers.select("file_id", F.col("file_id").alias("file_path"), "header_line"),
        join_broadcast_or_salted(
            records, headers.select(*join_keys), join_keys, ["record_id"], "anti"
        ),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multi-line record into one row that keeps the first line's number.

    A line opens a multi-line record only if the next line to exit the quoted field ends the record validly.
    Whether a line ends inside quotes may also depend on whether it starts inside them, so each line either
    sets, preserves or toggles the quote state. The state before a line is therefore the last state that was
    set, inverted once for each toggle since then.
    """
    line = F.col("line")
    window_keys = (["file_id"], ["line_no"])
    is_unterminated = line.contains('"') & regexp_full_match(line, UNTERMINATED_RECORD)
    if lines_df.where(is_unterminated).isEmpty():
        return lines_df
    quote_prefixed = F.concat(F.lit('"'), line)
    stays_quoted = regexp_full_match(quote_prefixed, UNTERMINATED_RECORD)
    closes_record = regexp_full_match(quote_prefixed, rf"{WELL_QUOTED_RECORD}\r?")
    flags_df = materialize(
        lines_df.withColumns(
            {
                "unfinished": is_unterminated,
                "stays": stays_quoted,
                "closes": closes_record,
            }
        ).drop("line")
    )
    lookahead_df = with_running_aggregates(
        flags_df, *window_keys, closed=following(F.expr("IF(stays, NULL, closes)"))
    )
    transitions_df = materialize(
        lookahead_df.selectExpr(
            "file_id", "line_no", "unfinished AND closed IS TRUE AS opens", "stays"
        )
    )
    toggle_counts_df = materialize(
        with_running_aggregates(
            transitions_df,
            *window_keys,
            flips=total_before(F.expr("opens AND NOT stays")),
        )
    )
    quote_state_df = with_running_aggregates(
        toggle_counts_df,
        *window_keys,
        settled=previous(F.expr("IF(opens = stays, int(opens) - flips, NULL)")),
    )
    multiline_df = materialize(
        quote_state_df.selectExpr(
            "file_id",
            "line_no",
            "pmod(coalesce(settled, 0) + flips, 2) = 0 AS starts_record",
            "NOT IF(starts_record, opens, stays) AS ends_record",
        ).where("NOT (starts_record AND ends_record)")
    )
    record_start = F.expr("IF(starts_record, line_no, NULL)")
    record_starts_df = with_running_aggregates(
        multiline_df, *window_keys, start_before=previous(record_start)
    )
    first_line = F.coalesce(record_start, "start_before").alias("first_line")
    line_mapping_df = broadcast_if_small(
        materialize(record_starts_df.select("file_id", "line_no", first_line))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    merged_df = (
        lines_df.join(line_mapping_df, ["file_id", "line_no"])
        .groupBy("file_id", "first_line")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
        .withColumnRenamed("first_line", "line_no")
    )
    return materialize(
        lines_df.join(line_mapping_df, ["file_id", "line_no"], "anti").unionByName(
            merged_df
        )
    )
