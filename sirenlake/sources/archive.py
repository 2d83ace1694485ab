"""Read and write a city's archive: the JSON files containing every record received from its feed.

NYC files are arrays of responses, each an array of records; LA files are flat arrays of records. Files are
ordered by ``file_id`` and immutable once written. A file is the unit of parallelism, so an archive scales
with its file count; :mod:`sirenlake.sources.large_file` splits oversized files.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
)

from sirenlake.cities import City
from sirenlake.functions.json_text import to_json_array, strip_array_brackets
from sirenlake.functions.numbers import int_div
from sirenlake.operators.ordering import max_or_zero, with_prefix_sum
from sirenlake.schemas import archive_table
from sirenlake.session import (
    run_concurrently,
    small_files_session,
    materialize,
    ensure_parallelism,
    store_once,
)
from sirenlake.sources import bodies, files
from sirenlake.sources.inputs import input_path

FILE_BYTES = 4 * 2**20
MAX_FILES_PER_TASK = 256
# A task that assembles files from parts holds all of its files in memory.
MAX_JOINED_FILES_PER_TASK = 4

# Each append creates one directory, named after its first and last file id and the number of files per task.
# Spark names each part file by its task number and its index within the task, from which the file id is derived.
_APPEND_DIR_PREFIX = "files-"
_APPEND_DIR_PATTERN = rf"{_APPEND_DIR_PREFIX}([0-9]+)-to-([0-9]+)-by-([0-9]+)"
_APPEND_FILE_PATTERN = rf"/{_APPEND_DIR_PATTERN}/part-([0-9]+)-[^/]*[-.]c([0-9]+)\.txt$"
_METADATA_FILE = "_note.json"

# For all other paths, the id comes from a file_id=... partition directory, or else the last number in the file name.
_ID_PATTERNS = (r"/file_id=(-?[0-9]+)/[^/]*$", r"((?:(?<=/)-)?[0-9]+)[^/0-9]*$")
_URL_ESCAPE = "%[0-9A-F]{2}"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Archive:
    """A handle for reading and appending to a city's archive.

    Attributes:
        folder: Directory of unpacked files, listed recursively. A file's id is the last number in its name
            (``000012.json``, 0 if there is none) or the value of its ``file_id=12`` partition directory.
            Ids must be unique. New files are appended here, in subdirectories named by their id range.
            A missing directory is treated as an empty archive.
        packed: Optional path to older files compacted into a Parquet table of ``file_id`` and ``body``,
            which avoids listing millions of small files. A null body represents a missing file.
        skipped: Directory names from :meth:`added_folders` to exclude from listing and reading.
    """

    spark: SparkSession
    city: City
    folder: str | None = None
    packed: str | None = None
    skipped: frozenset[str] = frozenset()

    def file_ids(self) -> DataFrame:
        """Return the ``file_id`` of every file without reading file contents."""
        scan_df = self._loose_files()
        listed_dfs = [] if scan_df is None else [_list_file_ids(scan_df)]
        return reduce(
            DataFrame.union, [self._packed_files().select("file_id"), *listed_dfs]
        )

    def files(self) -> DataFrame:
        """Return the ``file_id`` and ``body`` of every file. Raises if unpacked files have duplicate ids."""
        scan_df = self._loose_files()
        return self._scanned_files(scan_df).union(self._blank_files(scan_df))

    def blank_files(self) -> DataFrame:
        """Return the zero-byte unpacked files, which Spark lists but omits from batch and streaming reads."""
        return self._blank_files(self._without_added_folders()._loose_files())

    def watch(self, **options: str) -> DataFrame:
        """Return a streaming DataFrame with the ``file_id`` and ``body`` of files arriving in ``folder``."""
        reader = self._file_session.readStream.schema(_BINARY_FILE_SCHEMA).options(
            **options
        )
        return _select_bodies(
            reader.load(self.folder, format="binaryFile", recursiveFileLookup=True)
        )

    def added_folders(self) -> dict[str, int]:
        """Map each directory name created by :meth:`add_files` to its last ``file_id``, without listing its files."""
        dir_names = (
            files.glob_names(self.spark, f"{self.folder}/{_APPEND_DIR_PREFIX}*")
            if self.folder
            else []
        )
        return {
            name: int(match[2])
            for name in dir_names
            if (match := re.fullmatch(_APPEND_DIR_PATTERN, name))
        }

    def last_file_id(self) -> int:
        """Return the highest ``file_id``, or 0 for an empty archive."""
        return max(
            [
                max_or_zero(self._without_added_folders().file_ids(), "file_id"),
                0,
                *self.added_folders().values(),
            ]
        )

    def last_note(self) -> dict | None:
        """Return the metadata stored with the most recent append, or None if there is none."""
        append_dirs = self.added_folders()
        metadata_path = (
            f"{self.folder}/{max(append_dirs, key=append_dirs.get)}/{_METADATA_FILE}"
            if append_dirs
            else None
        )
        return (
            json.loads(files.read_text(self.spark, metadata_path))
            if self._exists(metadata_path)
            else None
        )

    def decode(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Parse every file, adding ``status``, ``n_records`` and ``responses`` with the given fields."""
        return self._decode(self.files(), fields)

    def read(
        self, fields: Sequence[str] | None = None, only: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the records numbered in archive order and the ``status`` of each ``file_id``, parsing each file once.

        Records have a contiguous zero-based ``seq``, ``file_id``, ``response_no``, ``record_no`` and the given
        fields. ``only`` restricts the read to its ``file_id`` values; files below its minimum id are not opened.
        """
        scan_df = self._loose_files()
        min_file_id = None if only is None else only.agg(F.min("file_id")).first()[0]

        def filter_files(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.where(col("file_id") >= lit(min_file_id)).join(
                    only, "file_id", "semi"
                )
            )

        def parse_files() -> DataFrame:
            decoded_df = self._decode(
                filter_files(self._scanned_files(scan_df)), fields
            )
            exploded_df = bodies.explode_records(
                decoded_df, keep=["file_id", "status"], outer=True
            )
            return store_once(bodies.flatten_fields(exploded_df), "records")

        parsed_df, empty_files_df = run_concurrently(
            self.spark, parse_files, lambda: filter_files(self._blank_files(scan_df))
        )
        records_df = parsed_df.where(col("status") == bodies.OK).drop("status")
        offsets_df = with_prefix_sum(
            records_df, ["file_id"], lit(1), "seq", block_bits=0
        )
        numbered_df = offsets_df.select(
            (col("seq") + col("record_no") - 1).alias("seq"), *records_df.columns
        )
        file_status_df = parsed_df.where("record_no IS NULL OR record_no = 1").select(
            "file_id", "status"
        )
        return numbered_df, file_status_df.union(
            empty_files_df.select("file_id", lit(bodies.UNDECODABLE))
        )

    def require_empty(self) -> None:
        """Raise if ``folder`` already contains archive files, which a job could duplicate or interleave with."""
        if self.added_folders() or not replace(self, packed=None).file_ids().isEmpty():
            raise FileExistsError(f"{self.folder} already holds archive files")

    def append_responses(
        self,
        responses_df: DataFrame,
        order_by: str,
        file_bytes: int = FILE_BYTES,
        note: Mapping | None = None,
    ) -> None:
        """Append responses to the archive in files of approximately ``file_bytes``.

        Each row's ``body`` must be a valid JSON array of ``n_records`` records and is stored verbatim.
        ``responses_df`` is evaluated more than once.
        """
        if not self.city.nested:
            responses_df = responses_df.where(col("n_records") > 0).withColumn(
                "body", strip_array_brackets(col("body"))
            )
        capped_size = least(octet_length("body"), lit(file_bytes))
        offsets_df = with_prefix_sum(
            responses_df, [order_by], capped_size, "offset", block_bits=0
        )
        file_id = (
            int_div(col("offset"), file_bytes) + (self.last_file_id() + 1)
        ).alias("file_id")
        self.add_files(
            offsets_df.select(file_id, "offset", "body"),
            note,
            joined=collect_json_array("body", "offset"),
        )

    def add_files(
        self,
        files_df: DataFrame,
        note: Mapping | None = None,
        joined: Column | None = None,
        ids: range | None = None,
    ) -> None:
        """Write each row's ``body`` as a file, committing all files and the ``note`` metadata atomically.

        The ``file_id`` values must be contiguous and greater than those of earlier writes, so if two runs
        append concurrently, the slower one fails. Unless ``ids`` is provided, ``files_df`` is evaluated
        twice, first to compute the id range.

        If the aggregate expression ``joined`` is given, the rows are file parts. Each body is assembled in
        the task that writes it, so the content is shuffled only once.
        """
        if self.folder is None:
            raise ValueError("this archive has no folder to write to")
        if ids is None:
            ids = _get_file_id_range(files_df, in_parts=joined is not None)
        if not ids:
            return
        first_id = ids[0]
        last_id = ids[-1]
        n_files = len(ids)
        max_files_per_task = (
            MAX_FILES_PER_TASK if joined is None else MAX_JOINED_FILES_PER_TASK
        )
        files_per_task = min(
            max_files_per_task,
            -(-n_files // self.spark.sparkContext.defaultParallelism),
        )
        partition_id = int_div(col("file_id") - first_id, files_per_task).cast("int")
        partitioned_df = files_df.withColumn("task", partition_id).repartitionById(
            -(-n_files // files_per_task), "task"
        )
        assembled_df = (
            partitioned_df
            if joined is None
            else partitioned_df.groupBy("task", "file_id").agg(joined.alias("body"))
        )
        sorted_df = assembled_df.sortWithinPartitions("file_id")
        staging_dir = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        sorted_df.select("body").write.option("maxRecordsPerFile", 1).text(
            staging_dir, compression="none"
        )
        if note:
            files.write_text(
                self.spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(note)
            )
        if max(self.added_folders().values(), default=-1) >= first_id:
            raise FileExistsError(
                f"file id {first_id} of {self.folder} was taken by another run"
            )
        files.publish(
            self.spark,
            staging_dir,
            f"{self.folder}/{_APPEND_DIR_PREFIX}{first_id:012d}-to-{last_id:012d}-by-{files_per_task}",
        )

    @cached_property
    def _file_session(self) -> SparkSession:
        return small_files_session(self.spark)

    def _exists(self, path: str | None) -> bool:
        return path is not None and files.exists(self.spark, path)

    def _without_added_folders(self) -> Archive:
        return replace(self, skipped=frozenset(self.added_folders()))

    def _decode(self, files_df: DataFrame, fields: Sequence[str] | None) -> DataFrame:
        return bodies.decode(
            files_df, bodies.record_schema(fields or self.city.fields), self.city.nested
        )

    def _scanned_files(self, scan_df: DataFrame | None) -> DataFrame:
        source_dfs = (
            [ensure_parallelism(self._packed_files())]
            if self._exists(self.packed)
            else []
        )
        source_dfs += [] if scan_df is None else [_select_bodies(scan_df)]
        return (
            reduce(DataFrame.union, source_dfs) if source_dfs else self._packed_files()
        )

    def _blank_files(self, scan_df: DataFrame | None) -> DataFrame:
        return (
            archive_table(self.city).empty(self.spark)
            if scan_df is None
            else _blank_files(scan_df)
        )

    def _packed_files(self) -> DataFrame:
        table = archive_table(self.city)
        if not self._exists(self.packed):
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(self.packed)

    def _loose_files(self) -> DataFrame | None:
        """Return a ``binaryFile`` scan of ``folder``, or None if there are no paths to list."""
        if not self._exists(self.folder):
            return None
        paths = [self.folder]
        if self.skipped:
            prefixed_names = files.glob_names(
                self.spark, f"{self.folder}/{_APPEND_DIR_PREFIX}*"
            )
            unprefixed_glob = (
                f"{self.folder}/{files.glob_excluding_prefix(_APPEND_DIR_PREFIX)}"
            )
            paths = [
                f"{self.folder}/{name}"
                for name in prefixed_names
                if name not in self.skipped
            ]
            paths += (
                [unprefixed_glob]
                if files.count_glob_matches(self.spark, unprefixed_glob)
                else []
            )
        return (
            self._file_session.read.load(
                paths, format="binaryFile", recursiveFileLookup=True
            )
            if paths
            else None
        )


def open_archive(spark: SparkSession, city: City, path: str) -> Archive:
    """Open ``path`` as a packed archive if it ends in ``.parquet``, otherwise as a JSON file or directory."""
    path = str(path).rstrip("/")
    return (
        Archive(spark, city, packed=path)
        if path.endswith(".parquet")
        else Archive(spark, city, path)
    )


def open_input_archive(
    spark: SparkSession, data_dir: str, city: City, folder: str | None = None
) -> Archive:
    """Open the city's packed archive from the input tables, along with any newer files in ``folder``."""
    return Archive(
        spark, city, folder, packed=input_path(data_dir, archive_table(city))
    )


def read_numbered_responses(
    archive: Archive,
    fields: Sequence[str] | None = None,
    counts: Sequence[str] = ("response_no", "records_before"),
) -> DataFrame:
    """Return each readable ``response`` (an array of records) with its position in the archive.

    ``response_no`` is 1-based and ``records_before`` is the number of preceding records. Each requires a
    separate pass over the responses, so request only the ``counts`` that are needed.
    """
    responses_with_offsets = arrays_zip(
        col("responses").alias("response"), bodies.records_before().alias("before")
    )
    exploded_df = archive.decode(fields).select(
        "file_id", posexplode_outer(responses_with_offsets).alias("index", "pair")
    )
    with_size_df = exploded_df.select("file_id", "index", "pair.*").withColumn(
        "size", array_size("response")
    )
    responses_df = store_once(with_size_df, "responses").dropna(subset="size")
    weights = {"response_no": lit(1), "records_before": col("size")}
    in_file_offsets = {"response_no": col("index") + 1, "records_before": col("before")}
    for col_name in counts:
        prefix_sum_df = with_prefix_sum(
            responses_df, ["file_id"], weights[col_name], col_name, block_bits=0
        )
        responses_df = prefix_sum_df.withColumn(
            col_name, col(col_name) + in_file_offsets[col_name]
        )
    return responses_df.select(*counts, "response")


def collect_json_array(json_col: str, order_by: str) -> Column:
    """Aggregate the JSON strings in one file's rows into a single JSON array, sorted by ``order_by``."""
    return to_json_array(sort_array(collect_list(struct(order_by, json_col)))[json_col])


def _get_file_id_range(files_df: DataFrame, in_parts: bool) -> range:
    """Return the id range of the new files. Ids must be contiguous, and unique unless ``in_parts`` is set."""
    id_aggs = F.min("file_id"), F.max("file_id"), count("*"), count_distinct("file_id")
    first_id, last_id, n_rows, n_ids = files_df.agg(*id_aggs).first()
    n_files = n_ids if in_parts else n_rows
    if not n_files:
        return range(0)
    if first_id < 0 or not n_files == n_ids == last_id - first_id + 1:
        raise ValueError(
            f"the ids of {n_files} new files do not count from {first_id} to {last_id}"
        )
    return range(first_id, last_id + 1)


def _select_bodies(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        _parse_file_id("_metadata.file_path"),
        col("content").cast("string").alias("body"),
    )


def _list_file_ids(scan_df: DataFrame) -> DataFrame:
    return files.listed_paths(scan_df).select(_parse_file_id("path"))


def _blank_files(scan_df: DataFrame) -> DataFrame:
    """Return files that are listed but not scanned. Raises on duplicate ids, which make the file order ambiguous."""
    scanned_df = scan_df.select(
        _parse_file_id("_metadata.file_path"), lit(0).alias("listed")
    )
    grouped_by_id = scanned_df.union(
        _list_file_ids(scan_df).withColumn("listed", lit(1))
    ).groupBy("file_id")
    counts = grouped_by_id.agg(
        F.sum("listed").alias("n_listed"), count("*").alias("n_mentions")
    )
    anomalies_df = materialize(counts.where("n_listed > 1 OR n_mentions = 1"))
    if duplicate := anomalies_df.where("n_listed > 1").first():
        raise ValueError(
            f"{duplicate.n_listed} files share file id {duplicate.file_id}; number their names"
        )
    return anomalies_df.select("file_id", lit("").alias("body"))


def _parse_file_id(path_col: str) -> Column:
    """Parse the file id from the URL in ``path_col``."""

    def extract_number(pattern: str, group: int = 1) -> str:
        return f"try_cast(regexp_extract(regexp_replace({path_col}, '{_URL_ESCAPE}', '_'), r'{pattern}', {group}) AS long)"

    first_id, files_per_task, partition_id, file_index = (
        extract_number(_APPEND_FILE_PATTERN, group) for group in (1, 3, 4, 5)
    )
    appended_id = f"{first_id} + {partition_id} * {files_per_task} + {file_index}"
    fallback_ids = ", ".join(map(extract_number, _ID_PATTERNS))
    return expr(
        f"if({path_col} RLIKE r'{_APPEND_FILE_PATTERN}', {appended_id}, coalesce({fallback_ids}, 0)) AS file_id"
    )
