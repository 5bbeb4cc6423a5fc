"""Read and write graph export files laid out as `<export date>/<file id>/<file name>`.

The file id orders the files within a date, and its folder level is optional. Paths may also use
Spark's partition layout, `export_date=.../file_id=.../file_name=.../part-...`. The last three
segments may be joined with commas into one file name, which saves two folders per file.

Exports consist of many small files, which Spark's file source commits and lists serially in a
single process. Executor tasks therefore write, list and read them whenever PyArrow can access the
folder.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from placegraph.errors import MissingDataError
from placegraph.operators.relational import repartition_small_scan, union_all
from placegraph.sources import folders
from placegraph.workspace import stage_with_metrics

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTITION_COLUMNS = ("export_date", "file_id", "file_name")
_PATH_PATTERN = (
    r"/(?:export_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/(?:(?:file_id=)?(-?[0-9]+)/)?"
    r"(?:file_name=([^/]*)/)?([^/]*)\z"
)
_JOINED_PARTITIONS_PATTERN = r"/(file_id=-?[0-9]+),(file_name=[^/,]*),(part-[^/]*)\z"
_UNSAFE_CHARS_PATTERN = r"""[\x00-\x1f"#%'*,/:=?\[\\\]^{}]"""
_HIDDEN_FILE_PATTERN = (
    r"(?s)\..*|_[^=]*|.*\._COPYING_"  # Names that Spark's readers ignore
)
_NUM_BUCKETS = 128
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 4 << 20


def write(files: DataFrame, root: str) -> None:
    """Write a UTF-8 file under `root` for each row with a non-null `body`."""
    non_null_files = repartition_small_scan(
        files.filter(col("body").isNotNull()).select(*_PARTITION_COLUMNS, "body")
    )
    if not (arrow_location := _reach(files.sparkSession, root)):
        non_null_files.write.partitionBy(*_PARTITION_COLUMNS).mode("append").text(root)
        return
    # Each path depends only on its row, so task retries do not create duplicate files.
    bucket = pmod(xxhash64("file_id"), lit(_NUM_BUCKETS))
    output_files = non_null_files.select(
        format_string(
            "shelf=%d/export_date=%s", bucket, col("export_date").cast("string")
        ),
        zeroifnull("file_id"),
        coalesce("file_name", lit("")),
        F.hex(xxhash64("body")),
        concat("body", lit("\n")).cast("binary"),
    )
    write_counts = output_files.mapInArrow(
        lambda batches: _write_files(*arrow_location, batches), "files long"
    )
    write_counts.write.format("noop").mode("append").save()


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read the `export_date`, `file_id`, `file_name` and `body` of every file in a dated folder."""
    if not folders.glob_paths(spark, root, "*"):
        raise MissingDataError(f"There are no graph files in {root}.")
    if arrow_location := _reach(spark, root):
        files = _read_distributed(spark, *arrow_location)
    else:
        files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        files = files.select(col("_metadata.file_path").alias("path"), "value")
    path = regexp_replace("path", _JOINED_PARTITIONS_PATTERN, "/$1/$2/$3")
    export_date, file_id, partition_value, name = (
        regexp_extract(path, _PATH_PATTERN, group) for group in range(1, 5)
    )
    # Paths are URI-encoded, and partition values within them are encoded a second time.
    name = when(partition_value == "", name).otherwise(_unescape_path(partition_value))
    return files.select(
        export_date.try_cast("date").alias("export_date"),
        zeroifnull(file_id.try_cast("bigint")).alias("file_id"),
        _unescape_path(name).alias("file_name"),
        col("value").cast("string").alias("body"),
    ).filter(col("export_date").isNotNull())


def _reach(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str] | None:
    """Resolve `root` to a PyArrow file system and path, or None if PyArrow cannot access it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    if uri.getScheme() == "file":
        return fs.LocalFileSystem(), uri.getPath()
    try:
        store, folder = fs.FileSystem.from_uri(uri.toASCIIString())
        store.get_file_info(folder)
    except (pa.ArrowException, OSError, ValueError, ImportError):
        return None
    return store, folder


def _write_files(
    store: fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file under a hidden name, then rename it so imports never read partial files."""
    created_folders = set()
    temp_name = f".{uuid.uuid4().hex}"
    for batch in batches:
        for folder, file_id, name, digest, body in zip(*batch.to_pydict().values()):
            folder = f"{root}/{folder}"
            if folder not in created_folders:
                store.create_dir(folder)
                created_folders.add(folder)
            with store.open_output_stream(f"{folder}/{temp_name}") as file:
                file.write(body)
            name = re.sub(
                _UNSAFE_CHARS_PATTERN, lambda match: quote(match[0], safe=""), name
            )
            path = f"{folder}/file_id={file_id},file_name={name},part-{digest}"
            store.move(f"{folder}/{temp_name}", path)
        yield pa.record_batch({"files": [len(batch)]})


def _read_distributed(
    spark: SparkSession, store: fs.FileSystem, root: str
) -> DataFrame:
    """Read non-empty files as `path` and `value`, listing the folders at each depth in parallel."""
    parallelism = spark.sparkContext.defaultParallelism
    is_folder = col("size").isNull()
    pending_folders = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    file_listings, total_bytes = [], 0
    while True:
        entries, metrics = stage_with_metrics(
            pending_folders.mapInArrow(
                lambda batches: _list_folders(store, batches), "path string, size long"
            ),
            folders=count_if(is_folder),
            size=zeroifnull(F.sum("size")),
        )
        file_listings.append(entries.filter(col("size") > 0))
        total_bytes += metrics["size"]
        if not metrics["folders"]:
            break
        pending_folders = entries.filter(is_folder).repartition(parallelism)
    files = union_all(file_listings).repartition(
        max(parallelism, total_bytes // _BYTES_PER_TASK), "path"
    )
    return files.mapInArrow(
        lambda batches: _read_files(store, batches), "path string, value binary"
    )


def _list_folders(
    store: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List non-hidden entries in the given folders as `path` and `size` (null for subfolders)."""
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = [
                {"path": entry.path, "size": entry.size if entry.is_file else None}
                for entry in store.get_file_info(fs.FileSelector(folder))
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
                and not re.fullmatch(_HIDDEN_FILE_PATTERN, entry.base_name)
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)


def _read_files(
    store: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files, buffered_bytes = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            with store.open_input_stream(path) as file:
                files.append({"path": quote(path, safe="/=,"), "value": file.read()})
            buffered_bytes += len(files[-1]["value"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def _unescape_path(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
