"""Read and write the raw directory tree: JSON files named by download time, to the second.

    <root>/<area>/<dynamic feed>/<UTC date>/<feed>_<UTC timestamp>.json
    <root>/<area>/static/<UTC date>/<static feed>_<UTC timestamp>.json

A single-area collector may omit the ``<area>`` level. A file containing a single JSON value is
one document, even if it spans multiple lines. Any other file is read as JSON Lines, so a
malformed line does not affect the others.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.json_text import with_parsed_json
from fleetlens.operators.relational import union_all
from fleetlens.sources import small_files
from fleetlens.sources.archive import of_known_feeds, path_within_area
from fleetlens.sources.documents import count_entries
from fleetlens.sources.feeds import STAMP_PATTERN, WAREHOUSE_FEEDS, Feed
from fleetlens.sources.filesystem import FileSystem, to_arrow_uri
from fleetlens.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS
from fleetlens.sources.parquet import materialize_with_metric

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"


def scan_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read a feed's documents, each tagged with its ``path``, ``area_id`` and ``fetch_date``.

    For a dynamic feed, all JSON files under its directories are read recursively. For a static
    feed, the shared directories are filtered by file name.
    """
    documents = _extract_documents(read_feed_files(spark, root, feed))
    return extract_path_metadata(documents, root, feed)


def stream_feed(
    spark: SparkSession, root: str, feed: Feed, landed_files: DataFrame | None = None
) -> DataFrame:
    """Stream the same documents as ``scan_feed`` from newly landed files, regardless of file age.

    ``landed_files`` is a deduplicated stream of rows from ``list_landed_files``. If omitted,
    Spark's built-in file source discovers the files and keeps all their names in memory.
    """
    if landed_files is None:
        reader = spark.readStream.options(
            **_file_options(feed), **UNLIMITED_FILE_AGE_OPTIONS
        )
        files = _with_uri(
            reader.load(_folders(root, feed), "binaryFile", _BINARY_FILE_SCHEMA)
        )
    else:
        files = small_files.read_files(landed_files, root, skip_missing=True)
    return extract_path_metadata(_extract_documents(files), root, feed)


def list_landed_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """List a feed's non-empty files on the executors. ``root`` does not have to exist yet."""
    feed_dirs = FileSystem(spark, root).glob(_folders(root, feed))
    return small_files.list_files(spark, root, feed_dirs, _file_pattern(feed)).filter(
        "length > 0"
    )


def list_feed(spark: SparkSession, root: str, feed: Feed) -> tuple[DataFrame, int]:
    """Return a ``uri`` listing of a feed's non-empty files, and the number of empty files."""
    feed_dirs = _list_feed_folders(spark, root, feed)
    if not small_files.is_readable_by_pyarrow(spark, root):
        listing = _read_with_file_source(spark, feed_dirs, feed).select("uri")
        return listing, len(listing.inputFiles()) - listing.count()
    all_files = small_files.list_files(spark, root, feed_dirs, _file_pattern(feed))
    listing, empty_count = materialize_with_metric(
        all_files, F.count_if(F.col("length") == 0)
    )
    return listing.filter("length > 0"), empty_count


def read_feed_files(
    spark: SparkSession, root: str, feed: Feed, listing: DataFrame | None = None
) -> DataFrame:
    """Read the ``uri`` and full ``payload`` of the files in ``listing``, or of all feed files."""
    if small_files.is_readable_by_pyarrow(spark, root):
        listing = list_feed(spark, root, feed)[0] if listing is None else listing
        return small_files.read_files(
            small_files.repartition_by_read_cost(listing), root
        )
    if listing is None:
        return _read_with_file_source(
            spark, _list_feed_folders(spark, root, feed), feed
        )
    parent_dirs = listing.select(
        F.regexp_replace(_percent_decode(F.col("uri")), "/[^/]*$", "")
    )
    escaped_dirs = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row[0])
        for row in parent_dirs.distinct().collect()
    ]
    return _read_with_file_source(spark, escaped_dirs, feed).join(
        listing, "uri", "left_semi"
    )


def build_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Count parseable documents and their entries per area, warehouse feed and fetch date."""
    entry_counts = union_all(
        count_entries(scan_feed(spark, root, feed), feed) for feed in WAREHOUSE_FEEDS
    )
    return (
        entry_counts.groupBy("area_id", "feed", "fetch_date")
        .agg(
            F.count("entry_count").alias("documents"),
            F.sum("entry_count").alias("entries"),
        )
        .filter("documents > 0")
    )


def write_folders(payloads: DataFrame, root: str) -> int:
    """Write downloads to the raw directory tree and return the number of files.

    A file name depends only on its own download, so rerunning after rows are appended only adds or
    overwrites files. Downloads from the same second share a file, one per line. Line feeds within
    a document are therefore replaced with carriage returns, which are equivalent in JSON.
    """
    line = F.concat(F.replace("payload", F.lit("\n"), F.lit("\r")), F.lit("\n")).alias(
        "line"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("fetched_at", "fetch_id", line))
    )
    files = (
        of_known_feeds(payloads)
        .filter("payload IS NOT NULL")
        .groupBy("area_id", path_within_area().alias("path"))
        .agg(F.array_join(sorted_lines["line"], "").alias("content"))
    )
    return write_files(files, root)


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to ``<root>/<area_id>/<path>``, and return the number of files.

    Executors write the files directly, because Spark's writers do not support custom file names.
    Each file is written atomically, and task retries are idempotent.
    """
    file_system = FileSystem(files.sparkSession, root)
    file_system.make_folder(root)
    root_uri = to_arrow_uri(file_system.qualify(root))

    # Self-contained, so this package does not need to be installed on the executors.
    def write_partition(batches):
        import posixpath
        import uuid
        from urllib.parse import quote

        import pyarrow as pa
        from pyarrow import fs

        arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for row in batch.to_pylist():
                area_dir = quote(row["area_id"], safe="").replace(".", "%2E")
                target_path = posixpath.join(base_path, area_dir, row["path"])
                temp_path = posixpath.join(
                    posixpath.dirname(target_path), f".draft-{uuid.uuid4().hex}"
                )
                arrow_fs.create_dir(posixpath.dirname(target_path))
                with arrow_fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(row["content"])
                arrow_fs.move(temp_path, target_path)
            yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})

    contents = files.select("area_id", "path", F.col("content").cast("binary"))
    return (
        contents.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def extract_path_metadata(documents: DataFrame, root: str, feed: Feed) -> DataFrame:
    """Replace ``uri`` with metadata columns parsed from it, such as the area and fetch time."""
    root_depth = len(
        re.findall("[^/]+", FileSystem(documents.sparkSession, root).qualify(root))
    )
    path = _percent_decode(F.col("uri"))
    relative_path = F.regexp_replace(path, f"^(?:[^/]+/+){{{root_depth}}}", "")
    area_dir = F.regexp_extract(relative_path, f"^([^/]+)/{feed.folder}/", 1)
    date_dir = F.regexp_extract(path, "^.*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    timestamp_str = F.regexp_extract(path, f"({STAMP_PATTERN})[^/]*$", 1)
    metadata_cols = {
        "area_id": _percent_decode(area_dir),
        "feed": F.lit(feed.name),
        "fetched_at": clock.parse_utc_timestamp(timestamp_str),
        "path": path,
        "filename": _percent_decode(relative_path),
        "fetch_date": date_dir.try_cast("date"),
    }
    return documents.withColumns(metadata_cols).drop("uri")


def _folders(root: str, feed: Feed) -> str:
    return f"{root.rstrip('/')}/{{{feed.folder},*/{feed.folder}}}"


def _list_feed_folders(spark: SparkSession, root: str, feed: Feed) -> list[str]:
    """List the parents of a feed's date directories, one per area."""
    file_system = FileSystem(spark, root)
    if not file_system.exists(root):
        raise FileNotFoundError(f"no raw folder tree at {root}")
    return file_system.glob(_folders(root, feed))


def _file_pattern(feed: Feed) -> str:
    return f"{feed.name}_*.json" if feed.is_static else "*.json"


def _file_options(feed: Feed) -> dict[str, str]:
    return {"pathGlobFilter": _file_pattern(feed), "recursiveFileLookup": "true"}


def _read_with_file_source(
    spark: SparkSession, paths: list[str], feed: Feed
) -> DataFrame:
    """Read with Spark's file source, which supports any storage but collects every file name."""
    return _with_uri(
        spark.read.options(**_file_options(feed)).load(
            paths, "binaryFile", _BINARY_FILE_SCHEMA
        )
    )


def _with_uri(files: DataFrame) -> DataFrame:
    return files.selectExpr("_metadata.file_path AS uri", "string(content) AS payload")


def _extract_documents(files: DataFrame) -> DataFrame:
    """Split files into one row per document, using the file URI and line index as ``fetch_id``.

    Only multiline files are parsed here. A malformed file that starts like pretty-printed JSON
    is treated as a single unparseable document rather than one per line.
    """
    text = F.ltrim("payload", F.lit(_BYTE_ORDER_MARK))
    trimmed_text = F.when(
        text.endswith("\n"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    trimmed_df = files.withColumn("payload", trimmed_text)
    multiline_payload = F.when(F.col("payload").contains("\n"), F.col("payload"))
    is_single_document = F.isnotnull("_value") | F.col("payload").rlike(
        r"\A\{\r?\n[ \t]"
    )
    lines = F.when(is_single_document, F.array("payload")).otherwise(
        F.split("payload", "\n")
    )
    parsed_df = with_parsed_json(
        trimmed_df, multiline_payload, "struct<data: struct<>>", "_value"
    )
    documents = parsed_df.select(
        "uri", F.posexplode_outer(lines).alias("line", "payload")
    )
    return documents.selectExpr("struct(uri, line) AS fetch_id", "uri", "payload")


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
