"""Read and write folders containing one UTF-8 text file, ``<station>data.txt``, per station."""

import codecs
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    substring_index,
    url_decode,
    when,
)

from gaugebook.functions.station_text import split_lines
from gaugebook.operators.joins import lookup_join
from gaugebook.storage.filesystem import (
    glob_exists,
    create_marker,
    escape_glob,
    resolve_uri,
)
from gaugebook.workspace import materialize, materialize_as_parquet

FILE_SUFFIX = "data.txt"
MAX_WHOLE_FILE_BYTES = 32 * 2**20


def read_station_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all station files, including empty ones, as downloads: ``station, text, error``."""
    raw_df = _scan(spark, folder, whole_files=True)
    texts_df = raw_df.select(
        _parse_station_name(col("_metadata.file_name")), col("value").alias("text")
    )
    # Spark lists empty files but does not read them. Selecting only file names opens no files.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(raw_df.inputFiles(), pa.string())})
    )
    non_empty_df = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter=f"*{FILE_SUFFIX}"
    )
    empty_df = paths_df.select(
        _parse_station_name(substring_index("path", "/", -1))
    ).subtract(non_empty_df.select(_parse_station_name(col("_metadata.file_name"))))
    files_df = texts_df.unionByName(empty_df.withColumn("text", lit("")))
    return files_df.withColumn("error", lit(None).cast("string"))


def read_station_lines(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read station files of any size as ``station, line_no, line``, with 1-based line numbers.

    Files up to ``max_whole_file_bytes`` are read whole, so numbering their lines needs no shuffle.
    Larger files are read in parallel blocks, with the same result.
    """
    is_large = col("_metadata.file_size") > max_whole_file_bytes
    station = _parse_station_name(col("_metadata.file_name"))
    lines_df = (
        _scan(spark, folder, whole_files=True)
        .filter(~is_large)
        .select(station, "value")
        .select("station", posexplode(split_lines(col("value"))).alias("index", "line"))
        .selectExpr("station", "index + 1L AS line_no", "line")
    )
    large_files_df = _scan(spark, folder, whole_files=False).filter(is_large)
    if large_files_df.isEmpty():
        return lines_df
    block = col("_metadata.file_block_start").alias("block")
    path = col("_metadata.file_path").alias("path")
    return lines_df.unionByName(
        _number_lines(large_files_df.select(station, block, path, "value"))
    )


def _scan(spark: SparkSession, folder: str, whole_files: bool) -> DataFrame:
    pattern = f"*{FILE_SUFFIX}"
    return spark.read.text(
        escape_glob(folder), wholetext=whole_files, pathGlobFilter=pattern
    )


def _number_lines(raw_df: DataFrame) -> DataFrame:
    """Number each line by its position in its block plus the line count of preceding blocks.

    Spark's line reader strips the byte order mark (BOM), so it is restored from each file's first
    bytes.
    """

    @arrow_udf("string")
    def read_bom_udf(paths: pa.Array) -> pa.Array:
        def read_bom(uri: str) -> str:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            with filesystem.open_input_file(path) as file:
                return (
                    "\ufeff"
                    if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
                    else ""
                )

        return pa.array(
            [path and read_bom(path) for path in paths.to_pylist()], pa.string()
        )

    lines_df = materialize_as_parquet(
        raw_df.withColumn("place", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("station").orderBy("block")
    )
    blocks_df = (
        lines_df.groupBy("station", "block", "path")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "station",
            "block",
            (cumulative_lines - col("last_place")).alias("offset"),
            read_bom_udf(when(col("block") == 0, col("path"))).alias("mark"),
        )
    )
    return lookup_join(
        lines_df.drop("path"), materialize(blocks_df), ["station", "block"]
    ).selectExpr(
        "station",
        "place + offset AS line_no",
        "if(line_no = 1, mark || value, value) AS line",
    )


def _parse_station_name(file_name: Column) -> Column:
    """Extract the station from a file name, which Spark reports percent-encoded."""
    decoded_name = url_decode(replace(file_name, lit("+"), lit("%2B")))
    return left(decoded_name, length(decoded_name) - len(FILE_SUFFIX)).alias("station")


def write_station_folder(texts_df: DataFrame, folder: str) -> int:
    """Write the text of each ``(station, text)`` row verbatim to a file and return the file count.

    Executors write the files, so ``folder`` must be on shared storage. It must not already contain
    station files. Each file is written to a temporary path and renamed once complete, so retried
    and interrupted tasks are safe.
    """
    if glob_exists(texts_df.sparkSession, f"{escape_glob(folder)}/*{FILE_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds station files")
    folder_uri = resolve_uri(texts_df.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        filesystem.create_dir(root)
        temp_path = f"{root}/_writing-{uuid.uuid4().hex}"
        for batch in batches:
            for file_name, text in zip(batch["name"].to_pylist(), batch["text"]):
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch([[batch.num_rows]], names=["files"])

    station = col("station")
    file_name = when(
        station.rlike(r"\A[^_./:][^/:]*\z"), concat(station, lit(FILE_SUFFIX))
    )
    invalid_name_error = raise_error(
        concat(lit("Not usable as a file name: "), station)
    )
    counts_df = texts_df.select(
        file_name.otherwise(invalid_name_error).alias("name"), "text"
    ).mapInArrow(write_partition, "files bigint")
    file_count = counts_df.agg(F.sum("files")).first()[0] or 0
    create_marker(texts_df.sparkSession, f"{folder}/_SUCCESS")
    return file_count
