"""Read incoming CSV files line by line so that a malformed line cannot corrupt adjacent records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    substr,
    url_decode,
    url_encode,
)

from starlot.sources.folders import FILE_STREAM_OPTIONS
from starlot.sources.scratch import stage

# An embedded line break would split a record, and readers strip a file's leading byte order mark.
_UNSAFE_TEXT_PATTERN = r"[\r\n]|\A\x{FEFF}"
# Stops partition type inference from reading an empty or numeric file name as null or a number.
_FOLDER_PREFIX = "file-"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name` and `line_text` for each line of the text files at `path`."""
    return _with_file_name(spark.read.text(path))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as `read_lines`."""
    return _with_file_name(spark.readStream.options(**FILE_STREAM_OPTIONS).text(folder))


def restore_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame of numbered lines as CRLF text files and read the lines back.

    Each `file_name` gets a subfolder with one part file per task that holds its lines, which
    avoids a shuffle. The rare lines that cannot round-trip through a text file are staged
    separately, so the result contains exactly the input lines.
    """
    is_unsafe = col("line_text").rlike(_UNSAFE_TEXT_PATTERN)
    (
        lines_df.filter(~is_unsafe)
        .withColumn("delivery", concat(lit(_FOLDER_PREFIX), url_encode("file_name")))
        .sortWithinPartitions("delivery", "line_no")
        .select("delivery", "line_text")
        .write.partitionBy("delivery")
        .text(folder, lineSep="\r\n")
    )
    unsafe_df = stage(lines_df.filter(is_unsafe).select("file_name", "line_text"))
    restored_df = lines_df.sparkSession.read.text(folder)
    if "delivery" not in restored_df.columns:
        return unsafe_df
    file_name = url_decode(substr("delivery", lit(len(_FOLDER_PREFIX) + 1)))
    return unsafe_df.union(restored_df.select(file_name, "value"))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    # The file name is URI-encoded, so escape literal plus signs to avoid decoding them as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(file_name.alias("file_name"), col("value").alias("line_text"))
