"""Read and write NDJSON dumps as rows of `file_name` and `line`.

A dump is a single UTF-8 file, or a `dump=<name>` directory of part files written in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.operators.decoding import decode_comment_lines, is_accepted
from keymood.schemas import COMMENT_FIELDS
from keymood.sources.folders import FILES_OF_ANY_AGE, Folder

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_dump_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return _with_file_name(spark.read.options(**_TEXT_OPTIONS).text(input_dir))


def stream_dump_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from all existing and new files in `input_dir`, regardless of file age."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _with_file_name(
        spark.readStream.options(
            **_TEXT_OPTIONS, **FILES_OF_ANY_AGE, **rate_limit
        ).text(input_dir)
    )


def read_ndjson(spark: SparkSession, input_dir: str, strict: bool = True) -> DataFrame:
    """Parse a directory of dumps into typed comments. Invalid lines fail the job, or are skipped if not `strict`."""
    return (
        decode_comment_lines(read_dump_lines(spark, input_dir), strict)
        .filter(is_accepted())
        .select(*COMMENT_FIELDS)
    )


def write_dump_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Restore archived lines as dumps in `output_dir`. No-op if the directory already exists."""
    dumps_df = lines_df.select(F.url_encode("file_name").alias("dump"), "line")
    Folder(lines_df.sparkSession, output_dir).create_once(
        dumps_df.write.partitionBy("dump").text
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        _parse_dump_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("line"),
    )


def _parse_dump_name(path: Column) -> Column:
    partition_value = F.regexp_extract(path, "/dump=([^/]+)/[^/]+$", 1)
    file_name = F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    return (
        F.when(partition_value == "", F.url_decode(file_name)).when(
            partition_value == "__HIVE_DEFAULT_PARTITION__", ""
        )
        # The name is encoded three times: by `write_dump_lines`, as a partition value, and as part of a URI.
        .otherwise(F.url_decode(F.url_decode(F.url_decode(partition_value))))
    )
