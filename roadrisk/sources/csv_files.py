"""Read and write reports in CSV format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk import schemas

HEADER = ",".join(schemas.REPORT_COLUMNS)

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV parser fails on lines with too many fields, so long lines are truncated to the
# report fields before parsing.
_MAX_FIELDS = 20_000
_REPORT_FIELDS_PATTERN = r'^(?:(?:"[^"]*+")*+[^,]*+,?){7}'

# Multiline CSV files are not splittable and are read by a single task, so cap the rows per file.
_ROWS_PER_FILE = 2_000_000

# File extensions that Spark recognises as compressed.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def write_reports_csv(reports: DataFrame, path: str) -> None:
    """Write only the seven report columns as CSV with a header, overwriting existing output."""
    writer = reports.select(schemas.REPORT_COLUMNS).write.mode("overwrite")
    writer.options(header=True, maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        path
    )


def read_reports_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files that each start with a header. Malformed fields become null.

    Pass `multiline=False` if no field contains a line break, so Spark can split large files.
    """
    reader = spark.read.schema(schemas.REPORT_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(path, header=True, mode="PERMISSIVE", multiLine=multiline)


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column into the seven report fields, skipping headers and blank lines.

    Empty, missing and malformed fields become null, and extra fields are ignored.
    """
    line = F.col("line")
    other_columns = [name for name in lines.columns if name != "line"]
    records = lines.filter((F.trim(line) != "") & (line != HEADER))
    truncated_line = F.regexp_extract(line, _REPORT_FIELDS_PATTERN, 0)
    csv_line = F.when(F.octet_length(line) < _MAX_FIELDS, line).otherwise(
        truncated_line
    )
    return records.select(
        *other_columns,
        F.inline(F.array(F.from_csv(csv_line, schemas.REPORT_SCHEMA, _CSV_OPTIONS))),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as plain text files, overwriting existing output."""
    lines.select("line").write.mode("overwrite").text(path)


def read_malformed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files line by line, so an unbalanced quote cannot corrupt subsequent records.

    Headers may be missing or repeated, as in split or concatenated files. A corrupt compressed
    file is read up to the point where decompression fails, and Spark logs that it skipped the
    rest. Uncompressed files cannot be corrupted this way, so read errors still fail the job.
    """

    def read_lines(compressed: bool) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=compressed
        )
        is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
        return reader.text(path).filter(is_compressed == compressed).toDF("line")

    return parse_report_lines(
        read_lines(compressed=False).union(read_lines(compressed=True))
    )
