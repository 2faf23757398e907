"""Job input locations and their batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtone.sources.files import Folder
from crowdtone.sources.schemas import INPUT_SCHEMAS, LINES_SCHEMA
from crowdtone.sources.table import is_table, read_table

WORD_LISTS = (
    "emotion_lines",
    "hashtag_lines",
    "phrase_lines",
    "affect_lines",
    "stopword_lines",
)
TEXT_SUFFIXES = (".txt", ".tsv", ".csv")

# Job outputs that downstream jobs can read instead of recomputing them.
STORED_INPUTS = ("lexicons", "rated_posts", "result_log")


@dataclass(frozen=True)
class Locations:
    """Input locations for a job.

    Table NAME is read from ``folder/NAME.parquet``, a file or a folder of files. Word lists can be stored in a
    separate folder, and each may also be a text file such as ``affect_lines.csv``. ``paths`` overrides
    individual input paths by table name, or supplies one of ``STORED_INPUTS``. ``post_format`` is the
    file format of ``posts`` and ``feed_lines``.

    ``streams`` lets streaming jobs replace the file source for ``posts`` or ``feed_lines`` with a streaming
    DataFrame from any source, such as a message queue. Missing columns are filled with nulls.
    """

    folder: str
    word_lists: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    post_format: str = "parquet"
    streams: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = {*self.paths, *self.streams} - {*INPUT_SCHEMAS, *STORED_INPUTS}
        if unknown:
            raise ValueError(f"Unknown inputs: {', '.join(sorted(unknown))}")


DataLocation = Locations | str


class Inputs:
    """Reader for the input tables specified by a ``Locations`` object or a folder path."""

    def __init__(self, spark: SparkSession, data: DataLocation):
        self.spark = spark
        self.locations = data if isinstance(data, Locations) else Locations(str(data))

    def table(self, name: str, files: list[str] | None = None) -> DataFrame:
        """Read an input table with its declared schema, optionally restricted to ``files``."""
        if name in WORD_LISTS:
            return read_lines(self.spark, self._word_list_path(name))
        paths = self._path(name) if files is None else files
        return self.spark.read.load(paths, self._format(name), INPUT_SCHEMAS[name])

    def files(self, name: str) -> DataFrame:
        """List an input table's files as ``(path, length, modificationTime)`` without opening them."""
        return self.spark.read.load(self._path(name), "binaryFile").select(
            "path", "length", "modificationTime"
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return the caller-supplied stream if any, otherwise stream the table's existing files and then new ones."""
        if name in self.locations.streams:
            return self.locations.streams[name].to(
                StructType.fromDDL(INPUT_SCHEMAS[name])
            )
        path = self._path(name)
        if Folder(self.spark, path).is_file():
            # The streaming file source accepts a directory or a glob, but not a single file path.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        # By default Spark silently skips a file that is over a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d"}
        if max_files_per_trigger:
            options["maxFilesPerTrigger"] = str(max_files_per_trigger)
        return self.spark.readStream.load(
            path, self._format(name), INPUT_SCHEMAS[name], **options
        )

    def _format(self, name: str) -> str:
        return (
            self.locations.post_format if name in ("posts", "feed_lines") else "parquet"
        )

    def _path(self, name: str) -> str:
        return (
            self.locations.paths.get(name)
            or f"{self.locations.folder}/{name}.{self._format(name)}"
        )

    def _word_list_path(self, name: str) -> str:
        if name in self.locations.paths:
            return self.locations.paths[name]
        folder = Folder(self.spark, self.locations.word_lists or self.locations.folder)
        for suffix in (".parquet", *TEXT_SUFFIXES):
            if folder.exists(name + suffix):
                return f"{folder.path}/{name}{suffix}"
        raise FileNotFoundError(f"{folder.path} has no word list named {name}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list as ``(line_no, raw_line)`` from a text file, Parquet files or a job's stored table.

    A stored table may also provide a parsed ``fields`` column, whose values can contain the delimiter.
    """
    if path.endswith(TEXT_SUFFIXES):
        return read_text_lines(spark, path)
    if not path.endswith(".parquet") and is_table(spark, path):
        df = read_table(spark, path)
        return df.select(
            *[name for name in ("line_no", "raw_line", "fields") if name in df.columns]
        )
    return spark.read.load(path, "parquet", LINES_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file with LF or CRLF line endings, numbering the lines from 1.

    Lines are numbered within each input split and then offset by the line count of the preceding splits,
    so no task has to hold the whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("raw_line"),
    )
    split_counts = lines.groupBy("split").count()
    offset = F.sum("count").over(Window.orderBy("split")) - F.col("count")
    split_line_no = F.row_number().over(
        Window.partitionBy("split").orderBy("read_order")
    )
    return (
        lines.withColumn("in_split", split_line_no)
        .join(split_counts.select("split", offset.alias("offset")), "split")
        .select((F.col("offset") + F.col("in_split")).alias("line_no"), "raw_line")
    )
