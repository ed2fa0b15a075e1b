"""Ingest CSV files as they arrive in a landing folder, appending clean records to a table.

The stream reads new files from the landing folder (a fixed number per
micro-batch), parses their lines under a declared schema exactly as the batch
reader does (headers and blank lines skipped, malformed records dropped) and
appends the records to a Parquet table.

Progress lives in the checkpoint folder: the file source logs which files each
batch took, and the Parquet sink commits each batch's files in its own log, so
a stop and restart resumes with the next unread file and never writes a batch
twice. Readers of the table see only committed batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowcraft.sources.csv_lines import parse_csv_lines


def csv_file_stream(spark: SparkSession, landing: str, schema: StructType, header: Sequence[str],
                    *, files_per_batch: int = 1, header_ignore_case: bool = False) -> DataFrame:
    """Clean records of the CSV files arriving under ``landing`` (a folder or glob)."""
    lines = (spark.readStream.format("text")
             .option("maxFilesPerTrigger", str(files_per_batch))
             .option("lineSep", "\n")
             .load(landing))
    return parse_csv_lines(lines, schema, line_col="value", header=header,
                           header_ignore_case=header_ignore_case, mode="drop_malformed")


def start_csv_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     schema: StructType, header: Sequence[str], *, files_per_batch: int = 1,
                     available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start appending the clean records of arriving files to the Parquet table at ``output``.

    With ``available_now`` the query processes every file present at start, in
    batches of ``files_per_batch`` files, and stops; otherwise it keeps polling.
    """
    records = csv_file_stream(spark, landing, schema, header, files_per_batch=files_per_batch)
    writer = (records.writeStream.format("parquet")
              .option("path", output)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_table(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The records committed to the ingest table so far."""
    return spark.read.schema(schema).parquet(output)
