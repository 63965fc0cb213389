"""Rolling text archive of event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

GIB = 1 << 30


def max_records_for(part_bytes: int = GIB, row_bytes: int = 128) -> int:
    """Rows per part file that keep a file near ``part_bytes``; Spark rolls
    files by row count, so the byte limit becomes a row estimate."""
    return max(1, part_bytes // row_bytes)


def write_text_archive(lines: DataFrame, path: str, part_bytes: int = GIB,
                       row_bytes: int = 128, mode: str = "errorifexists") -> None:
    """Write one UTF-8 line per row (single string column) into part files.

    The write commits atomically: readers see only finished part files.
    """
    (lines.write.mode(mode).option("maxRecordsPerFile", max_records_for(part_bytes, row_bytes))
     .option("lineSep", "\n").text(path))


def archive_stream(lines: DataFrame, path: str, checkpoint: str,
                   roll_interval: str = "15 minutes", part_bytes: int = GIB,
                   row_bytes: int = 128, available_now: bool = False):
    """Continuously archive a stream of lines.

    Every trigger closes its part files, so a file is open at most one
    trigger interval (15 minutes by default) and an idle stream opens no
    file; the size limit becomes a row count per file. The file sink's
    commit log makes only finished files visible and lets a restarted
    query resume without partial or repeated rows.
    """
    writer = (lines.writeStream.format("text").option("path", path)
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records_for(part_bytes, row_bytes)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=roll_interval)
    return writer.start()
