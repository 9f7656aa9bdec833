"""Event CSV files with a header, on any Hadoop-compatible path.

Quotes in a field are doubled and a backslash is an ordinary character, as in the landed
files. What ``write_events_csv`` writes, ``read_events_csv`` gives back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.sources.tables import EVENT_SCHEMA

FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# What an empty field is read as before it becomes null; a pair of quotes stays empty text.
# Unicode keeps this character out of texts.
NO_VALUE = "\uffff"
# Instants in UTC with all their digits, whatever the session's time zone.
WRITTEN_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
LANDED_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss z"}


def read_events_csv(spark: SparkSession, path: str, schema=None, infer: bool = False,
                    written: bool = False) -> DataFrame:
    """Read headered event CSV files.

    By default the nine-column event schema is applied by position, so a
    malformed value becomes null instead of turning its whole column into text.
    ``infer=True`` lets Spark infer column types from the data instead, at the
    cost of an extra pass over the files. ``written=True`` reads files of
    ``write_events_csv``, whose fields may hold line breaks.
    """
    reader = spark.read.options(**FORMAT).option("mode", "PERMISSIVE")
    if infer:
        return reader.option("inferSchema", True).csv(path)
    times = WRITTEN_TIMES if written else LANDED_TIMES
    return reader.schema(schema or EVENT_SCHEMA).options(**times, multiLine=written, nullValue=NO_VALUE).csv(path)


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write events as CSV files that each start with a header line.

    Null is an empty field and empty text a pair of quotes. A file with line breaks in its
    fields is read in one piece, so the writer keeps files to a million rows.
    """
    (events.write.options(**FORMAT, **WRITTEN_TIMES, emptyValue='""', nullValue="")
     .option("maxRecordsPerFile", 1_000_000).csv(path))
