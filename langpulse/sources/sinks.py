"""Writers for reports and extracts.

Writers refuse to replace an existing output folder unless the caller asks
for another save mode, so a report run never deletes earlier results.

Long results are written in parallel as part files.  Wide reports and JSON
record arrays are written as one file in report order; they have one row per
axis point (at most a year of days), so one writer task is bounded work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.sources.readers import CSV_QUOTING

# Spark's CSV writer trims fields unless told not to; padded values must survive.
CSV_WRITE = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
             "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False, **CSV_QUOTING}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV part files, written in parallel."""
    df.write.mode(mode).options(**CSV_WRITE).csv(path)


def write_report_csv(df: DataFrame, path: str, order: Sequence[str | Column] = (),
                     mode: str = "errorifexists") -> None:
    """One CSV file with a header, rows in report order."""
    single = df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.write.mode(mode).options(**CSV_WRITE).csv(path)


def tuple_lines(long: DataFrame, bucket: str, quoted_bucket: bool,
                bucket_text: Column | None = None) -> DataFrame:
    """``((bucket, 'language'), n)`` text lines of a long report."""
    text = bucket_text if bucket_text is not None else F.col(bucket).cast("string")
    key = F.concat(F.lit("'"), text, F.lit("'")) if quoted_bucket else text
    line = F.concat(F.lit("(("), key, F.lit(", '"), F.col("language"), F.lit("'), "),
                    F.col("n").cast("string"), F.lit(")"))
    return long.select(line.alias("value"))


def write_tuple_text(long: DataFrame, path: str, bucket: str, quoted_bucket: bool,
                     bucket_text: Column | None = None, mode: str = "errorifexists") -> None:
    """Long counts as text part files, one ``((bucket, 'language'), n)`` line per row."""
    tuple_lines(long, bucket, quoted_bucket, bucket_text).write.mode(mode).text(path)


def json_record(columns: Sequence[str]) -> Column:
    """One JSON object of the named columns, keys in order, languages under their own names."""
    names = {rules.column_name(v): v for v in rules.TRACKED_LANGUAGES}
    fields = [F.col(f"`{c}`").alias(names.get(c, c)) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_array(records: DataFrame, position: str = "position", record: str = "record") -> DataFrame:
    """All records as one JSON array text, in ``position`` order (a single bounded row)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(position), F.col(record))))
    return records.agg(
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x[record]), ","),
                 F.lit("]")).alias("value"))


def write_json_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON file holding the array of ``records`` (``position``, ``record``)."""
    json_array(records).coalesce(1).write.mode(mode).text(path)
