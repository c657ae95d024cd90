"""Raw mail archives: records ended by '##//##', fields split by '#|#'.

The archive format has multi-character delimiters, no header, quoting or
escaping, and newlines inside fields.  Spark's CSV reader accepts only
one-character line separators, so archives are read either

* from a table of whole files (``archive_name``, ``list_id``, ``payload``),
  where every file is split into numbered pieces with built-in array
  functions (``split`` + ``posexplode``), or
* straight from files on disk with the text source and a custom line
  separator (``read_records``), which splits large files across tasks.

Pieces that are empty or only U+0000-U+0020 are blank and dropped; a
piece with fewer than six fields is malformed and goes to a quarantine
table; fields past the sixth are ignored.  Fields are kept verbatim.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.functions.mail import calendar_month, is_blank
from missive.sources.tables import RECORD_FIELDS

RECORD_SEP = "##//##"
FIELD_SEP = "#|#"


def _literal_regex(text: str) -> str:
    return re.escape(text)


def archive_pieces(files: DataFrame, payload: str = "payload",
                   keep: tuple[str, ...] = ("archive_name",),
                   record_sep: str = RECORD_SEP, field_sep: str = FIELD_SEP) -> DataFrame:
    """One row per piece of every file: record_no, raw, blank, fields, n_fields.

    record_no counts pieces from 1 in file order, blank ones included, so a
    record keeps its number whatever happens to its neighbours.
    """
    pieces = files.select(
        *keep,
        F.posexplode(F.split(F.col(payload), _literal_regex(record_sep), -1))
        .alias("pos", "raw"))
    fields = F.split(F.col("raw"), _literal_regex(field_sep), -1)
    return pieces.select(
        *keep,
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        "raw",
        is_blank("raw").alias("blank"),
        fields.alias("fields"),
        F.size(fields).cast("int").alias("n_fields"),
    )


def accepted_records(pieces: DataFrame, keep: tuple[str, ...] = ("archive_name",)) -> DataFrame:
    """Typed six-field records from the non-blank pieces with six or more fields."""
    n = len(RECORD_FIELDS)
    return (pieces.where(~F.col("blank") & (F.col("n_fields") >= n))
            .select(*keep, "record_no",
                    *[F.get(F.col("fields"), i).alias(name)
                      for i, name in enumerate(RECORD_FIELDS)]))


def rejected_records(pieces: DataFrame, keep: tuple[str, ...] = ("archive_name",)) -> DataFrame:
    """Non-blank pieces too short for the six-field schema, verbatim."""
    return (pieces.where(~F.col("blank") & (F.col("n_fields") < len(RECORD_FIELDS)))
            .select(*keep, "record_no", "n_fields", "raw"))


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Accepted mail records of a table of archive files."""
    return accepted_records(archive_pieces(files))


def archive_rejects(files: DataFrame) -> DataFrame:
    """Quarantined pieces of a table of archive files."""
    return rejected_records(archive_pieces(files))


def archive_file_report(files: DataFrame) -> DataFrame:
    """Per file: pieces and how many were blank, short, exact or long.

    Aggregated per file with a partial (map-side) aggregation, so a huge
    file is counted in parallel before its one result row is formed.
    """
    n = len(RECORD_FIELDS)
    pieces = archive_pieces(files, keep=("archive_name", "list_id"))
    kind_short = ~F.col("blank") & (F.col("n_fields") < n)
    kind_exact = ~F.col("blank") & (F.col("n_fields") == n)
    kind_long = ~F.col("blank") & (F.col("n_fields") > n)
    return (pieces.groupBy("archive_name", "list_id")
            .agg(F.count("*").alias("n_pieces"),
                 F.count_if(F.col("blank")).alias("n_blank"),
                 F.count_if(kind_short).alias("n_short"),
                 F.count_if(kind_exact).alias("n_exact"),
                 F.count_if(kind_long).alias("n_long")))


def read_records(spark: SparkSession, path: str, mask: str = "111111",
                 names: tuple[str, ...] = RECORD_FIELDS,
                 record_sep: str = RECORD_SEP, field_sep: str = FIELD_SEP,
                 on_malformed: str = "fail") -> DataFrame:
    """Read archive files (plain or gzip) from disk as typed records.

    ``mask`` picks fields by position ('1' keeps the field), like the
    positional field masks of the original jobs; the kept fields take their
    names from ``names``.  The text source splits on ``record_sep`` and can
    split one large plain file across many tasks.  Blank records (such as
    a newline after the last delimiter) are skipped.  A record with fewer
    fields than the mask needs raises (``on_malformed='fail'``) or is
    dropped (``'drop'``).
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    positions = [i for i, flag in enumerate(mask) if flag == "1"]
    lines = spark.read.option("lineSep", record_sep).text(path)
    lines = lines.where(~is_blank("value"))
    fields = F.split(F.col("value"), _literal_regex(field_sep), -1)
    need = max(positions) + 1
    rows = lines.select(fields.alias("fields"))
    if on_malformed == "drop":
        rows = rows.where(F.size("fields") >= need)
    else:
        # In a filter, as a column that a query doesn't use would be left out.
        short = F.raise_error(F.lit("archive record too short for mask")).cast("boolean")
        rows = rows.where(F.when(F.size("fields") >= need, F.lit(True)).otherwise(short))
    return rows.select(*[F.get(F.col("fields"), i).alias(names[i]) for i in positions])


def write_parsed_archive(files: DataFrame, records_path: str, rejects_path: str,
                         mode: str = "overwrite") -> None:
    """Parse a table of archive files once and write both outputs.

    Accepted records go to ``records_path`` as a mail table, malformed pieces
    to the quarantine table at ``rejects_path``.  The split pieces are
    persisted for the two writes so that each file is split only once.
    """
    pieces = archive_pieces(files).persist()
    try:
        accepted_records(pieces).write.mode(mode).parquet(records_path)
        rejected_records(pieces).write.mode(mode).parquet(rejects_path)
    finally:
        pieces.unpersist()


def archive_records(mails: DataFrame) -> DataFrame:
    """Add each mail's archive record, its month and whether it can be read back.

    A record can't be read back if a field holds a delimiter or forms one
    with its neighbour.  A null reply_to is written as the text ``null``, any
    other null as an empty field.
    """
    fields = F.array(*[F.coalesce(name, F.lit("null" if name == "reply_to" else "")) for name in RECORD_FIELDS])
    record = F.array_join(fields, FIELD_SEP)
    pieces = F.split(F.concat(record, F.lit(RECORD_SEP)), _literal_regex(RECORD_SEP), -1)
    readable = ((pieces == F.array(record, F.lit("")))
                & (F.split(record, _literal_regex(FIELD_SEP), -1) == fields))
    return mails.select("*", calendar_month("archived_at").alias("month"), record.alias("record"), readable.alias("readable"))


def exported_records(mails: DataFrame) -> DataFrame:
    """The archive records that can be read back, with list and month."""
    return archive_records(mails).where("readable").select("message_id", "list_id", "month", "record")


def write_archive_files(mails: DataFrame, files_path: str, quarantine_path: str) -> None:
    """Write mails as archive files in a folder for each list and month.

    Mails that the format can't hold go to the table at ``quarantine_path``.
    """
    records = archive_records(mails)
    (records.where("readable").select("list_id", "month", F.col("record").alias("value"))
     .write.mode("overwrite").option("lineSep", RECORD_SEP).partitionBy("list_id", "month").text(files_path))
    records.where("NOT readable").select(*mails.columns).write.mode("overwrite").parquet(quarantine_path)
