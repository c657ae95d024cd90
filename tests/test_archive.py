"""Framing of delimited archives, from disk and from a table of files.

All records, ids and addresses here are made up for the test.
"""

import os

import pytest

from missive.operators.complete_archive import write_complete_archive
from missive.sources.archive import (archive_file_report, archive_rejects, parse_archive_files,
                                     read_records)


def _write(tmp_path, name, text):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def _six(i, body="b"):
    return "#|#".join([f"id{i}", "2015-01-01-00:00:00", f"u{i}@x", "subj", body, "null"])


@pytest.mark.parametrize("tail", ["", "##//##", "##//##\n"])
def test_final_delimiter_variants(spark, tmp_path, tail):
    path = _write(tmp_path, "a.archive", "##//##".join(_six(i) for i in range(3)) + tail)
    assert [r.message_id for r in read_records(spark, path).collect()] == ["id0", "id1", "id2"]


def test_field_ending_in_hash_and_quotes_and_newlines(spark, tmp_path):
    rec = "#|#".join(["id", "2015-01-01", "a@x", "C#", 'say "hi"\nnext line\r\n', "null"])
    path = _write(tmp_path, "b.archive", rec + "##//##")
    row = read_records(spark, path).first()
    assert row.subject == "C#" and row.body == 'say "hi"\nnext line\r\n'


def test_short_record_fails_or_drops(spark, tmp_path):
    path = _write(tmp_path, "c.archive", "x#|#2015-01-01#|#a@x##//##" + _six(1) + "##//##")
    assert read_records(spark, path, mask="011").count() == 2
    assert read_records(spark, path, mask="101001", on_malformed="drop").count() == 1
    with pytest.raises(Exception):
        read_records(spark, path, mask="101001").collect()


def test_seven_fields_keep_first_six(spark, tmp_path):
    path = _write(tmp_path, "d.archive", _six(1) + "#|#extra##//##")
    row = read_records(spark, path).first()
    assert row.reply_to == "null"


def test_many_input_splits(spark, tmp_path):
    text = "##//##".join(_six(i, body="x" * 200) for i in range(2000)) + "##//##"
    path = _write(tmp_path, "e.archive", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = read_records(spark, path)
        assert df.rdd.getNumPartitions() > 5
        assert sorted(r.message_id for r in df.collect()) == sorted(f"id{i}" for i in range(2000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_table_of_files(spark):
    files = spark.createDataFrame([
        ("f1", 101, _six(1) + "##//##\n##//##" + "a#|#b#|#c" + "##//##" + _six(2) + "#|#x"),
        ("f2", 102, "\n" + _six(3) + "##//##"),
        ("f3", 103, ""),
    ], "archive_name string, list_id long, payload string")
    parsed = sorted((r.archive_name, r.record_no, r.message_id) for r in parse_archive_files(files).collect())
    assert parsed == [("f1", 1, "id1"), ("f1", 4, "id2"), ("f2", 1, "\nid3")]
    rejects = [(r.archive_name, r.record_no, r.n_fields, r.raw) for r in archive_rejects(files).collect()]
    assert rejects == [("f1", 3, 3, "a#|#b#|#c")]
    report = {r.archive_name: tuple(r)[2:] for r in archive_file_report(files).collect()}
    assert report == {"f1": (4, 1, 1, 1, 1), "f2": (2, 1, 0, 1, 0), "f3": (1, 1, 0, 0, 0)}


def test_write_parsed_archive_splits_outputs(spark, tmp_path):
    from missive.sources.archive import write_parsed_archive

    files = spark.createDataFrame([("f1", 101, _six(1) + "##//##a#|#b##//##" + _six(2))],
                                  "archive_name string, list_id long, payload string")
    write_parsed_archive(files, str(tmp_path / "records"), str(tmp_path / "rejects"))
    records = spark.read.parquet(str(tmp_path / "records"))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert sorted(r.record_no for r in records.collect()) == [1, 3]
    assert [(r.record_no, r.n_fields) for r in rejects.collect()] == [(2, 2)]


def test_complete_archive(spark, tmp_path):
    new = lambda name, body, reply="null": "#|#".join([name, "2015-01-01", "a@x", "s", body, reply])
    files = [("b", 2, "##//##".join([new("m1", "late"), new("m2", "file"), new(" \n", "no id"), "short#|#record", "\n"])),
             ("a", 1, "##//##\n".join([new("m1", "early", "\nm2 "), new("m1", "again")])), ("c", 3, None)]
    stored = [("m2", "old", 1), ("m2", "new", 2), ("m3", "table", 1)]
    files = spark.createDataFrame(files, "archive_name string, list_id long, payload string")
    mails = spark.createDataFrame(stored, "message_id string, body string, day int").selectExpr(
        "message_id", "'' AS sent_at", "'b@x' AS sender", "string(null) AS subject", "body", "' m1' AS reply_to", "9L AS list_id",
        "CAST(make_date(2015, 1, day) AS timestamp_ntz) AS archived_at")
    write_complete_archive(files, mails, str(tmp_path / "all"), str(tmp_path / "quarantine"))
    rows = spark.read.parquet(str(tmp_path / "all")).collect()
    assert sorted((r.message_id, r.body, r.reply_to, r.list_id, r.archived_at is None, r.source) for r in rows) == [
        ("m1", "early", "m2", 1, True, "file"), ("m2", "new", " m1", 9, False, "table"), ("m3", "table", " m1", 9, False, "table")]
    assert sorted((r.archive_name, r.record_no) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [("b", 3), ("b", 4)]
