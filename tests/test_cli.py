"""The command-line runner writes each kind of output."""

import os
import re

from missive.cli import main
from missive.operators.models import load_topic_model
from missive.operators.store import read_store, store_rows
from missive.sources.archive import read_records


def test_cli_outputs(spark, small, tmp_path):
    main(["mail_count_text", small, str(tmp_path / "text")])
    lines = spark.read.text(str(tmp_path / "text")).collect()
    assert lines and all(r.value.startswith("(") and r.value.endswith(")") for r in lines)
    main(["parse_archive", small, str(tmp_path / "archive")])
    records = spark.read.parquet(str(tmp_path / "archive" / "records"))
    assert records.columns[:2] == ["archive_name", "record_no"] and records.count() > 0
    spark.read.parquet(str(tmp_path / "archive" / "rejects")).count()
    main(["clean_mails", small, str(tmp_path / "clean")])
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert "month" in clean.columns
    assert clean.count() == spark.read.parquet(f"{small}/mail_archive.parquet").count()
    folders = [name.partition("=")[2] for name in os.listdir(tmp_path / "clean") if "=" in name]
    assert len(folders) > 12 and all(re.fullmatch(r"\d{4}-\d\d|other", name) for name in folders)


def test_cli_merges_into_a_store(spark, small, odd, tmp_path):
    store = str(tmp_path / "store")
    main(["upsert_mail_store", odd, store])
    os.makedirs(f"{store}/_temporary/0/task")  # what an interrupted merge leaves behind
    main(["upsert_mail_store", small, store])
    main(["upsert_mail_store", small, store])
    both = [spark.read.parquet(f"{folder}/mail_archive.parquet") for folder in (small, odd)]
    want = store_rows(both[0].unionByName(both[1]))
    got = read_store(spark, store)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_cli_saves_the_topic_model(spark, small, tmp_path):
    main(["mail_topic_classifier", small, str(tmp_path / "topics")])
    assert spark.read.parquet(str(tmp_path / "topics" / "mails")).count() > 0
    assert load_topic_model(str(tmp_path / "topics" / "model")).stages


def test_cli_exports_archive_files(spark, small, tmp_path):
    main(["export_archive", small, str(tmp_path / "export")])
    records = read_records(spark, str(tmp_path / "export" / "files" / "*" / "*"))
    held_back = spark.read.parquet(str(tmp_path / "export" / "quarantine"))
    assert records.count() > 0
    assert records.count() + held_back.count() == spark.read.parquet(f"{small}/mail_archive.parquet").count()


def test_cli_completes_the_archive(spark, small, tmp_path):
    main(["complete_archive", small, str(tmp_path / "all")])
    mails = spark.read.parquet(str(tmp_path / "all" / "mails"))
    assert mails.columns[-1] == "source" and {r.source for r in mails.select("source").distinct().collect()} == {"file", "table"}
    assert spark.read.parquet(str(tmp_path / "all" / "quarantine")).columns == ["archive_name", "record_no", "n_fields", "raw"]
