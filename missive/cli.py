"""Run one job over a folder of tables and write its result.

    python -m missive.cli JOB TABLES_DIR OUT_DIR [--master local[8]]

Tables are read from ``TABLES_DIR/<table>.parquet``.  The result is written
to OUT_DIR as parquet, with these exceptions:

* mail_count_text writes text lines.
* clean_mails is partitioned by sent_month (yyyy-MM, or ``other``).
* parse_archive writes accepted records to OUT_DIR/records and quarantined
  pieces to OUT_DIR/rejects.
* export_archive writes archive files to OUT_DIR/files, by list and month, and
  mails that the format can't hold to OUT_DIR/quarantine.
* complete_archive writes OUT_DIR/mails, and records that it can't use to
  OUT_DIR/quarantine.
* mail_topic_classifier writes OUT_DIR/mails and its model to OUT_DIR/model.
* upsert_mail_store merges into the store at OUT_DIR, which
  ``missive.operators.store.read_store`` reads.

On a cluster, set
``spark.checkpoint.dir`` to a shared folder; iterative and streaming jobs
keep their intermediate state there.
"""

from __future__ import annotations

import argparse

from missive.catalog import JOBS, TEXT_OUTPUT
from missive.functions.mail import month_folder
from missive.operators.complete_archive import write_complete_archive
from missive.operators.store import merge_into_store
from missive.plans.models import mail_topic_classifier
from missive.session import build_session
from missive.sources.archive import write_archive_files, write_parsed_archive
from missive.sources.sinks import write_table
from missive.sources.tables import ARCHIVE_FILES, MAIL_ARCHIVE, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"missive-{args.job}", master=args.master)
    if args.job == "parse_archive":
        # Accepted records and the quarantine table come from one parse.
        files = read_table(spark, args.tables_dir, ARCHIVE_FILES)
        write_parsed_archive(files, f"{args.out_dir}/records", f"{args.out_dir}/rejects")
        return
    if args.job == "export_archive":
        write_archive_files(read_table(spark, args.tables_dir, MAIL_ARCHIVE), f"{args.out_dir}/files", f"{args.out_dir}/quarantine")
        return
    if args.job == "complete_archive":
        files, mails = (read_table(spark, args.tables_dir, name) for name in (ARCHIVE_FILES, MAIL_ARCHIVE))
        write_complete_archive(files, mails, f"{args.out_dir}/mails", f"{args.out_dir}/quarantine")
        return
    if args.job == "upsert_mail_store":
        merge_into_store(spark, args.out_dir, read_table(spark, args.tables_dir, MAIL_ARCHIVE))
        return
    if args.job == "mail_topic_classifier":
        topics = mail_topic_classifier(spark, args.tables_dir, model_path=f"{args.out_dir}/model")
        write_table(topics, f"{args.out_dir}/mails")
        return
    result = JOBS[args.job](spark, args.tables_dir)
    if args.job in TEXT_OUTPUT:
        result.select(TEXT_OUTPUT[args.job]).write.mode("overwrite").text(args.out_dir)
    elif args.job == "clean_mails":
        write_table(result.withColumn("sent_month", month_folder()), args.out_dir, ["sent_month"])
    else:
        write_table(result, args.out_dir)


if __name__ == "__main__":
    main()
