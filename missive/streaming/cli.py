"""Run one streaming job continuously, or until its input is consumed.

    python -m missive.streaming.cli JOB TABLES_DIR OUT_DIR CHECKPOINT_DIR \\
        [--every "1 minute" | --available-now] [--master local[8]]

Files landing in ``TABLES_DIR/<table>.parquet`` become micro-batches.  The
checkpoint folder holds source offsets and operator state, so stopping the
process and starting it again with the same folders resumes without losing
or repeating input.
"""

from __future__ import annotations

import argparse

from missive.session import build_session
from missive.streaming import jobs

STREAM_JOBS = {
    "word_count": jobs.word_count_job,
    "word_count_dedup": lambda s, t, o, c, **kw: jobs.word_count_job(s, t, o, c, dedup=True, **kw),
    "word_count_per_record": jobs.per_record_job,
    "windowed_word_count": jobs.windowed_job,
    "sliding_word_count": lambda s, t, o, c, **kw: jobs.windowed_job(
        s, t, o, c, "1 hour", "15 minutes", **kw),
    "top_words": jobs.top_words_job,
    "dedup_lines": jobs.dedup_lines_job,
    "late_lines": jobs.late_lines_job,
    "producer_sessions": jobs.sessions_job,
    "mail_ingest": jobs.ingest_job,
    "mail_count": jobs.mail_count_job,
    "reply_graph": jobs.reply_graph_job,
    "archive_parse": jobs.archive_parse_job,
    "unanswered_alerts": jobs.unanswered_alerts_job,
    "topic_labels": jobs.topic_labels_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(STREAM_JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("checkpoint_dir")
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--every", default="1 minute", help="micro-batch interval")
    group.add_argument("--available-now", action="store_true",
                       help="process what is there and stop")
    parser.add_argument("--model", help="folder of the saved topic model, for topic_labels")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"missive-stream-{args.job}", master=args.master)
    trigger = ({"available_now": True} if args.available_now
               else {"available_now": False, "processing_time": args.every})
    if args.model:
        trigger["model_path"] = args.model
    query = STREAM_JOBS[args.job](spark, args.tables_dir, args.out_dir, args.checkpoint_dir,
                                  **trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
