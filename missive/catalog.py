"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from missive.plans import activity, archive, labels, models, people, replies, terms, text, threads
from missive.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Monthly activity
    "mail_count": activity.mail_count,
    "mail_count_text": activity.mail_count_text,
    "mail_count_folded": activity.mail_count_folded,
    "clean_mails": activity.clean_mails,
    "top_senders_per_month": activity.top_senders_per_month,
    "address_case_variants": activity.address_case_variants,
    "cross_list_senders": activity.cross_list_senders,
    "hourly_mail_histogram": activity.hourly_mail_histogram,
    "mail_size_stats": activity.mail_size_stats,
    "monthly_list_activity": activity.monthly_list_activity,
    "sender_activity_span": activity.sender_activity_span,
    "new_senders_per_month": activity.new_senders_per_month,
    "sender_retention": activity.sender_retention,
    "approx_distinct_senders": activity.approx_distinct_senders,
    "mail_send_times": activity.mail_send_times,
    "activity_report": activity.activity_report,
    "build_outages": activity.build_outages,
    "sender_identities": people.sender_identities,
    "public_archive": people.public_archive,
    # Reply graph
    "reply_graph": replies.reply_graph,
    "reply_graph_all": replies.reply_graph_all,
    "reply_graph_monthly": replies.reply_graph_monthly,
    "reply_degrees": replies.reply_degrees,
    "reply_graph_by_list": replies.reply_graph_by_list,
    "mutual_repliers": replies.mutual_repliers,
    "reply_latency": replies.reply_latency,
    "reply_latency_by_month": replies.reply_latency_by_month,
    "approx_reply_latency_quantiles": replies.approx_reply_latency_quantiles,
    "orphan_replies": replies.orphan_replies,
    "reply_components": replies.reply_components,
    "address_pagerank": replies.address_pagerank,
    "reply_triangles": replies.reply_triangles,
    "reply_communities": replies.reply_communities,
    "reply_cores": replies.reply_cores,
    # Threads, versions and duplicates
    "upsert_mail_store": threads.upsert_mail_store,
    "thread_roots": threads.thread_roots,
    "thread_stats": threads.thread_stats,
    "top_threads": threads.top_threads,
    "unanswered_threads": threads.unanswered_threads,
    "response_rate_by_month": threads.response_rate_by_month,
    "sender_response_rate": threads.sender_response_rate,
    "thread_participants_per_month": threads.thread_participants_per_month,
    "duplicate_message_ids": threads.duplicate_message_ids,
    "list_response_times": threads.list_response_times,
    "rejoin_threads": threads.rejoin_threads,
    "thread_reading_order": threads.thread_reading_order,
    "quote_sources": threads.quote_sources,
    "peak_open_threads": threads.peak_open_threads,
    "vote_turnout": threads.vote_turnout,
    "issue_discussions": threads.issue_discussions,
    "answerer_suggestions": threads.answerer_suggestions,
    "exact_duplicate_bodies": threads.exact_duplicate_bodies,
    # Terms
    "tf_idf": terms.tf_idf,
    "mail_terms": terms.mail_terms,
    "document_frequency": terms.document_frequency,
    "term_index": terms.term_index,
    "term_postings": terms.term_postings,
    "search_mails": terms.search_mails,
    "top_terms_per_mail": terms.top_terms_per_mail,
    "top_terms_per_month": terms.top_terms_per_month,
    "vocabulary_growth": terms.vocabulary_growth,
    # Text lines
    "word_count": text.word_count,
    "bigram_count": text.bigram_count,
    "doc_word_stats": text.doc_word_stats,
    "approx_distinct_words": text.approx_distinct_words,
    "heavy_hitter_words": text.heavy_hitter_words,
    # Archive files
    "parse_archive": archive.parse_archive,
    "archive_rejects": archive.archive_rejects,
    "archive_file_report": archive.archive_file_report,
    "export_archive": archive.export_archive,
    "complete_archive": archive.complete_archive,
    # Labels
    "resolve_mail_labels": labels.resolve_mail_labels,
    "annotator_agreement": labels.annotator_agreement,
    # Learned jobs
    "mail_topic_classifier": models.mail_topic_classifier,
    "mail_kmeans": models.mail_kmeans,
    "mail_topic_model": models.mail_topic_model,
    "reply_prediction": models.reply_prediction,
    "near_duplicate_groups": models.near_duplicate_groups,
    # Streams, replayed to the end of their input
    "stream_word_count": streams.stream_word_count,
    "stream_word_count_per_record": streams.stream_word_count_per_record,
    "stream_word_count_dedup": streams.stream_word_count_dedup,
    "stream_windowed_word_count": streams.stream_windowed_word_count,
    "stream_sliding_word_count": streams.stream_sliding_word_count,
    "stream_top_words": streams.stream_top_words,
    "stream_dedup_lines": streams.stream_dedup_lines,
    "stream_late_lines": streams.stream_late_lines,
    "stream_producer_sessions": streams.stream_producer_sessions,
    "stream_mail_ingest": streams.stream_mail_ingest,
    "stream_mail_count": streams.stream_mail_count,
    "stream_reply_graph": streams.stream_reply_graph,
    "stream_archive_parse": streams.stream_archive_parse,
    "stream_unanswered_alerts": streams.stream_unanswered_alerts,
    "stream_topic_labels": streams.stream_topic_labels,
}

# Jobs whose result is written as text lines.
TEXT_OUTPUT = {"mail_count_text": "line"}
