"""Named jobs and their reference SQL.

``JOBS`` maps a job name to its function of ``(spark, tables_dir)``; the
command line (``python -m wordtide``) and the tests use it.  ``reference_sql``
returns the DuckDB statement that states a job's result over the same
tables, where one exists (``wordtide/plans/sql/<job>.sql``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import approx, counts, feed, files, insights, late, usage
from wordtide.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # input topic
    "read_text_topic": feed.read_text_topic,
    "quarantine_feed_records": feed.quarantine_feed_records,
    "normalize_text": feed.normalize_text,
    "tokenize": feed.tokenize,
    "tokenize_keep_empty": feed.tokenize_keep_empty,
    "key_by_word": feed.key_by_word,
    "stop_word_filter": feed.stop_word_filter,
    "cumulative_word_count": feed.cumulative_word_count,
    "cumulative_keywords": feed.cumulative_keywords,
    "hopping_word_count": feed.hopping_word_count,
    "tumbling_word_count": feed.tumbling_word_count,
    "drop_window": feed.drop_window,
    "min_count_filter": feed.min_count_filter,
    "trending_window_counts": feed.trending_window_counts,
    "write_count_topic": feed.write_count_topic,
    "peak_per_keyword": feed.peak_per_keyword,
    "rank_keywords": feed.rank_keywords,
    "trending_keywords": feed.trending_keywords,
    "trending_report": feed.trending_report,
    "trending_keywords_per_interval": feed.trending_keywords_per_interval,
    "message_keywords": feed.message_keywords,
    "word_count_changelog": feed.word_count_changelog,
    "cumulative_keywords_changelog": feed.cumulative_keywords_changelog,
    # count topic
    "read_count_topic": counts.read_count_topic,
    "quarantine_count_records": counts.quarantine_count_records,
    "drop_empty_words": counts.drop_empty_words,
    "top_k_keywords": counts.top_k_keywords,
    "periodic_leaderboard": counts.periodic_leaderboard,
    "render_report": counts.render_report,
    "interval_quota": counts.interval_quota,
    "count_topic_leaderboard": counts.count_topic_leaderboard,
    "running_max_count": counts.running_max_count,
    "latest_count_per_word": counts.latest_count_per_word,
    # uploaded files and requests
    "scan_text_files": files.scan_text_files,
    "publish_documents": files.publish_documents,
    "document_keywords": files.document_keywords,
    "document_reports": files.document_reports,
    "file_corpus_keywords": files.file_corpus_keywords,
    "keyword_request_replies": files.keyword_request_replies,
    "unreadable_files": files.unreadable_files,
    # replays of the streaming count
    "late_data_grace": late.late_data_grace,
    "closed_window_counts": late.closed_window_counts,
    "late_record_audit": late.late_record_audit,
    "tap_metrics": late.tap_metrics,
    "trending_keywords_replay": late.trending_keywords_replay,
    # approximate and pane-based leaderboards
    "approx_cumulative_top_words": approx.approx_cumulative_top_words,
    "approx_trending_keywords": approx.approx_trending_keywords,
    # explanations of leaderboards, files and requests
    "leaderboard_movers": insights.leaderboard_movers,
    "surging_keywords": insights.surging_keywords,
    "trending_keyword_sources": insights.trending_keyword_sources,
    "distinctive_file_keywords": insights.distinctive_file_keywords,
    "keyword_request_latency": insights.keyword_request_latency,
    "late_count_corrections": insights.late_count_corrections,
    # who uses which words, and how requests fare
    "keyword_reach": usage.keyword_reach,
    "session_keywords": usage.session_keywords,
    "key_phrases": usage.key_phrases,
    "request_wait_report": usage.request_wait_report,
    "missing_file_suggestions": usage.missing_file_suggestions,
    # streaming jobs (run until caught up, then return what they published)
    "trending_keywords_stream": streams.trending_keywords_stream,
    "closed_window_counts_stream": streams.closed_window_counts,
    "tap_metrics_stream": streams.tap_metrics,
    "late_record_audit_stream": streams.late_record_audit,
    "trending_keywords_live": streams.trending_keywords_live,
    "stamp_processing_time": streams.stamp_processing_time,
    "cumulative_keywords_stream": streams.cumulative_keywords_stream,
    "running_max_count_stream": streams.running_max_count_stream,
    "word_count_changelog_stream": streams.word_count_changelog_stream,
    "scan_text_files_stream": streams.scan_text_files_stream,
    "document_keywords_stream": streams.document_keywords_stream,
    "keyword_request_replies_stream": streams.keyword_request_replies_stream,
    "periodic_leaderboard_stream": streams.periodic_leaderboard_stream,
    "latest_count_per_word_stream": streams.latest_count_per_word_stream,
}

# jobs whose result equals another job's reference SQL
SAME_RESULT = {
    "approx_trending_keywords": "trending_keywords",
    "trending_keywords_stream": "trending_keywords_replay",
    "closed_window_counts_stream": "closed_window_counts",
    "tap_metrics_stream": "tap_metrics",
    "late_record_audit_stream": "late_record_audit",
    "cumulative_keywords_stream": "cumulative_keywords",
    "word_count_changelog_stream": "word_count_changelog",
    "scan_text_files_stream": "scan_text_files",
    "document_keywords_stream": "document_keywords",
    "keyword_request_replies_stream": "keyword_request_replies",
    "periodic_leaderboard_stream": "periodic_leaderboard",
    "latest_count_per_word_stream": "latest_count_per_word",
}

_SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def reference_sql(job: str) -> str | None:
    """DuckDB SQL stating the job's result, or None when there is none."""
    path = os.path.join(_SQL_DIR, f"{SAME_RESULT.get(job, job)}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()
