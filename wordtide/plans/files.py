"""Jobs over uploaded text files and the keyword requests that name them.

Every readable file is one document.  Its keywords are the words it holds at
least ``min_count`` times (stop words removed), ranked by count and then
word, top 1000 per file.  A file's result depends on its own content only.
Requests are answered with the report of the file they name exactly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import normalize, ordered_concat, report_line, words
from wordtide.operators import ranking, tokens
from wordtide.session import read_table
from wordtide.sources import files as file_source
from wordtide.sources import topics

# more than any word's count
MARK_COUNT = 2**63 - 1


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def scan_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable, non-empty files with uniform line ends: (path, value)."""
    return file_source.documents(text_files(spark, tables_dir))


def unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject output: files with null content."""
    return file_source.unreadable(text_files(spark, tables_dir))


def publish_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyless input-topic records, one per readable non-empty file."""
    return topics.text_topic_records(scan_text_files(spark, tables_dir))


def file_word_counts(files: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Per (path, word): occurrences in the file, kept if >= min_count and
    not a stop word.

    All words of a file sit in the task that reads the file, so the map-side
    partial count is already the file's complete count.
    """
    readable = file_source.spread(files.filter(F.col("content").isNotNull()).select("path", "content"))
    occurrences = readable.select("path", F.explode(words(normalize(F.col("content")))).alias("word"))
    occurrences = tokens.drop_stop_words(occurrences, settings)
    counts = occurrences.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.filter(F.col("cnt") >= settings.min_count)


def keywords_of_files(files: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Ranked keywords of each file: path, rank, word, cnt (top_k per file)."""
    return ranking.top_k_per_group(file_word_counts(files, settings), ["path"], settings)


def reports_of_files(files: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """One report per file with non-null content ("" when it has no keywords)."""
    return file_answers(files, settings).filter("NOT unreadable").select("path", "report")


def document_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Keywords of every uploaded file, ranked per file."""
    return keywords_of_files(text_files(spark, tables_dir), settings)


def document_reports(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """One ``word ==> count`` report per readable file."""
    return reports_of_files(text_files(spark, tables_dir), settings)


def file_corpus_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Trending keywords over all files sent one by one.

    A file sent alone fills its windows by itself, so its window count of a
    word is the word's count in the file: the peak is the largest per-file
    count.  ``files`` counts the files where the word was kept.
    """
    counts = file_word_counts(text_files(spark, tables_dir), settings)
    peaks = counts.groupBy("word").agg(
        F.max("cnt").alias("cnt"), F.count(F.lit(1)).alias("files")
    )
    return ranking.top_k(peaks, settings, extra=["files"])


def file_answers(files: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Per file: whether it is unreadable, and its report (null if unreadable).

    Each file also yields one empty word that ranks before all others, so files without
    keywords stay in the result and the texts are read only once.
    """
    found = F.coalesce(words(normalize(F.col("content"))), F.array().cast("array<string>"))
    texts = file_source.spread(files.select("path", "content"))
    marked = texts.select("path", F.col("content").isNull().alias("unreadable"), F.explode(F.concat(F.array(F.lit("")), found)).alias("word"))
    counts = tokens.drop_stop_words(marked, settings).groupBy("path", "unreadable", "word").agg(F.count(F.lit(1)).alias("cnt"))
    mark = F.col("word") == ""
    kept = counts.filter(mark | (F.col("cnt") >= settings.min_count)).withColumn("cnt", F.when(mark, MARK_COUNT).otherwise(F.col("cnt")))
    boards = ranking.top_k_per_group(kept, ["path", "unreadable"], replace(settings, top_k=settings.top_k + 1))
    line = F.when(mark, "").otherwise(report_line(F.col("word"), F.col("cnt")))
    reports = boards.groupBy("path", "unreadable").agg(ordered_concat(F.col("rank"), line).alias("report"))
    return reports.withColumn("report", F.when(~F.col("unreadable"), F.col("report")))


def reply(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Join requests to per-file answers on the exact path; works on streams.

    Popular files make the request side skewed, which adaptive execution
    splits; a small answer side is broadcast at run time from its measured
    size.  A request never depends on other requests.
    """
    joined = requests.join(answers, requests["file_name"] == answers["path"], "left")
    status = (
        F.when(F.col("path").isNull(), F.lit("missing"))
        .when(F.col("unreadable"), F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(status == "ok", F.col("report")).alias("report"),
    )


def answer_requests(requests: DataFrame, files: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Reply to each request with the named file's report or a failure status."""
    return reply(requests, file_answers(files, settings))


def keyword_request_replies(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Answer every logged keyword request."""
    requests = read_table(spark, tables_dir, "keyword_requests")
    return answer_requests(requests, text_files(spark, tables_dir), settings)

