"""Streaming jobs give the batch result whatever the batching, and resume."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.tables import count_rows, feed_rows, topic_frame, write_table
from wordtide.functions.codec import decode_count
from wordtide.plans import late
from wordtide.streaming import trending
from wordtide.plans.feed import word_count_changelog
from wordtide.streaming.jobs import (
    cumulative_keywords_stream,
    keyword_stream,
    running_max_count_stream,
    word_count_changelog_stream,
)
from wordtide.streaming.sources import table_stream
from wordtide.streaming.outputs import BatchTables
from wordtide.streaming.upsert import merge_increments

WORDS = ["spark", "tick", "data", "zed", "the", "i", "flow"]


def made_up_feed(seed: int = 3) -> list[tuple]:
    """Three partitions over ~40 s: bursts, late and very late records,
    records ahead of time, and redelivered copies (all invented)."""
    rng = random.Random(seed)
    messages = []
    for partition in range(3):
        t = 1000.0 + partition
        for offset in range(40 if partition else 90):  # partition 0 is hot
            t += rng.choice([0.05, 0.1, 0.3, 0.8])
            ts = t
            roll = rng.random()
            if roll < 0.08:
                ts = t - rng.uniform(1, 8)
            elif roll < 0.1:
                ts = t - 600
            elif roll < 0.13:
                ts = t + rng.uniform(3, 10)
            text = " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 12)))
            messages.append((partition, 100 + offset, round(ts, 3), text))
            if rng.random() < 0.05:
                messages.append((partition, 100 + offset, round(ts, 3), text))
    return messages


def stage(spark, rows, folder, slices):
    """Write the records as ``slices`` files, each an offset range per partition."""
    df = topic_frame(spark, rows)
    ranked = df.withColumn("slice", F.floor((F.col("offset") - 100) * slices / 90))
    for i in range(slices):
        ranked.filter(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(
            os.path.join(folder, f"step={i:03d}"))
    return folder


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def replay(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("table"))
    write_table(topic_frame(spark, feed_rows(made_up_feed())), folder, "feed_messages")
    return {
        "board": rows_of(late.trending_keywords_replay(spark, folder)),
        "closed": rows_of(late.closed_window_counts(spark, folder)),
        "all": rows_of(late.late_data_grace(spark, folder)),
        "late": rows_of(late.late_record_audit(spark, folder)),
    }


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_stream_matches_replay(spark, tmp_path, replay, slices):
    staged = stage(spark, feed_rows(made_up_feed()), str(tmp_path / "in"), slices)
    stream = table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
    job = trending.run(spark, stream, str(tmp_path / "run"))
    assert rows_of(job.leaderboard()) == replay["board"]
    assert rows_of(job.closed_windows()) == replay["closed"]
    assert rows_of(job.all_windows()) == replay["all"]
    assert rows_of(job.late_records()) == replay["late"]


@pytest.mark.parametrize("layout", ["hash", "partition"])
def test_stream_reads_any_file_layout(spark, tmp_path, replay, layout):
    """Offsets of one partition lie in several files, or a partition appears in the last file only."""
    records = topic_frame(spark, feed_rows(made_up_feed()))
    key = F.pmod(F.hash("offset"), F.lit(4)) if layout == "hash" else F.col("partition")
    for i in range(4):
        records.filter(key == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "feed_messages.parquet"))
    job = trending.run(spark, table_stream(spark, str(tmp_path / "in"), "feed_messages"), str(tmp_path / "run"))
    assert rows_of(job.leaderboard()) == replay["board"]
    assert rows_of(job.closed_windows()) == replay["closed"]
    assert rows_of(job.late_records()) == replay["late"]


@pytest.mark.parametrize("starts_known", [False, True])
def test_files_land_in_any_order_with_a_restart_between(spark, tmp_path, replay, starts_known):
    """Odd offsets land first and are processed; the even ones follow in a second run."""
    records = topic_frame(spark, feed_rows(made_up_feed()))
    first_offsets = {p: 100 for p in range(3)} if starts_known else None
    for odd in (1, 0):
        part = records.filter(F.col("offset") % 2 == odd).repartition(2)
        part.write.mode("append").parquet(str(tmp_path / "feed_messages.parquet"))
        job = keyword_stream(spark, str(tmp_path), run_id=tmp_path.name + str(starts_known), first_offsets=first_offsets)
    assert rows_of(job.leaderboard()) == replay["board"]
    assert rows_of(job.closed_windows()) == replay["closed"]
    assert rows_of(job.all_windows()) == replay["all"]
    assert rows_of(job.late_records()) == replay["late"]


def test_stream_resumes_without_loss_or_repeats(spark, tmp_path, replay):
    rows = feed_rows(made_up_feed())
    staged = str(tmp_path / "in")
    stage(spark, rows, str(tmp_path / "all"), 4)
    # first run sees two of the four files, the second run the rest
    os.makedirs(staged)
    for i in range(2):
        os.symlink(str(tmp_path / "all" / f"step={i:03d}"), os.path.join(staged, f"step={i:03d}"))
    run = str(tmp_path / "run")
    trending.run(spark, table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true"),
                 run, flush=False)
    for i in range(2, 4):
        os.symlink(str(tmp_path / "all" / f"step={i:03d}"), os.path.join(staged, f"step={i:03d}"))
    job = trending.run(spark, table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true"),
                       run)
    assert rows_of(job.leaderboard()) == replay["board"]
    assert rows_of(job.closed_windows()) == replay["closed"]


def test_increment_replays_are_harmless(spark, tmp_path):
    rows = feed_rows(made_up_feed())
    staged = str(tmp_path / "in")
    df = topic_frame(spark, rows).withColumn("slice", F.floor((F.col("offset") - 100) * 3 / 90))
    for n, i in enumerate([2, 0, 1, 0, 2]):
        df.filter(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(os.path.join(staged, f"step={n:03d}"))
    table = merge_increments(
        spark, table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true"),
        str(tmp_path / "run"))
    folder = write_table(topic_frame(spark, rows), str(tmp_path / "table"), "feed_messages")
    from wordtide.plans.feed import cumulative_word_count
    assert rows_of(table.current()) == rows_of(cumulative_word_count(spark, folder))


def test_interval_leaderboards_stream(spark, data_dir, tmp_path):
    from wordtide.plans.counts import periodic_leaderboard
    from wordtide.streaming import leaderboards

    tables = os.path.join(data_dir, "sf0.01")
    records = spark.read.parquet(os.path.join(tables, "count_records.parquet"))
    staged = str(tmp_path / "in")
    # three files cut by offset, so late records land in later batches
    sliced = records.withColumn("slice", F.col("offset") % 3)
    for i in range(3):
        sliced.filter(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(os.path.join(staged, f"step={i}"))
    stream = table_stream(spark, staged, "count_records", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
    job = leaderboards.run(spark, stream, str(tmp_path / "run"))
    assert rows_of(job.leaderboards()) == rows_of(periodic_leaderboard(spark, tables))


def test_one_message_per_batch_late_data(spark, tmp_path):
    """Windows close exactly at end + grace; late records miss only the
    windows they are late for; 'flush' itself is never emitted."""
    messages = [(100.5, "spark spark spark"), (102.0, "tick"), (103.0, "tick"),
                (100.6, "spark"), (90.0, "spark"), (120.0, "flush")]
    staged = str(tmp_path / "in")
    for i, (seconds, text) in enumerate(messages):
        topic_frame(spark, feed_rows([(0, i, seconds, text)])).coalesce(1).write.parquet(
            os.path.join(staged, f"step={i}"))
    stream = table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
    job = trending.run(spark, stream, str(tmp_path / "run"), flush=False)
    closed = spark.read.parquet(str(tmp_path / "run" / "windows")).filter("closed").collect()
    by_batch = {}
    for r in closed:
        by_batch.setdefault(r.batch, set()).add((int(r.window_start.timestamp()), r.word, r.cnt))
    assert by_batch.get(0, set()) == set()
    assert by_batch[1] == {(97, "spark", 3)}
    assert by_batch[2] == {(98, "spark", 3)}
    assert by_batch.get(3, set()) == set() and by_batch.get(4, set()) == set()
    assert by_batch[5] == {(99, "spark", 4), (100, "spark", 4), (99, "tick", 1), (100, "tick", 2),
                           (101, "tick", 2), (102, "tick", 2), (103, "tick", 1)}
    assert rows_of(job.leaderboard()) == Counter({(1, "spark", 4): 1})


def test_processing_time_stamps(spark, data_dir):
    import datetime as dt
    from wordtide.streaming.jobs import stamp_processing_time
    start = dt.datetime.now(dt.timezone.utc)
    rows = stamp_processing_time(spark, os.path.join(data_dir, "sf0.001")).collect()
    end = dt.datetime.now(dt.timezone.utc)
    stamps = {r.ts.replace(tzinfo=dt.timezone.utc) if r.ts.tzinfo is None else r.ts for r in rows}
    assert len(stamps) == 1
    assert all(start - dt.timedelta(seconds=1) <= t <= end for t in stamps)
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == len(rows)


def test_latest_count_table_with_deletes(spark, tmp_path):
    from wordtide.streaming.upsert import upsert_latest_counts

    # made-up count records: a delete, an older record after the delete, a
    # newest record of the wrong length (which hides the word)
    batches = [
        [(0, 1, 10.0, "a", 3), (0, 2, 11.0, "b", 4)],
        [(0, 3, 12.0, "a", None), (1, 1, 9.0, "b", 9)],
        [(1, 2, 11.5, "a", 7), (0, 4, 13.0, "b", bytes(4)), (0, 5, 14.0, "c", 5)],
    ]
    staged = str(tmp_path / "in")
    for i, rows in enumerate(batches):
        topic_frame(spark, count_rows(rows)).coalesce(1).write.parquet(os.path.join(staged, f"step={i}"))
    stream = table_stream(spark, staged, "count_records", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
    table = upsert_latest_counts(spark, stream, str(tmp_path / "run"))
    assert sorted((r.word, r.cnt) for r in table.current().collect()) == [("c", 5)]


def test_live_trigger_then_stop(spark, tmp_path, replay):
    staged = stage(spark, feed_rows(made_up_feed()), str(tmp_path / "in"), 3)
    stream = table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
    job = trending.run(spark, stream, str(tmp_path / "run"), every="1 second")
    job.query.processAllAvailable()
    job.query.stop()
    job.flush()
    assert rows_of(job.leaderboard()) == replay["board"]


def test_missing_state_version_is_an_error(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    assert tables.version("state", -1, "word string").count() == 0
    with pytest.raises(AnalysisException):
        tables.version("state", 3, "word string")


def test_windows_wait_for_a_partition_that_appears_late(spark, tmp_path, replay):
    records = topic_frame(spark, feed_rows(made_up_feed()))
    staged = str(tmp_path / "in")
    for i in range(3):
        records.filter(F.col("partition") == i).coalesce(1).write.parquet(os.path.join(staged, f"step={i}"))
    stream = table_stream(spark, staged, "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
    job = trending.run(spark, stream, str(tmp_path / "run"), partitions=3)
    assert rows_of(job.leaderboard()) == replay["board"]
    assert rows_of(job.closed_windows()) == replay["closed"]


def test_resumed_run_forgets_the_earlier_flush(spark, tmp_path, replay):
    stage(spark, feed_rows(made_up_feed()), str(tmp_path / "all"), 4)
    staged = tmp_path / "in"
    staged.mkdir()
    for part in (range(2), range(2, 4)):
        for i in part:
            os.symlink(str(tmp_path / "all" / f"step={i:03d}"), str(staged / f"step={i:03d}"))
        stream = table_stream(spark, str(staged), "feed_messages", "*.parquet", files_per_batch=1, recursiveFileLookup="true")
        job = trending.run(spark, stream, str(tmp_path / "run"))
    assert rows_of(job.leaderboard()) == replay["board"]
    assert rows_of(job.closed_windows()) == replay["closed"]
    sent = job.published().select(F.col("key").cast("string"), decode_count(F.col("value")))
    assert rows_of(sent) == rows_of(job.emitted().select("word", "cnt"))


def test_only_risen_maxima_are_published(spark, tmp_path):
    batches = [[(0, 1, 1.0, "a", 9), (0, 2, 1.0, "b", 2)], [(0, 3, 2.0, "a", 3), (0, 4, 2.0, "b", 5)]]
    for i, rows in enumerate(batches):
        topic_frame(spark, count_rows(rows)).coalesce(1).write.parquet(str(tmp_path / f"{i}.parquet"))
    folder = str(tmp_path)
    sent = []
    final = running_max_count_stream(
        spark, folder, publish_changes=lambda df: sent.append(sorted(tuple(r) for r in df.collect())),
        pattern="part-*.parquet", files_per_batch=1, recursiveFileLookup="true",
    )
    assert sent == [[("a", 9), ("b", 2)], [("b", 5)]]
    assert rows_of(final) == Counter([("a", 9), ("b", 5)])


def test_changelog_stream_continues_over_batches(spark, tmp_path):
    """Batches that follow each other in time give the changelog of the whole feed."""
    messages = [(n % 2, 100 + n, 1000.0 + n, f"the spark {WORDS[n % 7]} the") for n in range(30)]
    for i in range(3):
        part = topic_frame(spark, feed_rows(messages[10 * i : 10 * i + 11]))  # one record is delivered twice
        part.coalesce(1).write.parquet(str(tmp_path / "in" / f"step={i}"))
    folder = write_table(topic_frame(spark, feed_rows(messages)), str(tmp_path / "table"), "feed_messages")
    got = word_count_changelog_stream(spark, str(tmp_path / "in"), pattern="*.parquet", files_per_batch=1, recursiveFileLookup="true")
    assert rows_of(got) == rows_of(word_count_changelog(spark, folder).select(*got.columns))


def test_changed_counts_are_sent_as_count_records(spark, tmp_path):
    """Made-up messages in two deliveries: only changed counts are sent, each with its new value."""
    sent = []

    def keep(records):
        sent.append({(r.key.decode(), int.from_bytes(r.value, "big")) for r in records.collect()})

    for offset, text in ((1, "kafka stream kafka the"), (2, "stream data stream")):
        rows = topic_frame(spark, feed_rows([(0, offset, 1000.0 + offset, text)]))
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_messages.parquet"))
        final = cumulative_keywords_stream(spark, str(tmp_path), run_id=tmp_path.name + "-sent", publish_changes=keep)
    assert sent == [{("kafka", 2), ("stream", 1)}, {("stream", 3), ("data", 1)}]
    assert rows_of(final) == Counter([("kafka", 2), ("stream", 3), ("data", 1)])
