"""Every job runs on empty tables and returns the right shape."""

import pytest

from tests.tables import topic_frame, write_table
from wordtide.catalog import JOBS


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_table(topic_frame(spark, []), folder, "feed_messages")
    write_table(topic_frame(spark, []), folder, "count_records")
    write_table(spark.createDataFrame([], "path string, content string, size_bytes bigint, modified_at timestamp"),
                folder, "text_files")
    write_table(spark.createDataFrame([], "request_id bigint, received_at timestamp, file_name string"),
                folder, "keyword_requests")
    write_table(spark.createDataFrame([], "arrival_id bigint, arrived_at timestamp, path string"),
                folder, "file_arrivals")
    return folder


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_tables, job):
    rows = JOBS[job](spark, empty_tables).collect()
    if job == "trending_report":
        assert [r.report for r in rows] == [""]
    else:
        assert rows == []
