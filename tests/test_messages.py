import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from staffwatch.functions import keyed
from staffwatch.operators import messages as ops
from staffwatch.plans import messages, messages_sql

JOBS = [
    ("vocabulary_words", messages_sql.VOCABULARY_WORDS_SQL),
    ("word_list_check", messages_sql.WORD_LIST_CHECK_SQL),
    ("message_parse", messages_sql.MESSAGE_PARSE_SQL),
    ("message_quarantine", messages_sql.MESSAGE_QUARANTINE_SQL),
    ("message_flag", messages_sql.MESSAGE_FLAG_SQL),
    ("message_counts", messages_sql.MESSAGE_COUNTS_SQL),
    ("flagged_message_queue", messages_sql.FLAGGED_MESSAGE_QUEUE_SQL),
    ("daily_flag_rate", messages_sql.DAILY_FLAG_RATE_SQL),
    ("flagged_pairs", messages_sql.FLAGGED_PAIRS_SQL),
    ("top_flagged_senders", messages_sql.TOP_FLAGGED_SENDERS_SQL),
    ("message_redeliveries", messages_sql.MESSAGE_REDELIVERIES_SQL),
    ("reserved_word_usage", messages_sql.RESERVED_WORD_USAGE_SQL),
    ("missed_reserved_words", messages_sql.MISSED_RESERVED_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, tables, name, sql):
    assert_same(getattr(messages, name)(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("job", ["message_flag", "missed_reserved_words"])
def test_word_lists_are_broadcast_under_a_low_threshold(spark, tables, low_broadcast_threshold, job):
    """Else every word of every message is shuffled."""
    plan = getattr(messages, job)(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_topics_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    # Made-up chat records.
    feed = spark.range(4000).selectExpr("int(id % 3) AS msg_partition", "id AS msg_offset", "timestamp_seconds(id) AS ts", """
        encode('{"sender": "' || (id + 1) || '", "receiver": "0", "message": "a b"}', 'UTF-8') AS payload""")
    per_task = ops.parse_messages(feed).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 4000 and max(r["count"] for r in per_task) < 200
