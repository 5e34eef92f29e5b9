"""Message screening jobs over the stored Kafka records and word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwatch.operators import messages as ops
from staffwatch.session import fresh_dir
from staffwatch.sources.feeds import read_table, read_word_files


def words(spark: SparkSession, root: str) -> DataFrame:
    return ops.vocabulary_words(read_table(spark, root, "word_lines"))


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_messages(read_table(spark, root, "message_feed"))


def flagged(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_messages(parsed(spark, root), words(spark, root))


def vocabulary_words(spark: SparkSession, root: str) -> DataFrame:
    return words(spark, root)


def word_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Reserved words that can flag, read from the word lists laid out as text files."""
    folder = fresh_dir(spark, "word_lists")
    lines = read_table(spark, root, "word_lines").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    lines.select("file_name", "line").write.partitionBy("file_name").text(folder)
    return ops.check_word_lists(read_word_files(spark, folder))


def message_parse(spark: SparkSession, root: str) -> DataFrame:
    return parsed(spark, root)


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ops.message_quarantine(read_table(spark, root, "message_feed"))


def message_flag(spark: SparkSession, root: str) -> DataFrame:
    return flagged(spark, root)


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.message_counts(flagged(spark, root))


def flagged_message_queue(spark: SparkSession, root: str) -> DataFrame:
    """The queue as one batch run builds it: every flagged record in batch 0."""
    return ops.flagged_queue(flagged(spark, root), 0)


def daily_flag_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_flag_rate(flagged(spark, root))


def flagged_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.flagged_pairs(flagged(spark, root))


def top_flagged_senders(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_flagged_senders(flagged(spark, root))


def message_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return ops.redeliveries(read_table(spark, root, "message_feed"))


def reserved_word_usage(spark: SparkSession, root: str) -> DataFrame:
    return ops.reserved_word_usage(flagged(spark, root), words(spark, root))


def missed_reserved_words(spark: SparkSession, root: str) -> DataFrame:
    return ops.missed_reserved_words(flagged(spark, root), words(spark, root))
