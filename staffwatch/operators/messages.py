"""Message screening: decode Kafka records, flag reserved words, and message statistics.

A Kafka record is identified by (partition, offset); a redelivered record is an identical
row and counts once. Messages are deduplicated by that key with one shuffle, and every
later per-message step (tokenizing, the vocabulary join, regrouping the tokens) keeps that
partitioning, so flagging adds no second shuffle of the largest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwatch.functions.dates import utc_date
from staffwatch.functions.keyed import in_bounded_tasks
from staffwatch.functions.text import (MESSAGE_JSON, decode_utf8, digits_to_long, is_json_object, is_json_strings,
                                       tokens)

RECORD_KEY = ["msg_partition", "msg_offset"]
MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "ts", "sender", "receiver", "message"]
FLAGGED_COLUMNS = MESSAGE_COLUMNS + ["words", "is_flagged"]

# Word-list files and the list each one feeds.
WORD_LIST_FILES = {"vocab_words.json": "vocab", "reserved_words.json": "marked"}


def vocabulary_words(word_lines: DataFrame) -> DataFrame:
    """Distinct (word_list, word) from the word-list files, each line a JSON array."""
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    which = F.lit(None).cast("string")
    for file_name, list_name in WORD_LIST_FILES.items():
        which = F.when(base == file_name, F.lit(list_name)).otherwise(which)
    words = F.from_json("line", "array<string>")
    return (word_lines.select(which.alias("word_list"), F.explode(words).alias("word"))
            .where(F.col("word_list").isNotNull() & F.col("word").isNotNull())
            .distinct())


def word_line_quarantine(word_lines: DataFrame) -> DataFrame:
    """Lines of the word-list files that are no JSON array of strings, with their file and number."""
    return word_lines.where(~is_json_strings(F.col("line"))).select("file_name", "line_no", "line")


def check_word_lists(word_lines: DataFrame) -> DataFrame:
    """Which reserved words can flag a message at all, and how often the vocabulary spells each.

    A reserved word flags only if the vocabulary has exactly the same word, without a space, because
    messages are split at spaces. ``vocab_forms`` counts the vocabulary's spellings of it that differ
    in letter case at most. Quarantined lines add no word.
    """
    words = vocabulary_words(word_lines.where(is_json_strings(F.col("line"))))
    vocab = words.where("word_list = 'vocab'").select("word", F.lower("word").alias("plain"))
    forms = vocab.groupBy("plain").agg(F.count(F.lit(1)).alias("forms"))
    reserved = words.where("word_list = 'marked'").select("word", F.lower("word").alias("plain"))
    known = reserved.join(vocab.select("word", F.lit(True).alias("known")), "word", "left").join(forms, "plain", "left")
    sayable = (F.col("word") != "") & ~F.contains("word", F.lit(" "))
    return known.select("word", (F.col("known").isNotNull() & sayable).alias("can_flag"),
                        F.coalesce("forms", F.lit(0)).alias("vocab_forms"))


def decode_records(feed: DataFrame) -> DataFrame:
    """Decode each record to sender, receiver and text, and say why a record is unusable."""
    text = decode_utf8(F.col("payload"))
    parsed = feed.select(*RECORD_KEY, "ts", is_json_object(text).alias("_obj"),
                         F.from_json(text, MESSAGE_JSON, {"allowSingleQuotes": "false"}).alias("_j"))
    sender = digits_to_long(F.col("_j.sender"))
    receiver = digits_to_long(F.col("_j.receiver"))
    out = parsed.select(*RECORD_KEY, "ts", sender.alias("sender"), receiver.alias("receiver"),
                        F.col("_j.message").alias("message"), "_obj")
    reason = (F.when(~F.col("_obj"), F.lit("unparsable"))
              .when(F.col("sender").isNull() | F.col("receiver").isNull(), F.lit("bad_id"))
              .when(F.col("sender") == F.col("receiver"), F.lit("self")))
    return out.select(*MESSAGE_COLUMNS, reason.alias("reason"))


def by_record(feed: DataFrame) -> DataFrame:
    """Hash-partition raw records by (partition, offset).

    This is the one shuffle of the message table: decoding then runs spread over all
    tasks (a topic partition's file may be a single split), the deduplication finds its
    rows already co-located, and the later per-message steps keep the partitioning. These sort a row
    per word, so a large topic is dealt to more tasks instead of larger ones.
    """
    records = feed.select(*RECORD_KEY, "ts", "payload").repartition(*RECORD_KEY)
    return in_bounded_tasks(records, feed.count(), *RECORD_KEY)


def spread(feed: DataFrame) -> DataFrame:
    """Raw records over all cores when few files hold them; many files stay as they are read."""
    few = 2 * feed.rdd.getNumPartitions() <= feed.sparkSession.sparkContext.defaultParallelism
    return by_record(feed) if few else feed.select(*RECORD_KEY, "ts", "payload")


def unique_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset); redeliveries are identical rows."""
    return df.dropDuplicates(RECORD_KEY)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Usable, distinct messages: a JSON object with two numeric ids that differ.

    The usability filter runs after the deduplication: placed before it, Catalyst would
    push it beneath the decoding projection and decode each payload several times.
    """
    decoded = unique_records(decode_records(by_record(feed)))
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def message_quarantine(feed: DataFrame) -> DataFrame:
    decoded = unique_records(decode_records(by_record(feed)))
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "ts", "reason")


def lexicon(words: DataFrame) -> DataFrame:
    """Vocabulary words with a flag for those also on the reserved list.

    The two lists meet in one aggregate, not in a join: Spark takes a join to be as large as the product
    of its sides, and would then shuffle every word of every message instead of broadcasting the lexicon.
    """
    both = words.where(F.col("word") != "").groupBy(F.col("word").alias("token")).agg(
        F.bool_or(F.col("word_list") == "vocab").alias("known"),
        F.bool_or(F.col("word_list") == "marked").alias("marked"))
    return both.where("known").select("token", "marked")


def flag_messages(messages: DataFrame, words: DataFrame) -> DataFrame:
    """Known words of each message in order of first appearance, and the reserved-word flag.

    Tokens are matched exactly against the vocabulary; Spark broadcasts the word list if its
    size in bytes allows. A reserved word outside the vocabulary never flags. Of a message's rows,
    one per token, only the first carries the message itself, and only known tokens keep theirs.
    """
    toks = messages.select(*MESSAGE_COLUMNS, F.posexplode_outer(
        F.array_distinct(tokens(F.col("message")))).alias("pos", "token"))
    is_first, is_known = F.coalesce(F.col("pos") == 0, F.lit(True)), F.col("marked").isNotNull()
    body = F.struct("ts", "sender", "receiver", "message")
    hits = toks.join(lexicon(words), "token", "left").where(is_first | is_known).select(
        *RECORD_KEY, F.when(is_first, body).alias("_body"),
        F.when(is_known, F.struct("pos", "token")).alias("_known"), "marked")
    agg = hits.groupBy(*RECORD_KEY).agg(
        F.first("_body", ignorenulls=True).alias("_body"),
        F.array_sort(F.collect_list("_known")).alias("_known"),
        F.max(F.coalesce("marked", F.lit(False))).alias("_flag"))
    words_col = F.transform("_known", lambda s: s["token"])
    flag = F.when(F.col("_flag"), F.lit("Yes")).otherwise(F.lit("No"))
    return agg.select(*RECORD_KEY, "_body.*", words_col.alias("words"), flag.alias("is_flagged"))


def flagged_only(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("is_flagged") == "Yes")


def message_counts(flagged: DataFrame) -> DataFrame:
    """Flagged messages sent and received per employee id (0 when none).

    Each message contributes one row per role; the count is combined map-side, so a very
    active sender does not gather its messages in one task.
    """
    is_yes = F.col("is_flagged") == "Yes"
    roles = flagged.select(F.explode(F.array(
        F.struct(F.col("sender").alias("emp_id"), is_yes.alias("sent"), F.lit(False).alias("received")),
        F.struct(F.col("receiver").alias("emp_id"), F.lit(False).alias("sent"), is_yes.alias("received")),
    )).alias("r")).select("r.*")
    return roles.groupBy("emp_id").agg(F.count_if("sent").alias("flagged_sent"),
                                       F.count_if("received").alias("flagged_received"))


def flagged_queue(flagged: DataFrame, batch_id) -> DataFrame:
    """Flagged messages with the micro-batch that produced them."""
    bid = F.lit(batch_id).cast("long") if not isinstance(batch_id, F.Column) else batch_id
    return flagged_only(flagged).select(*RECORD_KEY, "sender", "is_flagged", "ts",
                                        bid.alias("batch_id"))


def daily_flag_rate(flagged: DataFrame) -> DataFrame:
    out = flagged.groupBy(utc_date("ts").alias("msg_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_flagged") == "Yes").alias("flagged"))
    return out.withColumn("flagged_share", F.col("flagged") / F.col("messages"))


def flagged_pairs(flagged: DataFrame) -> DataFrame:
    return (flagged_only(flagged).groupBy("sender", "receiver")
            .agg(F.count(F.lit(1)).alias("flagged"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def top_flagged_senders(flagged: DataFrame, n: int = 10) -> DataFrame:
    """The n senders with most flagged messages; ties go to the smaller id."""
    counts = flagged_only(flagged).groupBy("sender").agg(F.count(F.lit(1)).alias("flagged"))
    top = counts.orderBy(F.desc("flagged"), F.asc("sender")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("flagged"), F.asc("sender")))
    return top.select(rank.alias("rank_no"), "sender", "flagged")


def redeliveries(feed: DataFrame) -> DataFrame:
    """Records delivered more than once, parsed or not."""
    return (feed.groupBy("topic", *RECORD_KEY)
            .agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") > 1))


def reserved_word_usage(flagged: DataFrame, words: DataFrame) -> DataFrame:
    """How often each reserved vocabulary word occurs in flagged messages.

    One row per reserved word found at least once: messages counts flagged messages whose
    known words include it, senders the distinct senders of those messages. Helps tune the
    reserved list. Counts combine map-side, so a common word does not gather in one task.
    """
    reserved = lexicon(words).where(F.col("marked")).select(F.col("token").alias("word"))
    used = (flagged_only(flagged).select("sender", F.explode("words").alias("word"))
            .join(reserved, "word", "left_semi"))
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("messages"),
                                    F.countDistinct("sender").alias("senders"))


def missed_reserved_words(flagged: DataFrame, words: DataFrame) -> DataFrame:
    """Unflagged messages with a reserved word that exact matching let through.

    A token is missed when it equals a reserved word, in the vocabulary or not, once letter case
    and any of ``,.!?`` at its ends are ignored. ``missed`` lists such tokens as written, in order
    of first appearance.
    """
    reserved = (words.where((F.col("word_list") == "marked") & (F.col("word") != ""))
                .select(F.lower("word").alias("_plain")).distinct())
    toks = flagged.where(F.col("is_flagged") == "No").select(
        *RECORD_KEY, "ts", "sender", F.posexplode(tokens(F.col("message"))).alias("pos", "token"))
    plain = F.lower(F.regexp_replace("token", r"^[,.!?]+|[,.!?]+$", ""))
    hits = toks.withColumn("_plain", plain).join(reserved, "_plain", "left_semi")
    found = F.array_sort(F.collect_list(F.struct("pos", "token")))
    return (hits.groupBy(*RECORD_KEY, "ts", "sender").agg(found.alias("_found"))
            .select(*RECORD_KEY, "ts", "sender",
                    F.array_distinct(F.transform("_found", lambda t: t["token"])).alias("missed")))
