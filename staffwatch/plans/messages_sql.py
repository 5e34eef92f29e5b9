"""DuckDB SQL that states what the message screening jobs return."""

# Payload text: invalid UTF-8 bytes become U+FFFD. DuckDB cannot decode such a blob; cast to
# text it shows bytes of 0x80 and above, and the double quote, as \xNN.
DECODED_CTE = """
decoded AS (
  SELECT topic, msg_partition, msg_offset, ts,
         coalesce(try(decode(payload)),
                  replace(regexp_replace(CAST(payload AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '�', 'g'),
                          '\\x22', '"')) AS txt
  FROM message_feed
),
valid_json AS (
  SELECT msg_partition, msg_offset, ts, CASE WHEN json_valid(txt) THEN txt END AS j FROM decoded
),
fields AS (
  SELECT msg_partition, msg_offset, ts,
         coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.sender') END AS s,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.receiver') END AS r,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.message') END AS message
  FROM valid_json
),
records AS (
  SELECT DISTINCT msg_partition, msg_offset, ts, is_obj,
         CASE WHEN regexp_full_match(s, '[0-9]+') THEN try_cast(s AS BIGINT) END AS sender,
         CASE WHEN regexp_full_match(r, '[0-9]+') THEN try_cast(r AS BIGINT) END AS receiver,
         message
  FROM fields
),
parsed AS (
  SELECT msg_partition, msg_offset, ts, sender, receiver, message FROM records
  WHERE is_obj AND sender IS NOT NULL AND receiver IS NOT NULL AND sender <> receiver
)"""

WORDS_CTE = """
words AS (
  SELECT DISTINCT CASE regexp_extract(file_name, '([^/]*)$', 1)
                    WHEN 'vocab_words.json' THEN 'vocab' WHEN 'reserved_words.json' THEN 'marked' END
                    AS word_list, w AS word
  FROM (SELECT file_name, unnest(CAST(json(line) AS VARCHAR[])) AS w FROM word_lines)
  WHERE w IS NOT NULL
    AND regexp_extract(file_name, '([^/]*)$', 1) IN ('vocab_words.json', 'reserved_words.json')
)"""

FLAGGED_CTE = DECODED_CTE + "," + WORDS_CTE + """,
toks AS (
  SELECT p.msg_partition, p.msg_offset, t.tok, t.pos
  FROM parsed p, LATERAL (SELECT unnest(string_split(p.message, ' ')) AS tok,
                                 generate_subscripts(string_split(p.message, ' '), 1) AS pos) t
),
known AS (
  SELECT msg_partition, msg_offset, tok, min(pos) AS pos,
         bool_or(tok IN (SELECT word FROM words WHERE word_list = 'marked')) AS marked
  FROM toks
  WHERE tok <> '' AND tok IN (SELECT word FROM words WHERE word_list = 'vocab')
  GROUP BY msg_partition, msg_offset, tok
),
per_msg AS (
  SELECT msg_partition, msg_offset, list(tok ORDER BY pos) AS words, bool_or(marked) AS marked
  FROM known GROUP BY msg_partition, msg_offset
),
flagged AS (
  SELECT p.msg_partition, p.msg_offset, p.ts, p.sender, p.receiver, p.message,
         coalesce(k.words, CAST([] AS VARCHAR[])) AS words,
         CASE WHEN coalesce(k.marked, false) THEN 'Yes' ELSE 'No' END AS is_flagged
  FROM parsed p LEFT JOIN per_msg k USING (msg_partition, msg_offset)
)"""

VOCABULARY_WORDS_SQL = "WITH " + WORDS_CTE + "\nSELECT word_list, word FROM words"

WORD_LIST_CHECK_SQL = """
WITH good AS (
  SELECT file_name, line FROM word_lines
  WHERE json_valid(line) AND CAST(json_structure(line) AS VARCHAR) IN ('["VARCHAR"]', '["NULL"]')
    AND len(TRY_CAST(json(line) AS VARCHAR[])) = list_count(TRY_CAST(json(line) AS VARCHAR[]))
),
words AS (SELECT DISTINCT file_name, unnest(CAST(json(line) AS VARCHAR[])) AS word FROM good),
vocab AS (SELECT word FROM words WHERE file_name LIKE '%vocab_words.json')
SELECT word, word IN (SELECT word FROM vocab) AND word <> '' AND NOT contains(word, ' ') AS can_flag,
       (SELECT count(*) FROM vocab v WHERE lower(v.word) = lower(r.word)) AS vocab_forms
FROM words r WHERE file_name LIKE '%reserved_words.json'
"""

MESSAGE_PARSE_SQL = "WITH " + DECODED_CTE + "\nSELECT * FROM parsed"

MESSAGE_QUARANTINE_SQL = "WITH " + DECODED_CTE + """
SELECT msg_partition, msg_offset, ts,
       CASE WHEN NOT is_obj THEN 'unparsable'
            WHEN sender IS NULL OR receiver IS NULL THEN 'bad_id' ELSE 'self' END AS reason
FROM records
WHERE NOT is_obj OR sender IS NULL OR receiver IS NULL OR sender = receiver
"""

MESSAGE_FLAG_SQL = "WITH " + FLAGGED_CTE + "\nSELECT * FROM flagged"

MESSAGE_COUNTS_SQL = "WITH " + FLAGGED_CTE + """
SELECT emp_id, count(*) FILTER (WHERE sent AND is_flagged = 'Yes') AS flagged_sent,
       count(*) FILTER (WHERE NOT sent AND is_flagged = 'Yes') AS flagged_received
FROM (SELECT sender AS emp_id, true AS sent, is_flagged FROM flagged
      UNION ALL SELECT receiver, false, is_flagged FROM flagged)
GROUP BY emp_id
"""

FLAGGED_MESSAGE_QUEUE_SQL = "WITH " + FLAGGED_CTE + """
SELECT msg_partition, msg_offset, sender, is_flagged, ts, CAST(0 AS BIGINT) AS batch_id
FROM flagged WHERE is_flagged = 'Yes'
"""

DAILY_FLAG_RATE_SQL = "WITH " + FLAGGED_CTE + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS msg_day, count(*) AS messages,
       count(*) FILTER (WHERE is_flagged = 'Yes') AS flagged,
       count(*) FILTER (WHERE is_flagged = 'Yes') / count(*) AS flagged_share
FROM flagged GROUP BY 1
"""

FLAGGED_PAIRS_SQL = "WITH " + FLAGGED_CTE + """
SELECT sender, receiver, count(*) AS flagged, min(ts) AS first_ts, max(ts) AS last_ts
FROM flagged WHERE is_flagged = 'Yes' GROUP BY sender, receiver
"""

TOP_FLAGGED_SENDERS_SQL = "WITH " + FLAGGED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, sender ASC) AS INTEGER) AS rank_no,
       sender, flagged
FROM (SELECT sender, count(*) AS flagged FROM flagged WHERE is_flagged = 'Yes' GROUP BY sender)
ORDER BY flagged DESC, sender ASC LIMIT 10
"""

MESSAGE_REDELIVERIES_SQL = """
SELECT topic, msg_partition, msg_offset, min(ts) AS ts, count(*) AS deliveries
FROM message_feed GROUP BY topic, msg_partition, msg_offset HAVING count(*) > 1
"""

RESERVED_WORD_USAGE_SQL = "WITH " + FLAGGED_CTE + """
SELECT w.word, count(*) AS messages, count(DISTINCT f.sender) AS senders
FROM flagged f, LATERAL (SELECT unnest(f.words) AS word) w
WHERE f.is_flagged = 'Yes' AND w.word IN (SELECT word FROM words WHERE word_list = 'marked')
GROUP BY w.word
"""

MISSED_RESERVED_WORDS_SQL = f"""
WITH flags AS ({MESSAGE_FLAG_SQL}), reserved AS ({VOCABULARY_WORDS_SQL}),
toks AS (SELECT msg_partition, msg_offset, ts, sender, unnest(string_split(message, ' ')) AS token,
                generate_subscripts(string_split(message, ' '), 1) AS pos
         FROM flags WHERE is_flagged = 'No'),
firsts AS (SELECT msg_partition, msg_offset, ts, sender, token, min(pos) AS pos FROM toks
           WHERE trim(token, ',.!?') <> '' AND lower(trim(token, ',.!?')) IN
                 (SELECT lower(word) FROM reserved WHERE word_list = 'marked')
           GROUP BY ALL)
SELECT msg_partition, msg_offset, ts, sender, list(token ORDER BY pos) AS missed
FROM firsts GROUP BY ALL"""
