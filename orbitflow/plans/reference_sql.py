"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement reads the tables daq_messages, raw_files and consumer_commits
as views and decodes words independently of the Spark code (hex digits and
unsigned shifts), so a decoding mistake on either side shows as a mismatch.
Timestamps are compared in UTC.
"""

from __future__ import annotations

# Detector records (each (partition, offset) once), their words and hits.
DETECTOR_HITS_SQL = """
WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", "key", "value",
         hex("value") AS hx
  FROM daq_messages WHERE topic = 'dtr.raw.v1'
),
valid AS (
  SELECT * FROM records WHERE "value" IS NOT NULL AND octet_length("value") >= 1024
),
uwords AS (
  SELECT v."partition", v."offset", v."timestamp", v."key", t.i::INTEGER AS word_idx,
         ('0x' || substr(v.hx, 16 * t.i + 15, 2) || substr(v.hx, 16 * t.i + 13, 2)
               || substr(v.hx, 16 * t.i + 11, 2) || substr(v.hx, 16 * t.i + 9, 2)
               || substr(v.hx, 16 * t.i + 7, 2) || substr(v.hx, 16 * t.i + 5, 2)
               || substr(v.hx, 16 * t.i + 3, 2) || substr(v.hx, 16 * t.i + 1, 2))::UBIGINT AS u
  FROM valid v CROSS JOIN range(128) t(i)
),
words AS (
  SELECT "partition", "offset", "timestamp", "key", word_idx, u,
         CASE WHEN u >= 9223372036854775808 THEN -((18446744073709551615 - u)::BIGINT) - 1
              ELSE u::BIGINT END AS word
  FROM uwords
),
hits AS (
  SELECT "partition", "offset", "timestamp", "key", word_idx, word,
         ((u >> 62) & 3)::BIGINT AS HEAD,
         ((u >> 58) & 15)::BIGINT AS FPGA,
         (((u >> 49) & 511) + 1)::BIGINT AS TDC_CHANNEL,
         ((u >> 17) & 4294967295)::BIGINT AS ORBIT_CNT,
         ((u >> 5) & 4095)::BIGINT AS BX_COUNTER,
         ((u & 31)::BIGINT - 1) AS TDC_MEANS,
         time_bucket(INTERVAL '500 milliseconds', "timestamp") AS batch_start
  FROM words
),
triggers AS (
  SELECT * FROM hits WHERE TDC_CHANNEL = 139 AND ORBIT_CNT % 10000 = 0
),
occ AS (
  SELECT FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT" FROM hits GROUP BY ALL
),
event_rows AS (
  SELECT h.* FROM hits h JOIN triggers t ON h.ORBIT_CNT = t.ORBIT_CNT
),
batch_event_rows AS (
  SELECT h.* FROM hits h JOIN triggers t ON h.ORBIT_CNT = t.ORBIT_CNT AND h.batch_start = t.batch_start
),
files AS (
  SELECT path, length, content, hex(content) AS hx FROM raw_files
),
file_records AS (
  SELECT path, i::BIGINT AS record_index, unhex(substr(hx, 2048 * i + 1, 2048)) AS "value",
         substr(hx, 2048 * i + 1, 2048) AS rhx
  FROM (SELECT path, hx, unnest(range(length // 1024)) AS i FROM files WHERE length % 1024 = 0)
),
file_uwords AS (
  SELECT r.path, r.record_index, t.i::INTEGER AS word_idx,
         ('0x' || substr(r.rhx, 16 * t.i + 15, 2) || substr(r.rhx, 16 * t.i + 13, 2)
               || substr(r.rhx, 16 * t.i + 11, 2) || substr(r.rhx, 16 * t.i + 9, 2)
               || substr(r.rhx, 16 * t.i + 7, 2) || substr(r.rhx, 16 * t.i + 5, 2)
               || substr(r.rhx, 16 * t.i + 3, 2) || substr(r.rhx, 16 * t.i + 1, 2))::UBIGINT AS u
  FROM file_records r CROSS JOIN range(128) t(i)
),
file_hits AS (
  SELECT path, record_index, word_idx,
         ((u >> 62) & 3)::BIGINT AS HEAD,
         ((u >> 58) & 15)::BIGINT AS FPGA,
         (((u >> 49) & 511) + 1)::BIGINT AS TDC_CHANNEL,
         ((u >> 17) & 4294967295)::BIGINT AS ORBIT_CNT,
         ((u >> 5) & 4095)::BIGINT AS BX_COUNTER,
         ((u & 31)::BIGINT - 1) AS TDC_MEANS
  FROM file_uwords
),
commits AS (
  SELECT DISTINCT * FROM consumer_commits
),
newest_commits AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time, commits FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn,
           count(*) OVER (PARTITION BY group_id, topic, "partition")::BIGINT AS commits
    FROM commits) WHERE rn = 1
)
"""

HIT_COLS = '"partition", "offset", word_idx, HEAD, FPGA, TDC_CHANNEL, ORBIT_CNT, BX_COUNTER, TDC_MEANS'
EVENT_ORDER = "FPGA, TDC_CHANNEL, ORBIT_CNT, BX_COUNTER, TDC_MEANS"

# Final SELECT of each query, run after DETECTOR_HITS_SQL.
UNPACK_HITS_SQL = f"SELECT {HIT_COLS} FROM hits"

MESSAGE_WORDS_SQL = 'SELECT "partition", "offset", word_idx, word FROM words'

BIT_FIELDS_SQL = "SELECT DISTINCT word, HEAD, FPGA, TDC_CHANNEL, ORBIT_CNT, BX_COUNTER, TDC_MEANS FROM hits"

MESSAGE_PAYLOAD_SQL = 'SELECT "value" FROM records'

BINARY_RECORD_SCAN_SQL = 'SELECT path, record_index, "value" FROM file_records'

RECORD_COUNT_SQL = """SELECT coalesce(sum(CASE WHEN length % 1024 = 0 THEN length // 1024 ELSE 0 END), 0)::BIGINT AS records,
        count(*) FILTER (WHERE length % 1024 <> 0)::BIGINT AS rejected_files FROM raw_files"""

PAYLOAD_VALIDATION_SQL = """SELECT "partition", "offset", octet_length("value")::BIGINT AS length,
        CASE WHEN "value" IS NULL THEN 'null' WHEN octet_length("value") < 1024 THEN 'short' ELSE 'long' END AS status
        FROM records WHERE "value" IS NULL OR octet_length("value") <> 1024"""

OCCUPANCY_SQL = "SELECT FPGA, TDC_CHANNEL, \"COUNT\" FROM occ"

REPEAT_RECORDS_SQL = """SELECT it.i::BIGINT AS iteration, path, record_index, "value"
        FROM file_records CROSS JOIN range(1, 4) it(i)"""

BINARY_TOPIC_SINK_SQL = 'SELECT NULL::BLOB AS "key", "value" FROM file_records'

MESSAGE_DEDUP_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
        timestampType, "key", "value" FROM daq_messages"""

DUPLICATE_DELIVERIES_SQL = """SELECT topic, "partition", "offset", count(*)::BIGINT AS deliveries
        FROM daq_messages GROUP BY ALL HAVING count(*) > 1"""

REPEATED_PAYLOADS_SQL = """SELECT first("partition" ORDER BY "partition", "offset") AS "partition",
        first("offset" ORDER BY "partition", "offset") AS "offset", count(*)::BIGINT AS copies,
        count(*) FILTER (WHERE "key" IS NULL)::BIGINT AS keyless
        FROM records WHERE "value" IS NOT NULL GROUP BY "value" HAVING count(*) >= 2"""

OUT_OF_ORDER_RECORDS_SQL = """SELECT "partition", "offset", "timestamp",
        (epoch_ms(newest) - epoch_ms("timestamp"))::BIGINT AS lateness_ms FROM (
          SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM records)
        WHERE newest > "timestamp" """

LATEST_COMMITS_SQL = "SELECT * FROM newest_commits"

CONSUMER_LAG_SQL = """SELECT c.group_id, c."partition", c.committed_offset,
        coalesce(e.log_end, 0)::BIGINT AS log_end, (coalesce(e.log_end, 0) - c.committed_offset)::BIGINT AS lag
        FROM newest_commits c LEFT JOIN (
          SELECT "partition", max("offset") + 1 AS log_end FROM daq_messages WHERE topic = 'dtr.raw.v1' GROUP BY ALL
        ) e USING ("partition") WHERE c.topic = 'dtr.raw.v1'"""

PARTITION_LOAD_SQL = """SELECT "partition", count(*)::BIGINT AS records,
        coalesce(sum(octet_length("value")), 0)::BIGINT AS bytes, count(DISTINCT "key")::BIGINT AS links,
        count(*) FILTER (WHERE "key" IS NULL)::BIGINT AS keyless,
        count(*) / sum(count(*)) OVER () AS share FROM records GROUP BY ALL"""

THROUGHPUT_PER_SECOND_SQL = """SELECT date_trunc('second', "timestamp") AS second_start, count(*)::BIGINT AS records,
        coalesce(sum(octet_length("value")), 0)::BIGINT AS bytes FROM records GROUP BY ALL"""

RAW_FILE_INVENTORY_SQL = """SELECT path, (length // 1024)::BIGINT AS records, (length % 1024)::BIGINT AS partial_bytes,
        CASE WHEN length = 0 THEN 'empty' WHEN length % 1024 > 0 THEN 'partial' ELSE 'ok' END AS status
        FROM raw_files"""

DUPLICATE_RAW_FILES_SQL = """SELECT path, original FROM (
        SELECT path, min(path) OVER (PARTITION BY content) AS original FROM raw_files WHERE length > 0)
        WHERE path <> original"""

PADDING_WORDS_SQL = """SELECT "partition", "offset", count(*)::BIGINT AS zero_words, min(word_idx)::INTEGER AS first_zero
        FROM words WHERE word = 0 GROUP BY ALL"""

EVENT_HITS_BY_BATCH_SQL = f"SELECT batch_start, {HIT_COLS} FROM batch_event_rows"

EVENTS_PER_ORBIT_SQL = """SELECT t.ORBIT_CNT, t.trigger_hits, h.hits, h.boards, h.messages FROM
        (SELECT ORBIT_CNT, count(*)::BIGINT AS trigger_hits FROM triggers GROUP BY ALL) t JOIN
        (SELECT ORBIT_CNT, count(*)::BIGINT AS hits, count(DISTINCT FPGA)::BIGINT AS boards,
                count(DISTINCT ("partition", "offset"))::BIGINT AS messages FROM hits GROUP BY ALL) h USING (ORBIT_CNT)"""

LATE_EVENT_HITS_SQL = """SELECT "partition", "offset", word_idx, ORBIT_CNT, batch_start FROM hits h
        WHERE ORBIT_CNT IN (SELECT ORBIT_CNT FROM triggers)
          AND NOT EXISTS (SELECT 1 FROM triggers t WHERE t.ORBIT_CNT = h.ORBIT_CNT AND t.batch_start = h.batch_start)"""

TRIGGER_RATE_BY_MINUTE_SQL = """SELECT m.minute_start, m.messages, coalesce(t.trigger_hits, 0)::BIGINT AS trigger_hits,
        coalesce(t.triggered_orbits, 0)::BIGINT AS triggered_orbits FROM
        (SELECT date_trunc('minute', "timestamp") AS minute_start, count(*)::BIGINT AS messages FROM valid GROUP BY ALL) m
        LEFT JOIN (SELECT date_trunc('minute', "timestamp") AS minute_start, count(*) AS trigger_hits,
                          count(DISTINCT ORBIT_CNT) AS triggered_orbits FROM triggers GROUP BY ALL) t USING (minute_start)"""

EVENT_SIZE_DISTRIBUTION_SQL = """SELECT hits, count(*)::BIGINT AS orbits FROM (
        SELECT ORBIT_CNT, count(*)::BIGINT AS hits FROM hits WHERE ORBIT_CNT IN (SELECT ORBIT_CNT FROM triggers)
        GROUP BY ALL) GROUP BY ALL"""

ORBIT_MULTIPLICITY_SQL = """SELECT n, count(*)::BIGINT AS orbits FROM (
        SELECT ORBIT_CNT, count(*)::BIGINT AS n FROM hits GROUP BY ALL) GROUP BY ALL"""

LINK_OCCUPANCY_SQL = """SELECT decode("key") AS link, FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT"
        FROM hits GROUP BY ALL"""

NOISY_CHANNELS_SQL = """SELECT * FROM (
        SELECT row_number() OVER (ORDER BY "COUNT" DESC, FPGA, TDC_CHANNEL)::INTEGER AS rank, FPGA, TDC_CHANNEL, "COUNT",
               "COUNT" / sum("COUNT") OVER () AS share FROM occ) WHERE rank <= 20"""

SILENT_CHANNELS_SQL = """SELECT f.i::BIGINT AS FPGA, (c.i + 1)::BIGINT AS TDC_CHANNEL
        FROM range(16) f(i) CROSS JOIN range(512) c(i)
        WHERE NOT EXISTS (SELECT 1 FROM occ o WHERE o.FPGA = f.i AND o.TDC_CHANNEL = c.i + 1)"""

HEAD_DISTRIBUTION_SQL = """SELECT HEAD, count(*)::BIGINT AS hits, count(DISTINCT ("partition", "offset"))::BIGINT AS messages
        FROM hits GROUP BY ALL"""

TRIGGER_FILTER_SQL = f"SELECT {HIT_COLS} FROM triggers"

TRIGGER_ORBITS_SQL = "SELECT ORBIT_CNT FROM triggers"

EVENT_HITS_SQL = f"SELECT {HIT_COLS} FROM event_rows"

EVENT_HITS_DEDUP_SQL = f"SELECT {HIT_COLS} FROM hits WHERE ORBIT_CNT IN (SELECT ORBIT_CNT FROM triggers)"

OCCUPANCY_DOCUMENT_SQL = """SELECT coalesce(list(FPGA ORDER BY FPGA, TDC_CHANNEL), []) AS FPGA,
        coalesce(list(TDC_CHANNEL ORDER BY FPGA, TDC_CHANNEL), []) AS TDC_CHANNEL,
        coalesce(list("COUNT" ORDER BY FPGA, TDC_CHANNEL), []) AS "COUNT" FROM occ"""

EVENT_DOCUMENT_SQL = f"""SELECT coalesce(list(FPGA ORDER BY {EVENT_ORDER}), []) AS FPGA,
        coalesce(list(TDC_CHANNEL ORDER BY {EVENT_ORDER}), []) AS TDC_CHANNEL,
        coalesce(list(ORBIT_CNT ORDER BY {EVENT_ORDER}), []) AS ORBIT_CNT,
        coalesce(list(BX_COUNTER ORDER BY {EVENT_ORDER}), []) AS BX_COUNTER,
        coalesce(list(TDC_MEANS ORDER BY {EVENT_ORDER}), []) AS TDC_MEANS FROM event_rows"""

JSON_MESSAGES_SQL = """SELECT to_json(struct_pack(FPGA := FPGA, TDC_CHANNEL := TDC_CHANNEL, "COUNT" := "COUNT"))::VARCHAR
        AS "value" FROM occ"""

JSON_TOPIC_SINK_SQL = """SELECT NULL::VARCHAR AS "key", to_json(struct_pack(FPGA := FPGA, TDC_CHANNEL := TDC_CHANNEL,
        ORBIT_CNT := ORBIT_CNT, BX_COUNTER := BX_COUNTER, TDC_MEANS := TDC_MEANS))::VARCHAR AS "value"
        FROM hits WHERE ORBIT_CNT IN (SELECT ORBIT_CNT FROM triggers)"""

OCCUPANCY_BY_BATCH_SQL = """SELECT batch_start, FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT" FROM hits GROUP BY ALL"""

RESUME_AFTER_STOP_SQL = """SELECT r."partition", r."offset", r."timestamp", r."key", r."value" FROM records r
        LEFT JOIN (SELECT "partition", committed_offset FROM newest_commits
                   WHERE group_id = 'dt-monitor' AND topic = 'dtr.raw.v1') c USING ("partition")
        WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset"""

EMPTY_BATCH_GATE_SQL = """SELECT g.batch_start, coalesce(b.emits, false) AS emits FROM (
          SELECT unnest(range(min(s), max(s) + INTERVAL '500 milliseconds', INTERVAL '500 milliseconds')) AS batch_start
          FROM (SELECT time_bucket(INTERVAL '500 milliseconds', "timestamp") AS s FROM records)) g
        LEFT JOIN (SELECT time_bucket(INTERVAL '500 milliseconds', "timestamp") AS batch_start,
                          bool_or("value" IS NOT NULL AND octet_length("value") >= 1024) AS emits
                   FROM records GROUP BY ALL) b USING (batch_start)"""

TRIGGER_GATE_SQL = """SELECT batch_start, bool_or(TDC_CHANNEL = 139 AND ORBIT_CNT % 10000 = 0) AS has_trigger
        FROM hits GROUP BY ALL"""

LINK_SESSIONS_SQL = """SELECT link, min("timestamp") AS session_start, max("timestamp") AS session_end,
        count(*)::BIGINT AS records FROM (
          SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev >= INTERVAL '30 seconds' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY link ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
          FROM (SELECT decode("key") AS link, "timestamp", "partition", "offset",
                       lag("timestamp") OVER (PARTITION BY decode("key") ORDER BY "timestamp", "partition", "offset") AS prev
                FROM records WHERE "key" IS NOT NULL))
        GROUP BY link, session"""

ORBIT_SPAN_PER_MESSAGE_SQL = """SELECT "partition", "offset", min(ORBIT_CNT) FILTER (WHERE word <> 0) AS min_orbit,
        max(ORBIT_CNT) FILTER (WHERE word <> 0) AS max_orbit,
        count(DISTINCT ORBIT_CNT) FILTER (WHERE word <> 0)::BIGINT AS orbits FROM hits GROUP BY ALL"""

LINK_ORBIT_REGRESSIONS_SQL = """SELECT link, "partition", "offset", prev_max_orbit, min_orbit,
        prev_max_orbit - min_orbit AS regression FROM (
          SELECT *, lag(max_orbit) OVER (PARTITION BY link ORDER BY "timestamp", "partition", "offset") AS prev_max_orbit
          FROM (SELECT decode(any_value("key")) AS link, any_value("timestamp") AS "timestamp", "partition", "offset",
                       min(ORBIT_CNT) FILTER (WHERE word <> 0) AS min_orbit,
                       max(ORBIT_CNT) FILTER (WHERE word <> 0) AS max_orbit
                FROM hits GROUP BY "partition", "offset")
          WHERE link IS NOT NULL AND min_orbit IS NOT NULL)
        WHERE min_orbit < prev_max_orbit"""

LINK_NOISY_CHANNELS_SQL = """SELECT link, FPGA, TDC_CHANNEL, "COUNT", neighbour_max,
        "COUNT" / greatest(neighbour_max, 1) AS ratio FROM (
          SELECT a.link, a.FPGA, a.TDC_CHANNEL, a."COUNT", coalesce(max(b."COUNT"), 0) AS neighbour_max
          FROM (SELECT decode("key") AS link, FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT"
                FROM hits WHERE "key" IS NOT NULL AND word <> 0 GROUP BY ALL) a
          LEFT JOIN (SELECT decode("key") AS link, FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT"
                     FROM hits WHERE "key" IS NOT NULL AND word <> 0 GROUP BY ALL) b
            ON a.link = b.link AND a.FPGA = b.FPGA AND b.TDC_CHANNEL <> a.TDC_CHANNEL
               AND abs(b.TDC_CHANNEL - a.TDC_CHANNEL) <= 2
          GROUP BY a.link, a.FPGA, a.TDC_CHANNEL, a."COUNT")
        WHERE "COUNT" > 5 * greatest(neighbour_max, 1) AND "COUNT" >= 100"""

BX_HISTOGRAM_SQL = "SELECT FPGA, BX_COUNTER, count(*)::BIGINT AS hits FROM hits GROUP BY ALL"

RAW_FILE_HITS_SQL = "SELECT * FROM file_hits"

RAW_FILE_EVENTS_PER_ORBIT_SQL = """SELECT t.ORBIT_CNT, t.trigger_hits, h.hits, h.boards, h.records FROM
        (SELECT ORBIT_CNT, count(*)::BIGINT AS trigger_hits FROM file_hits
         WHERE TDC_CHANNEL = 139 AND ORBIT_CNT % 10000 = 0 GROUP BY ALL) t JOIN
        (SELECT ORBIT_CNT, count(*)::BIGINT AS hits, count(DISTINCT FPGA)::BIGINT AS boards,
                count(DISTINCT (path, record_index))::BIGINT AS records FROM file_hits GROUP BY ALL) h USING (ORBIT_CNT)"""

RAW_FILE_OCCUPANCY_SQL = 'SELECT FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT" FROM file_hits GROUP BY ALL'

EVENT_DOCUMENTS_PER_ORBIT_SQL = """SELECT ORBIT_CNT,
        list(FPGA ORDER BY FPGA, TDC_CHANNEL, BX_COUNTER, TDC_MEANS) AS FPGA,
        list(TDC_CHANNEL ORDER BY FPGA, TDC_CHANNEL, BX_COUNTER, TDC_MEANS) AS TDC_CHANNEL,
        list(BX_COUNTER ORDER BY FPGA, TDC_CHANNEL, BX_COUNTER, TDC_MEANS) AS BX_COUNTER,
        list(TDC_MEANS ORDER BY FPGA, TDC_CHANNEL, BX_COUNTER, TDC_MEANS) AS TDC_MEANS
        FROM event_rows GROUP BY ORBIT_CNT"""

APPROX_HEAVY_CHANNELS_SQL = """SELECT FPGA, TDC_CHANNEL, "COUNT"::DOUBLE AS count_est FROM occ
        WHERE "COUNT" >= 0.01 * (SELECT sum("COUNT") FROM occ)"""

OFFSET_GAPS_SQL = """SELECT topic, "partition", gap_start, gap_end, gap_end - gap_start + 1 AS missing FROM (
          SELECT topic, "partition", coalesce(lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") + 1, 0)
                 AS gap_start, "offset" - 1 AS gap_end
          FROM (SELECT DISTINCT topic, "partition", "offset" FROM daq_messages))
        WHERE gap_end >= gap_start"""

COMMIT_REWINDS_SQL = """SELECT group_id, topic, "partition", commit_time, committed_offset, previous_high,
        previous_high - committed_offset AS rewind FROM (
          SELECT c.*, (SELECT max(e.committed_offset) FROM commits e
                       WHERE e.group_id = c.group_id AND e.topic = c.topic AND e."partition" = c."partition"
                         AND e.commit_time < c.commit_time) AS previous_high
          FROM (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM commits) c)
        WHERE committed_offset < previous_high"""

BATCH_LATENCY_SQL = """SELECT DISTINCT run_id, batch_id, trigger_start, input_rows, add_batch_ms AS processing_ms, trigger_ms,
        500 - trigger_ms AS margin_ms, trigger_ms > 500 AS late FROM monitor_progress WHERE add_batch_ms IS NOT NULL"""

TRIGGER_TIME_BOX_SQL = """SELECT h.FPGA, h.BX_COUNTER - t.BX_COUNTER AS bx_delta, count(*)::BIGINT AS pairs
        FROM hits h JOIN triggers t USING (ORBIT_CNT)
        WHERE h.word <> 0 AND NOT (h.TDC_CHANNEL = 139 AND h.ORBIT_CNT % 10000 = 0) GROUP BY ALL"""

RUN_REPORT_SQL = """SELECT run, f.files, f.copies, f.rejected, f.records, coalesce(h.hits, 0) AS hits, coalesce(h.channels, 0) AS channels,
        h.first_orbit, h.last_orbit, coalesce(h.triggered_orbits, 0) AS triggered_orbits FROM (
          SELECT coalesce(string_split(path, '/')[-2], '') AS run, count(*)::BIGINT AS files, count_if(copy)::BIGINT AS copies,
                 count_if(NOT copy AND length % 1024 > 0)::BIGINT AS rejected,
                 coalesce(sum(length // 1024) FILTER (WHERE NOT copy AND length % 1024 = 0), 0)::BIGINT AS records
          FROM (SELECT path, length, length > 0 AND path > min(path) OVER (PARTITION BY content) AS copy FROM raw_files) GROUP BY ALL) f
        LEFT JOIN (
          SELECT string_split(path, '/')[-2] AS run, count(*)::BIGINT AS hits, count(DISTINCT (FPGA, TDC_CHANNEL))::BIGINT AS channels,
                 min(ORBIT_CNT) AS first_orbit, max(ORBIT_CNT) AS last_orbit,
                 count(DISTINCT ORBIT_CNT) FILTER (WHERE TDC_CHANNEL = 139 AND ORBIT_CNT % 10000 = 0)::BIGINT AS triggered_orbits
          FROM file_hits
          WHERE (HEAD, FPGA, TDC_CHANNEL, ORBIT_CNT, BX_COUNTER, TDC_MEANS) <> (0, 0, 1, 0, 0, -1)
            AND path NOT IN (SELECT path FROM (SELECT path, min(path) OVER (PARTITION BY content) AS original FROM raw_files) WHERE path <> original)
          GROUP BY ALL) h USING (run)"""

# Every readout record once, by its first 1024 bytes, and where it occurs.
READOUT_ARCHIVE_SQL = """SELECT orbit_block, FPGA, sum(n)::BIGINT AS hits, count(*)::BIGINT AS records,
        coalesce(sum(n) FILTER (WHERE in_topic), 0)::BIGINT AS topic_hits, coalesce(sum(n) FILTER (WHERE in_files), 0)::BIGINT AS file_hits
        FROM (SELECT rhx, bool_or(s = 1) AS in_topic, bool_or(s = 2) AS in_files FROM
                (SELECT substr(hx, 1, 2048) AS rhx, 1 AS s FROM valid UNION ALL SELECT rhx, 2 FROM file_records) GROUP BY ALL)
        JOIN (SELECT rhx, ORBIT_CNT // 1000000 AS orbit_block, FPGA, count(*) AS n FROM
                (SELECT substr(v.hx, 1, 2048) AS rhx, word_idx, ORBIT_CNT, FPGA FROM hits h JOIN valid v USING ("partition", "offset")
                 UNION SELECT rhx, word_idx, ORBIT_CNT, FPGA FROM file_hits JOIN file_records USING (path, record_index))
              GROUP BY ALL) USING (rhx) GROUP BY ALL"""

CHANNEL_DROPOUTS_SQL = """SELECT FPGA, TDC_CHANNEL, hits, coalesce(g.len, 0)::BIGINT AS silent_minutes, g.silent_from, coalesce(g.missed, 0)::BIGINT AS missed_board_hits
        FROM (SELECT FPGA, TDC_CHANNEL, count(*)::BIGINT AS hits FROM hits WHERE word <> 0 GROUP BY ALL)
        LEFT JOIN (
          SELECT *, row_number() OVER (PARTITION BY FPGA, TDC_CHANNEL ORDER BY len DESC, silent_from) AS rn
          FROM (SELECT FPGA, TDC_CHANNEL, run, count(*) AS len, min(m) AS silent_from, sum(bn) AS missed FROM (SELECT p.FPGA, p.TDC_CHANNEL, b.m, b.bn, c.m IS NULL AS silent,
                       count(c.m) OVER (PARTITION BY p.FPGA, p.TDC_CHANNEL ORDER BY b.m) AS run
                FROM (SELECT DISTINCT FPGA, TDC_CHANNEL FROM hits WHERE word <> 0) p
                JOIN (SELECT FPGA, date_trunc('minute', "timestamp") AS m, count(*) AS bn FROM hits WHERE word <> 0 GROUP BY ALL) b USING (FPGA)
                LEFT JOIN (SELECT DISTINCT FPGA, TDC_CHANNEL, date_trunc('minute', "timestamp") AS m FROM hits WHERE word <> 0) c
                  ON c.FPGA = p.FPGA AND c.TDC_CHANNEL = p.TDC_CHANNEL AND c.m = b.m)
          WHERE silent GROUP BY FPGA, TDC_CHANNEL, run)) g USING (FPGA, TDC_CHANNEL) WHERE coalesce(g.rn, 1) = 1"""

# Words of messages that are too short for 128 words count under the fourth setting.
MONITOR_SETTINGS_SQL = """, settings(setting, batch_ms, nwords, channel, prescale) AS (VALUES (1, 500, 128, 139, 10000), (2, 100, 128, 139, 10000),
          (3, 5000, 128, 139, 10000), (4, 500, 64, 139, 10000), (5, 500, 128, 139, 1000), (6, 500, 128, 77, 10000)),
        read AS (SELECT s.*, r."partition", r."offset", r.hx, epoch_ms(r."timestamp") // batch_ms AS batch
          FROM settings s JOIN records r ON octet_length(r."value") >= 8 * s.nwords),
        chosen AS (SELECT r.*, ((u >> 17) & 4294967295)::BIGINT AS orbit, ((u >> 49) & 511) + 1 = channel AND ((u >> 17) & 4294967295) % prescale = 0 AS trig
          FROM (SELECT r.*, ('0x' || substr(hx, 16 * t.i + 15, 2) || substr(hx, 16 * t.i + 13, 2) || substr(hx, 16 * t.i + 11, 2)
              || substr(hx, 16 * t.i + 9, 2) || substr(hx, 16 * t.i + 7, 2) || substr(hx, 16 * t.i + 5, 2) || substr(hx, 16 * t.i + 3, 2)
              || substr(hx, 16 * t.i + 1, 2))::UBIGINT AS u FROM read r CROSS JOIN range(128) t(i) WHERE t.i < nwords) r),
        orbits AS (SELECT *, sum(k) OVER (PARTITION BY setting, orbit) AS anywhere FROM
          (SELECT setting, batch, orbit, count(*) AS n, count(*) FILTER (WHERE trig) AS k FROM chosen GROUP BY ALL))
        SELECT setting::INTEGER AS setting, batch_ms::BIGINT AS batch_ms, nwords::BIGINT AS nwords, channel::BIGINT AS channel, prescale::BIGINT AS prescale,
          (SELECT count(DISTINCT batch) FROM read r WHERE r.setting = s.setting)::BIGINT AS batches,
          (SELECT count(*) FROM chosen r WHERE r.setting = s.setting)::BIGINT AS hits,
          (SELECT count(DISTINCT batch) FROM orbits r WHERE r.setting = s.setting AND k > 0)::BIGINT AS event_batches,
          (SELECT coalesce(sum(n * k), 0) FROM orbits r WHERE r.setting = s.setting)::BIGINT AS event_entries,
          (SELECT coalesce(sum(n), 0) FROM orbits r WHERE r.setting = s.setting AND k = 0 AND anywhere > 0)::BIGINT AS lost_hits
        FROM settings s"""

QUERY_BODIES_SQL = {
    "batch_latency": BATCH_LATENCY_SQL,
    "trigger_time_box": TRIGGER_TIME_BOX_SQL,
    "run_report": RUN_REPORT_SQL,
    "unpack_hits": UNPACK_HITS_SQL,
    "message_words": MESSAGE_WORDS_SQL,
    "bit_fields": BIT_FIELDS_SQL,
    "message_payload": MESSAGE_PAYLOAD_SQL,
    "binary_record_scan": BINARY_RECORD_SCAN_SQL,
    "record_count": RECORD_COUNT_SQL,
    "payload_validation": PAYLOAD_VALIDATION_SQL,
    "occupancy": OCCUPANCY_SQL,
    "repeat_records": REPEAT_RECORDS_SQL,
    "binary_topic_sink": BINARY_TOPIC_SINK_SQL,
    "message_dedup": MESSAGE_DEDUP_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "repeated_payloads": REPEATED_PAYLOADS_SQL,
    "out_of_order_records": OUT_OF_ORDER_RECORDS_SQL,
    "latest_commits": LATEST_COMMITS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "partition_load": PARTITION_LOAD_SQL,
    "throughput_per_second": THROUGHPUT_PER_SECOND_SQL,
    "raw_file_inventory": RAW_FILE_INVENTORY_SQL,
    "duplicate_raw_files": DUPLICATE_RAW_FILES_SQL,
    "padding_words": PADDING_WORDS_SQL,
    "event_hits_by_batch": EVENT_HITS_BY_BATCH_SQL,
    "events_per_orbit": EVENTS_PER_ORBIT_SQL,
    "late_event_hits": LATE_EVENT_HITS_SQL,
    "trigger_rate_by_minute": TRIGGER_RATE_BY_MINUTE_SQL,
    "event_size_distribution": EVENT_SIZE_DISTRIBUTION_SQL,
    "orbit_multiplicity": ORBIT_MULTIPLICITY_SQL,
    "link_occupancy": LINK_OCCUPANCY_SQL,
    "noisy_channels": NOISY_CHANNELS_SQL,
    "silent_channels": SILENT_CHANNELS_SQL,
    "head_distribution": HEAD_DISTRIBUTION_SQL,
    "trigger_filter": TRIGGER_FILTER_SQL,
    "trigger_orbits": TRIGGER_ORBITS_SQL,
    "event_hits": EVENT_HITS_SQL,
    "event_hits_dedup": EVENT_HITS_DEDUP_SQL,
    "occupancy_document": OCCUPANCY_DOCUMENT_SQL,
    "event_document": EVENT_DOCUMENT_SQL,
    "json_messages": JSON_MESSAGES_SQL,
    "json_topic_sink": JSON_TOPIC_SINK_SQL,
    "occupancy_by_batch": OCCUPANCY_BY_BATCH_SQL,
    "resume_after_stop": RESUME_AFTER_STOP_SQL,
    "empty_batch_gate": EMPTY_BATCH_GATE_SQL,
    "trigger_gate": TRIGGER_GATE_SQL,
    "link_sessions": LINK_SESSIONS_SQL,
    "orbit_span_per_message": ORBIT_SPAN_PER_MESSAGE_SQL,
    "link_orbit_regressions": LINK_ORBIT_REGRESSIONS_SQL,
    "link_noisy_channels": LINK_NOISY_CHANNELS_SQL,
    "bx_histogram": BX_HISTOGRAM_SQL,
    "raw_file_hits": RAW_FILE_HITS_SQL,
    "raw_file_events_per_orbit": RAW_FILE_EVENTS_PER_ORBIT_SQL,
    "raw_file_occupancy": RAW_FILE_OCCUPANCY_SQL,
    "event_documents_per_orbit": EVENT_DOCUMENTS_PER_ORBIT_SQL,
    "approx_heavy_channels": APPROX_HEAVY_CHANNELS_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "commit_rewinds": COMMIT_REWINDS_SQL,
    "readout_archive": READOUT_ARCHIVE_SQL,
    "channel_dropouts": CHANNEL_DROPOUTS_SQL,
    "monitor_settings": MONITOR_SETTINGS_SQL,
}


def _doc(fields: str, order: str) -> str:
    parts = ", ".join(f'"{f}" := list("{f}" ORDER BY {order})' for f in fields.split(", "))
    return f"to_json(struct_pack({parts}))::VARCHAR"


OCC_DOC = _doc("FPGA, TDC_CHANNEL, COUNT", "FPGA, TDC_CHANNEL")
EVENT_DOC = _doc("FPGA, TDC_CHANNEL, ORBIT_CNT, BX_COUNTER, TDC_MEANS", EVENT_ORDER)

# Streaming jobs: what they publish over the whole bounded stream.
STREAM_OCCUPANCY_SQL = f"""SELECT batch_start, {OCC_DOC} AS "value" FROM (
        SELECT batch_start, FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT" FROM hits GROUP BY ALL) GROUP BY batch_start"""

STREAM_EVENTS_SQL = f"""SELECT batch_start, {EVENT_DOC} AS "value" FROM batch_event_rows GROUP BY batch_start"""

STREAM_EVENTS_DEDUP_SQL = f"""SELECT batch_start, {EVENT_DOC} AS "value" FROM hits h
        WHERE (batch_start, ORBIT_CNT) IN (SELECT (batch_start, ORBIT_CNT) FROM triggers) GROUP BY batch_start"""

DETECTOR_STREAM_MONITOR_SQL = f"""SELECT batch_start, 'occupancy' AS doc, {OCC_DOC} AS "value" FROM (
          SELECT batch_start, FPGA, TDC_CHANNEL, count(*)::BIGINT AS "COUNT" FROM hits GROUP BY ALL) GROUP BY batch_start
        UNION ALL
        SELECT batch_start, 'event' AS doc, {EVENT_DOC} AS "value" FROM batch_event_rows GROUP BY batch_start"""

STREAM_MICRO_BATCHES_SQL = """SELECT time_bucket(INTERVAL '500 milliseconds', "timestamp") AS batch_start,
        count(*) FILTER (WHERE "value" IS NOT NULL AND octet_length("value") >= 1024)::BIGINT AS messages,
        count(*) FILTER (WHERE "value" IS NULL OR octet_length("value") < 1024)::BIGINT AS invalid,
        (128 * count(*) FILTER (WHERE "value" IS NOT NULL AND octet_length("value") >= 1024))::BIGINT AS hits
        FROM records GROUP BY ALL HAVING messages > 0"""

TOPIC_SOURCE_SQL = 'SELECT "partition", "offset", "timestamp", "value" FROM records'

WINDOWED_OCCUPANCY_SQL = """SELECT date_trunc('minute', "timestamp") AS window_start, FPGA, TDC_CHANNEL,
        count(*)::BIGINT AS "COUNT" FROM hits GROUP BY ALL"""

CUMULATIVE_OCCUPANCY_STREAM_SQL = 'SELECT FPGA, TDC_CHANNEL, "COUNT" FROM occ'

SLIDING_TRIGGER_RATE_SQL = """SELECT window_start, count(*)::BIGINT AS trigger_hits,
        count(DISTINCT ORBIT_CNT)::BIGINT AS triggered_orbits FROM (
          SELECT ORBIT_CNT, to_timestamp((floor(epoch_ms("timestamp") / 10000) * 10 - 10 * k.i)::DOUBLE) AS window_start
          FROM triggers CROSS JOIN range(6) k(i)) GROUP BY ALL"""

STREAM_EVENT_BUILDING_SQL = """SELECT h.ORBIT_CNT, t.trigger_time, count(*)::BIGINT AS hits,
        count(*) FILTER (WHERE h."timestamp" > t.trigger_time)::BIGINT AS late_hits
        FROM hits h JOIN (SELECT ORBIT_CNT, min("timestamp") AS trigger_time FROM triggers GROUP BY ALL) t USING (ORBIT_CNT)
        WHERE abs(epoch_us(h."timestamp") - epoch_us(t.trigger_time)) <= 10000000 GROUP BY ALL"""

STREAM_REPLAY_SQL = """SELECT b.i::BIGINT AS batch_id, least(1000, n.total - 1000 * b.i)::BIGINT AS "rows"
        FROM (SELECT 2 * count(*) AS total FROM file_records) n
        CROSS JOIN range((SELECT (2 * count(*) + 999) // 1000 FROM file_records)) b(i)"""

RAW_FILE_REPLAY_SQL = """SELECT p.i::BIGINT AS pass, path, record_index, "value" FROM file_records CROSS JOIN range(1, 3) p(i)"""

STREAM_BODIES_SQL = {
    "stream_occupancy": STREAM_OCCUPANCY_SQL,
    "stream_events": STREAM_EVENTS_SQL,
    "stream_events_dedup": STREAM_EVENTS_DEDUP_SQL,
    "detector_stream_monitor": DETECTOR_STREAM_MONITOR_SQL,
    "stream_pipeline": DETECTOR_STREAM_MONITOR_SQL,
    "stream_micro_batches": STREAM_MICRO_BATCHES_SQL,
    "topic_source": TOPIC_SOURCE_SQL,
    "windowed_occupancy": WINDOWED_OCCUPANCY_SQL,
    "cumulative_occupancy_stream": CUMULATIVE_OCCUPANCY_STREAM_SQL,
    "sliding_trigger_rate": SLIDING_TRIGGER_RATE_SQL,
    "stream_event_building": STREAM_EVENT_BUILDING_SQL,
    "stream_replay": STREAM_REPLAY_SQL,
    "raw_file_replay": RAW_FILE_REPLAY_SQL,
    "raw_file_stream": BINARY_RECORD_SCAN_SQL,
}


def reference_sql() -> dict[str, str]:
    """Complete DuckDB statements, keyed by query name."""
    bodies = {**QUERY_BODIES_SQL, **STREAM_BODIES_SQL}
    return {name: DETECTOR_HITS_SQL + body for name, body in bodies.items()}
