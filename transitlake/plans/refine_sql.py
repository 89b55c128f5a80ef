"""The silver refinement stated once more in plain SQL, for DuckDB.

It shares no code with the Spark parser, so agreement between the two checks
both.  ``PARSED_LINES`` yields one row per vehicle line or undecodable
message with its reject reason; the statements below select from it.
"""

from __future__ import annotations

_INT = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {t}) END"
_COORD = (
    "CASE WHEN regexp_full_match(CASE WHEN length({v}) > 2 THEN {v}[1:2] || '.' || {v}[3:] ELSE {v} END, "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
    "THEN TRY_CAST(CASE WHEN length({v}) > 2 THEN {v}[1:2] || '.' || {v}[3:] ELSE {v} END AS FLOAT) END"
)


def _field(i: int) -> str:
    return f"nullif(f[{i}], '')"


DECODED_MESSAGES = """
SELECT message_id, raw_message,
       CASE WHEN starts_with(raw_message, '"')
            THEN CASE WHEN json_valid(raw_message) THEN json_extract_string(raw_message, '$') END
            ELSE raw_message END AS text
FROM {source} WHERE raw_message IS NOT NULL
"""

TRAILER_INSTANT = (
    "try_strptime(regexp_extract({line}, '^Timestamp,[A-Za-z]{{3}}, ([0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}} "
    "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) GMT$', 1), '%d %b %Y %H:%M:%S')"
)

_PARSED_LINES = """
WITH m AS ({decoded}),
l AS (SELECT message_id, raw_message, text IS NULL AS bad_payload,
             list_filter(regexp_split_to_array(text, '\\r?\\n'), lambda x: regexp_matches(x, '\\S')) AS lines
      FROM m),
t AS (SELECT *, {trailer} AS ts FROM l),
v AS (SELECT message_id, bad_payload, ts, NULL::INTEGER AS line_no, raw_message AS raw_line FROM t WHERE bad_payload
      UNION ALL
      SELECT message_id, bad_payload, ts, CAST(i AS INTEGER) AS line_no, lines[i + 2] AS raw_line
      FROM (SELECT *, unnest(range(0, greatest(len(lines) - 2, 0))) AS i FROM t WHERE NOT bad_payload))
SELECT *, string_split(raw_line, ',') AS f,
       CASE WHEN bad_payload THEN 'bad_payload'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN len(string_split(raw_line, ',')) < 18 THEN 'too_few_fields' END AS reason
FROM v
"""


def parsed_lines(source: str) -> str:
    """The per-line parse over a relation with ``message_id, raw_message``."""
    return _PARSED_LINES.format(decoded=DECODED_MESSAGES.format(source=source),
                                trailer=TRAILER_INSTANT.format(line="lines[-1]"))


PARSED_LINES = parsed_lines("bronze_gps")

_DIRECTION = "array_to_string(f[14:len(f) - 4], ',')"
_REPAIRED = (
    "coalesce(CASE WHEN NOT regexp_matches(d, '[^\\x00-\\xFF]') THEN try(decode(from_hex("
    "list_aggregate(list_transform(string_split(d, ''), lambda c: printf('%02X', unicode(c))), 'string_agg', ''))))"
    " END, d, '')"
)

_REFINED = """
WITH p AS ({{parsed}}),
u AS (SELECT *, nullif({direction}, '') AS d FROM p WHERE reason IS NULL)
SELECT message_id, line_no,
       {c0} AS transport, {c1} AS route, {c2} AS trip_id, {c3} AS vehicle_number,
       {c4} AS longitude, {c5} AS latitude, {c6} AS speed, {c7} AS azimuth, {c8} AS trip_start_minutes,
       {c9} AS delay_seconds, {c10} AS measurement_time, {c11} AS vehicle_type, {c12} AS direction_type,
       {repaired} AS direction_name,
       nullif(f[len(f) - 3], '') AS gtfs_trip_id,
       {ib} AS interval_before, {ia} AS interval_after, ts AS timestamp
FROM u
""".format(
    direction=_DIRECTION,
    repaired=_REPAIRED,
    c0=_field(1), c1=_field(2),
    c2=_INT.format(v=_field(3), t="BIGINT"), c3=_INT.format(v=_field(4), t="INTEGER"),
    c4=_COORD.format(v=_field(5)), c5=_COORD.format(v=_field(6)),
    c6=_INT.format(v=_field(7), t="INTEGER"), c7=_INT.format(v=_field(8), t="INTEGER"),
    c8=_INT.format(v=_field(9), t="INTEGER"), c9=_INT.format(v=_field(10), t="INTEGER"),
    c10=_INT.format(v=_field(11), t="BIGINT"), c11=_field(12), c12=_field(13),
    ib=_INT.format(v="nullif(f[len(f) - 2], '')", t="INTEGER"),
    ia=_INT.format(v="nullif(f[len(f) - 1], '')", t="INTEGER"),
)

REFINE_SILVER_SQL = _REFINED.format(parsed=PARSED_LINES)

_TOPIC_AS_BRONZE = """(SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS message_id,
       decode(value) AS raw_message FROM feed_messages)"""

LAND_BRONZE_SQL = "SELECT * FROM " + _TOPIC_AS_BRONZE

INGEST_CHAIN_SQL = _REFINED.format(parsed=parsed_lines(_TOPIC_AS_BRONZE))

LIVE_INGEST_SQL = _REFINED.format(parsed=parsed_lines(f"""(
    SELECT message_id, raw_message FROM bronze_gps
    UNION ALL SELECT * FROM {_TOPIC_AS_BRONZE} AS t WHERE message_id NOT IN (SELECT message_id FROM bronze_gps))"""))

REFRESH_MAP_POINTS_SQL = """
SELECT message_id, line_no, vehicle_number AS vehicle_id, timestamp,
       {{'x': CAST(longitude AS DOUBLE), 'y': CAST(latitude AS DOUBLE), 'srid': 4326}} AS geometry,
       CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y
FROM ({refined}) WHERE vehicle_number IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
""".format(refined=REFINE_SILVER_SQL)

SILVER_REJECTS_SQL = """
WITH p AS ({parsed})
SELECT message_id, line_no, raw_line, reason FROM p WHERE reason IS NOT NULL
""".format(parsed=PARSED_LINES)

REJECT_SUMMARY_SQL = """
WITH p AS ({parsed})
SELECT reason, count(DISTINCT message_id) AS messages, count(*) AS lines FROM p WHERE reason IS NOT NULL
GROUP BY reason
""".format(parsed=PARSED_LINES)

_RECORDS = """
SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS message_id,
       topic, "partition", "offset", timestamp AS record_time, decode(value) AS raw_message
FROM feed_messages
"""

SNAPSHOT_TIMES_SQL = """
WITH r AS ({records}),
m AS (SELECT *, CASE WHEN starts_with(raw_message, '"')
                     THEN CASE WHEN json_valid(raw_message) THEN json_extract_string(raw_message, '$') END
                     ELSE raw_message END AS text FROM r),
l AS (SELECT *, list_filter(regexp_split_to_array(text, '\\r?\\n'), lambda x: regexp_matches(x, '\\S')) AS lines FROM m)
SELECT message_id, record_time, {trailer} AT TIME ZONE 'UTC' AS snapshot_time,
       (epoch_us(record_time) - epoch_us({trailer} AT TIME ZONE 'UTC')) / 1e6 AS lag_seconds
FROM l
""".format(records=_RECORDS, trailer=TRAILER_INSTANT.format(line="lines[-1]"))

LATE_MESSAGES_SQL = """
WITH s AS ({times}),
o AS (SELECT s.message_id, s.snapshot_time, r.topic, r."partition", r."offset"
      FROM s JOIN ({records}) r USING (message_id) WHERE s.snapshot_time IS NOT NULL),
w AS (SELECT *, max(snapshot_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max FROM o)
SELECT message_id, snapshot_time, previous_max,
       CAST(epoch(previous_max) - epoch(snapshot_time) AS BIGINT) AS behind_seconds
FROM w WHERE snapshot_time < previous_max
""".format(times=SNAPSHOT_TIMES_SQL, records=_RECORDS)

HEADER_DRIFT_SQL = """
WITH r AS ({records}),
m AS (SELECT message_id, CASE WHEN starts_with(raw_message, '"')
                     THEN CASE WHEN json_valid(raw_message) THEN json_extract_string(raw_message, '$') END
                     ELSE raw_message END AS text FROM r WHERE raw_message IS NOT NULL)
SELECT message_id, regexp_split_to_array(text, '\\r?\\n')[1] AS header FROM m
WHERE text IS NOT NULL
  AND regexp_split_to_array(text, '\\r?\\n')[1] <> 'Transportas,Marsrutas,ReisoID,MasinosNumeris,Ilguma,Platuma,Greitis,Azimutas,ReisoPradziaMinutemis,NuokrypisSekundemis,MatavimoLaikas,MasinosTipas,KryptiesTipas,KryptiesPavadinimas,ReisoIdGTFS,IntervalasPries,IntervalasPaskui,'
""".format(records=_RECORDS)

CONSUMER_RECORDS_SQL = """
WITH r AS ({records}),
m AS (SELECT message_id, CASE WHEN starts_with(raw_message, '"')
                              THEN CASE WHEN json_valid(raw_message) THEN json_extract_string(raw_message, '$') END
                              ELSE raw_message END AS text
      FROM r WHERE raw_message IS NOT NULL),
l AS (SELECT message_id, list_filter(regexp_split_to_array(text, '\\r?\\n'), lambda x: regexp_matches(x, '\\S')) AS lines
      FROM m WHERE text IS NOT NULL),
h AS (SELECT message_id, lines, string_split(lines[1], ',') AS header,
             string_split(lines[-1], ',')[-1] AS stamp
      FROM l WHERE len(lines) >= 3),
k AS (SELECT *, list_filter(range(1, len(header) + 1),
                            lambda i: NOT list_contains(header[i + 1:], header[i]) AND header[i] <> 'timestamp') AS keep
      FROM h),
v AS (SELECT message_id, header, stamp, keep, unnest(range(0, len(lines) - 2)) AS line_no, lines FROM k)
SELECT message_id, CAST(line_no AS INTEGER) AS line_no,
       map(list_transform(keep, lambda i: header[i]) || ['timestamp'],
           list_transform(keep, lambda i: string_split(lines[line_no + 2], ',')[i]) || [stamp]) AS record
FROM v
""".format(records=_RECORDS)
