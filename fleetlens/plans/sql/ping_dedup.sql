-- One row per distinct message text: its first message and the number of copies.
SELECT min(seq) AS seq, arg_min(key, seq) AS key, arg_min(broker_ts, seq) AS broker_ts,
       count(*) AS copies
FROM ping_messages
GROUP BY value
