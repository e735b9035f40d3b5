WITH states AS {minute_states}
SELECT a.participant_id, count(b.state) AS n_pairs, count(*) FILTER (a.state = b.state) AS n_same,
    count(*) FILTER (a.state = 'sleep' AND b.state = 'sleep') AS n_both_sleep,
    200 * n_same / nullif(n_pairs, 0) - 100 AS regularity_index
FROM states a
LEFT JOIN (SELECT * FROM states WHERE wear) b ON b.participant_id = a.participant_id
    AND b.minute_ts = a.minute_ts + INTERVAL 1440 MINUTE AND b.wear = a.wear
GROUP BY a.participant_id
