WITH RECURSIVE beats AS {plausible_beats},
links AS (
    SELECT a.participant_id AS own, b.participant_id AS other
    FROM beats a
    JOIN beats b USING (ts, bbi)
    WHERE a.participant_id <> b.participant_id
    GROUP BY ALL
    HAVING count(*) >= 10
), reachable AS (
    SELECT DISTINCT participant_id, participant_id AS reached FROM readings
    UNION
    SELECT participant_id, other FROM reachable JOIN links ON own = reached
)
SELECT participant_id, min(reached) AS person_id, count(*) AS n_folders,
    (SELECT count(*) FROM links WHERE own = participant_id) AS n_links
FROM reachable
GROUP BY participant_id
