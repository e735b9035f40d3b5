WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, data, unnest(range(n_bytes - 199)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY data[start + 1 : start + 200]) > 1
), edges AS (
    -- Each repeated string, and the end of each text, with where the string before it ends.
    SELECT *, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
    QUALIFY covered IS NULL OR covered < start
), kept AS (
    SELECT doc_id, n_bytes, count(*) FILTER (start < n_bytes) AS n_spans,
        unhex(string_agg(hex(data[coalesce(covered, 0) + 1 : start]), '' ORDER BY start)) AS rest
    FROM texts
    JOIN edges USING (doc_id)
    GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans,
    sha256(rest) AS kept_sha256
FROM kept
