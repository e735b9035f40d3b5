-- Bins a table named samples, of variable, value and the number of bins.
WITH scales AS (
    SELECT variable, bins, min(value) AS low, (max(value) - min(value)) / (bins - 1) AS width
    FROM samples
    WHERE value IS NOT NULL
    GROUP BY variable, bins
), counts AS (
    SELECT variable, if(width = 0, 0, ceil((value - low) / width - 0.5)) AS bin, count(value) AS n
    FROM samples
    JOIN scales USING (variable)
    GROUP BY ALL
)
SELECT variable, bin::INT AS bin, low + (bin - 0.5) * width AS lower,
    low + (bin + 0.5) * width AS upper, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(if(width = 0, 1, bins))) AS bin FROM scales)
LEFT JOIN counts USING (variable, bin)
