WITH faulty AS (FROM downloads ORDER BY downloaded_at, batch_folder LIMIT 2),
others AS (FROM readings ANTI JOIN faulty USING (batch_folder))
SELECT * FROM (WITH readings AS (FROM others) FROM {period_summary})
