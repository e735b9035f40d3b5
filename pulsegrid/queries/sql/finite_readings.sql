-- The readings with NaN and infinite measures as null.
SELECT * REPLACE (
    if(isfinite(steps), steps, NULL) AS steps,
    if(isfinite(total_steps), total_steps, NULL) AS total_steps,
    if(isfinite(beats_per_minute), beats_per_minute, NULL) AS beats_per_minute,
    if(isfinite(stress_level), stress_level, NULL) AS stress_level,
    if(isfinite(bbi), bbi, NULL) AS bbi,
    if(isfinite(zero_crossing_count), zero_crossing_count, NULL) AS zero_crossing_count
)
FROM readings
