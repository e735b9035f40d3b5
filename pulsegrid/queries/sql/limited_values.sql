-- The main measure of each observation whose sensor has plausibility limits.
SELECT participant_id, data_type, low, high, [bbi, beats_per_minute, stress_level][place] AS value
FROM {observations}
JOIN (VALUES
    ('wearable-device-bbi', 1, 300, 2000),
    ('wearable-device-heart-rate', 2, 20, 250),
    ('wearable-device-stress', 3, 1, 100)
) limits(data_type, place, low, high) USING (data_type)
