SELECT * FROM {observations} WHERE data_type = 'wearable-device-bbi' AND bbi BETWEEN 300 AND 2000
