-- ICU entry and exit times parsed into timestamps.
SELECT icustay_id, strptime(intime, '%Y-%m-%d %H:%M:%S') AS intime,
       strptime(outtime, '%Y-%m-%d %H:%M:%S') AS outtime, los
FROM icustays
