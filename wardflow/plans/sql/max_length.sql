-- Longest series of each panel.
SELECT 'vitals' AS panel, CAST(max(n_steps) AS INTEGER) AS max_length FROM vital_series
UNION ALL
SELECT 'utterances', CAST(max(len(channels[1])) AS INTEGER) FROM utterances
