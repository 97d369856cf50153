-- Series per label: vitals labels 0..max with gaps as 0, utterances per split and label.
WITH v AS (SELECT label, count(*) AS n FROM vital_series GROUP BY label),
g AS (SELECT unnest(range(0, (SELECT max(label) FROM vital_series) + 1)) AS label),
labels AS (SELECT DISTINCT label FROM utterances),
splits AS (SELECT unnest(['train', 'test']) AS split)
SELECT 'vitals' AS panel, 'all' AS split, CAST(g.label AS VARCHAR) AS label, CAST(coalesce(v.n, 0) AS BIGINT) AS series
FROM g LEFT JOIN v ON v.label = g.label
UNION ALL
SELECT 'utterances', s.split, l.label,
       CAST((SELECT count(*) FROM utterances u WHERE u.split = s.split AND u.label = l.label) AS BIGINT)
FROM labels l, splits s
