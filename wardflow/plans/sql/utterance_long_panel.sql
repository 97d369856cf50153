-- Every utterance of every split as one long panel.
WITH c AS (
  SELECT series_id, split, label, CAST(generate_subscripts(channels, 1) - 1 AS INTEGER) AS channel, unnest(channels) AS v
  FROM utterances
)
SELECT series_id, split, label, channel, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS t, unnest(v) AS value FROM c
