-- The train split of the utterance panel as a long panel.
WITH c AS (
  SELECT series_id, label, CAST(generate_subscripts(channels, 1) - 1 AS INTEGER) AS channel, unnest(channels) AS v
  FROM utterances WHERE split = 'train'
)
SELECT series_id, label, channel, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS t, unnest(v) AS value FROM c
