-- Longest utterance and number of utterances per split.
SELECT split, CAST(max(len(channels[1])) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS series
FROM utterances GROUP BY split
