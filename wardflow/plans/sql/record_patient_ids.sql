-- Patient id in every waveform path and the file name.
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       CAST(nullif(regexp_extract(path, 'p([0-9]{6})', 1), '') AS BIGINT) AS subject_id
FROM wave_files
