-- Last path component of every waveform file path.
SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM wave_files
