"""Readers and writers: Parquet tables, CSV extracts and waveform archives."""
