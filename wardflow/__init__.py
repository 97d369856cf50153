"""wardflow: cohort analytics and multivariate time-series classification on Spark.

The package turns ICU-style clinical extracts, waveform archives and labelled
series panels into distributed Spark jobs: cohort funnels and prevalence,
event enrichment joins, exact reproducible splits, series normalization and
padding, MLlib classifiers and their evaluation, CSV and waveform sources,
and Structured Streaming ingestion.

Sub-packages:
  functions  column expressions (time parsing, key handling, array helpers)
  sources    readers and writers (tables, CSV, waveform archives)
  operators  DataFrame -> DataFrame building blocks (cohorts, joins, splits,
             panels, metrics)
  plans      whole jobs taking (spark, tables_dir) and the ML pipeline stages
  streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
