"""Series panel jobs: the vital-sign panel (a flat run of rows cut by series
lengths) and the utterance panel (nested channel arrays with fixed splits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import metrics, panel, splits
from wardflow.sources.tables import read_table

VITALS = list(panel.VITAL_CHANNELS)
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42
DEFAULT_FOLDS = 3


def vital_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(series_id, t, <channels>)`` from the flat run and the series lengths."""
    return panel.segment_rows(read_table(spark, tables_dir, "vital_rows"), read_table(spark, tables_dir, "vital_series"))


def segment_by_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.to_long(vital_wide(spark, tables_dir))


def zscore_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.zscore(segment_by_lengths(spark, tables_dir))


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.channel_stats(segment_by_lengths(spark, tables_dir)).select(
        "series_id", "channel", "steps", "n", "mean", "std_pop"
    )


def stack_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.stack_steps(vital_wide(spark, tables_dir))


def _longest_vital(spark: SparkSession, tables_dir: str) -> int:
    return int(read_table(spark, tables_dir, "vital_series").agg(F.max("n_steps")).first()[0] or 0)


def nest_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready vitals: per series, each channel's z-scores padded with
    their own mean to the longest series, with the label."""
    z = zscore_series(spark, tables_dir)
    nested = panel.nest_series(z, "z", panel.VITAL_CHANNELS)
    padded = panel.pad_channels(nested, panel.VITAL_CHANNELS, _longest_vital(spark, tables_dir))
    labels = read_table(spark, tables_dir, "vital_series").select("series_id", "label")
    return padded.join(labels, "series_id").select("series_id", "label", *VITALS)


def raw_nested_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, each channel's raw readings in time order, with the label."""
    nested = panel.nest_series(segment_by_lengths(spark, tables_dir), "value", panel.VITAL_CHANNELS)
    labels = read_table(spark, tables_dir, "vital_series").select("series_id", "label")
    return nested.join(labels, "series_id")


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = DEFAULT_TEST_FRACTION,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    series = read_table(spark, tables_dir, "vital_series").select("series_id", "label")
    return splits.stratified_split(series, "series_id", "label", test_fraction, seed)


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    train = stratified_split(spark, tables_dir).filter(F.col("split") == "train").select("series_id", "label")
    return splits.kfold_assign(train, "series_id", "label", k, seed).select("series_id", "label", "fold")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    vitals = metrics.label_gaps_filled(read_table(spark, tables_dir, "vital_series").select("label")).select(
        F.lit("vitals").alias("panel"), F.lit("all").alias("split"), F.col("label").cast("string").alias("label"),
        F.col("series").cast("long").alias("series"),
    )
    utter = metrics.label_by_split(read_table(spark, tables_dir, "utterances").select("split", "label")).select(
        F.lit("utterances").alias("panel"), "split", "label", F.col("series").cast("long").alias("series")
    )
    return vitals.unionByName(utter)


def _utterances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "utterances")


def max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    vitals = read_table(spark, tables_dir, "vital_series").agg(F.max("n_steps").cast("int").alias("max_length"))
    utter = _utterances(spark, tables_dir).agg(F.max(panel.series_length()).cast("int").alias("max_length"))
    return vitals.select(F.lit("vitals").alias("panel"), "max_length").unionByName(
        utter.select(F.lit("utterances").alias("panel"), "max_length")
    )


def max_length_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _utterances(spark, tables_dir).groupBy("split").agg(
        F.max(panel.series_length()).cast("int").alias("max_length"), F.count(F.lit(1)).alias("series")
    )


def longest_utterance(spark: SparkSession, tables_dir: str) -> int:
    return int(_utterances(spark, tables_dir).agg(F.max(panel.series_length())).first()[0] or 0)


def pad_mean(spark: SparkSession, tables_dir: str, target: int | None = None) -> DataFrame:
    """Every utterance channel padded with its own mean to one shared length."""
    target = target or longest_utterance(spark, tables_dir)
    return panel.pad_nested_channels(_utterances(spark, tables_dir), target).select(
        "series_id", "split", "label", "channels"
    )


def pad_mean_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every utterance channel padded to the longest length of its own split."""
    utter = _utterances(spark, tables_dir)
    longest = utter.groupBy("split").agg(F.max(panel.series_length()).alias("_target"))
    return panel.pad_nested_channels(utter.join(F.broadcast(longest), "split"), F.col("_target")).select(
        "series_id", "split", "label", "channels"
    )


def panel_scan(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """One named split of the utterance panel as a long panel; the split
    filter reaches the Parquet scan."""
    utter = _utterances(spark, tables_dir).filter(F.col("split") == F.lit(split))
    return panel.long_from_nested(utter, keep=("label",)).select("series_id", "label", "channel", "t", "value")


def utterance_long_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of every utterance split appended into one long panel.

    Rows keep their split, so appending the batches keeps every observation,
    repeats included; order is carried by ``(series_id, channel, t)``, not by
    row position.  One scan, exploded row by row inside its own partition.
    """
    utter = _utterances(spark, tables_dir)
    return panel.long_from_nested(utter, keep=("split", "label")).select(
        "series_id", "split", "label", "channel", "t", "value"
    )


def _labelled_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored predictions once each, with the true label of their series as text."""
    preds = read_table(spark, tables_dir, "series_predictions").dropDuplicates(["run_id", "series_id"])
    truth = read_table(spark, tables_dir, "vital_series").select("series_id", F.col("label").cast("string").alias("label"))
    truth = truth.unionByName(_utterances(spark, tables_dir).select("series_id", "label"))
    return preds.join(truth, "series_id").select("run_id", "series_id", "label", "predicted")


def run_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_labelled_predictions(spark, tables_dir))


def run_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_labelled_predictions(spark, tables_dir))


def run_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_counts(_labelled_predictions(spark, tables_dir))
