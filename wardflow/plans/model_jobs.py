"""Classifier jobs: fit, predict, tune and report on the two series panels."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import metrics, splits, vitals
from wardflow.plans import cohort_jobs, experiments, panel_jobs
from wardflow.plans.stages import SeriesFeaturizer
from wardflow.session import checkpointed, new_output_path
from wardflow.sources.tables import read_table


def _n_channels(utterances: DataFrame) -> int:
    return int(utterances.agg(F.max(F.size("channels"))).first()[0] or 0)


def _reported(predictions: DataFrame, report_dir: str, label: str = "label") -> DataFrame:
    """The test predictions, written under ``report_dir`` with their ``accuracy``
    and per-class ``report`` beside them, and read back."""
    spark = predictions.sparkSession
    predictions.write.parquet(f"{report_dir}/predictions")
    rows = spark.read.parquet(f"{report_dir}/predictions")
    classes = {label: "label", "prediction": "predicted"}
    pairs = rows.select(F.lit("test").alias("run_id"), *(F.col(c).cast("string").alias(n) for c, n in classes.items()))
    metrics.accuracy(pairs).write.parquet(f"{report_dir}/accuracy")
    metrics.classification_report(pairs).write.parquet(f"{report_dir}/report")
    return rows


def vitals_fixed_model_experiment(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Standardized, padded, nested vitals; stratified 80/20 split (seed 42);
    one classifier trained on the train series; its test predictions.  The
    fitted pipeline is saved, and so are accuracy and per-class scores."""
    nested = checkpointed(panel_jobs.nest_panel(spark, tables_dir))
    split = panel_jobs.stratified_split(spark, tables_dir)
    _, predictions = experiments.fit_predict_vitals(
        nested, panel_jobs.VITALS, split, model_path or new_output_path(spark, "vitals_model")
    )
    return _reported(predictions, report_dir or new_output_path(spark, "vitals_report"))


def vitals_random_search_experiment(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Ten drawn settings scored by 3-fold cross-validation, the best refitted
    and tested; the refitted model is kept."""
    return experiments.random_search_vitals(
        checkpointed(panel_jobs.nest_panel(spark, tables_dir)),
        panel_jobs.VITALS,
        panel_jobs.stratified_split(spark, tables_dir),
        panel_jobs.kfold_assign(spark, tables_dir),
        model_path=model_path or new_output_path(spark, "vitals_search_model"),
    )


def kernel_search_experiment(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Four settings of the convolution kernels scored by 3-fold cross-validation, the best refitted and tested.

    The refitted pipeline is saved, and so are the best model's test
    predictions with their accuracy and per-class scores.
    """
    settings, predictions = experiments.kernel_search(
        checkpointed(panel_jobs.nest_panel(spark, tables_dir)), panel_jobs.VITALS,
        panel_jobs.stratified_split(spark, tables_dir), panel_jobs.kfold_assign(spark, tables_dir),
        model_path or new_output_path(spark, "kernel_search_model"),
    )
    _reported(predictions, report_dir or new_output_path(spark, "kernel_search_report"))
    return settings


def utterance_shared_padding_experiment(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Utterances padded to the longest length over both splits; train on
    train, score test, and save accuracy and per-class scores."""
    padded = checkpointed(panel_jobs.pad_mean(spark, tables_dir))
    _, predictions = experiments.utterance_experiment(None, _n_channels(padded), padded=padded)
    return _reported(predictions, report_dir or new_output_path(spark, "utterance_report"))


def utterance_split_padding_experiment(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Each split padded to its own longest length; the pooled features let
    the model score test series longer than any training series."""
    padded = checkpointed(panel_jobs.pad_mean_by_split(spark, tables_dir))
    _, predictions = experiments.utterance_experiment(None, _n_channels(padded), padded=padded)
    return _reported(predictions, report_dir or new_output_path(spark, "utterance_report"))


def series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width feature vector of every vital-sign series (as an array)."""
    nested = panel_jobs.nest_panel(spark, tables_dir)
    feats = SeriesFeaturizer(inputCols=panel_jobs.VITALS, seed=experiments.SEED).transform(nested)
    return feats.select("series_id", "label", vector_to_array("features").alias("features"))


def classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the utterance classifier on the train split; returns its
    predictions on the training series it was fitted to."""
    padded = panel_jobs.pad_mean(spark, tables_dir)
    n = _n_channels(padded)
    rows = experiments.split_channels(padded, n)
    train = rows.filter(F.col("split") == "train")
    pipeline = experiments.text_label_pipeline(
        train, [SeriesFeaturizer(inputCols=experiments.utterance_channel_columns(n), seed=experiments.SEED)]
    )
    return pipeline.fit(train).transform(train).select("series_id", "label", "prediction")


def classifier_predict(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the train utterances, save the pipeline, load it again and
    score every test utterance with both the saved and the in-memory model."""
    padded = panel_jobs.pad_mean(spark, tables_dir)
    n = _n_channels(padded)
    path = model_path or new_output_path(spark, "utterance_model")
    model, before = experiments.utterance_experiment(None, n, padded=padded, model_path=path)
    loaded = experiments.load_pipeline(path)
    test = experiments.split_channels(padded, n).filter(F.col("split") == "test")
    after = loaded.transform(test).select("series_id", "prediction")
    return after.join(before.select("series_id", F.col("prediction").alias("prediction_before")), "series_id")


def staged_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize, pad, featurize and classify the raw vitals as one tuned
    pipeline; test predictions of the refitted best pipeline."""
    _, predictions = experiments.staged_vitals_classifier(
        checkpointed(panel_jobs.raw_nested_vitals(spark, tables_dir)),
        panel_jobs.VITALS,
        panel_jobs.stratified_split(spark, tables_dir),
        panel_jobs.kfold_assign(spark, tables_dir),
    )
    return predictions


def mortality_prediction_experiment(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Probability of death in hospital for held-out cohort admissions, from the vital signs of their first day.

    A fifth of the admissions is held out, with the same share of deaths.  The
    fitted pipeline is saved, and so are accuracy and per-class scores.
    """
    series = cohort_jobs.cohort_vitals_series(spark, tables_dir)
    rows, features = vitals.series_summary(series)
    rows = checkpointed(rows)
    split = splits.stratified_split(rows.select("hadm_id", "died"), "hadm_id", "died", seed=experiments.SEED)
    data = rows.join(split.select("hadm_id", "split"), "hadm_id")
    model = experiments.fit_outcome_model(data.where("split = 'train'"), features, "died")
    model.write().save(model_path or new_output_path(spark, "mortality_model"))
    scored = model.transform(data.where("split = 'test'")).select(
        "hadm_id", "died", vector_to_array("probability")[1].alias("death_probability"),
        F.col("prediction_index").cast("int").alias("prediction"),
    )
    return _reported(scored, report_dir or new_output_path(spark, "mortality_report"), label="died")
