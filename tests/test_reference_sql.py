"""Jobs whose result SQL can state are compared with their reference SQL run by DuckDB."""

import os

import duckdb
import pytest

from digitspark.plans import checkpoints, data_prep, progress, scoring, streams, summaries
from digitspark.plans.reference_sql import reference_sql

from .helpers import sorted_rows

JOBS = {
    "examples_build": data_prep.examples_build,
    "image_validation": data_prep.image_validation,
    "label_validation": data_prep.label_validation,
    "label_merge": data_prep.label_merge,
    "dedupe_images": data_prep.dedupe_images,
    "pair_examples": data_prep.pair_examples,
    "set_count_check": data_prep.set_count_check,
    "class_balance": data_prep.class_balance,
    "duplicate_image_content": data_prep.duplicate_image_content,
    "cross_set_leakage": data_prep.cross_set_leakage,
    "label_conflicts": data_prep.label_conflicts,
    "leak_free_folds": data_prep.leak_free_folds,
    "outdated_runs": data_prep.outdated_runs,
    "checkpoint_diff_report": checkpoints.checkpoint_diff_report,
    "restore_checkpoints": checkpoints.restore_checkpoints,
    "mean_image_per_class": data_prep.mean_image_per_class,
    "pixel_histogram": data_prep.pixel_histogram,
    "seeded_shuffle": data_prep.seeded_shuffle,
    "minibatch": data_prep.minibatch,
    "shard_assignment": data_prep.shard_assignment,
    "progress_dedupe": progress.progress_dedupe,
    "epoch_summary": progress.epoch_summary,
    "missing_steps": progress.missing_steps,
    "straggler_workers": progress.straggler_workers,
    "run_leaderboard": progress.run_leaderboard,
    "lateness_report": progress.lateness_report,
    "daily_owner_usage": progress.daily_owner_usage,
    "latest_usable_checkpoint": checkpoints.latest_usable_checkpoint,
    "checkpoint_integrity": checkpoints.checkpoint_integrity,
    "rank_copy_agreement": checkpoints.rank_copy_agreement,
    "weight_norms": checkpoints.weight_norms,
    "checkpoint_write": checkpoints.checkpoint_write,
    "weight_drift": checkpoints.weight_drift,
    "checkpoint_model_average": checkpoints.checkpoint_model_average,
    "checkpoint_file_reconciliation": checkpoints.checkpoint_file_reconciliation,
    "run_options": progress.run_options,
    "run_completion": progress.run_completion,
    "training_progress": progress.training_progress,
    "flatten_features": data_prep.flatten_features,
    "score_images": scoring.score_images,
    "accuracy": scoring.accuracy,
    "accuracy_by_class": scoring.accuracy_by_class,
    "confusion_matrix": scoring.confusion_matrix,
    "precision_recall": scoring.precision_recall,
    "top_confident_errors": scoring.top_confident_errors,
    "calibration_bins": scoring.calibration_bins,
    "sampled_accuracy_estimate": scoring.sampled_accuracy_estimate,
    "dense_layer": scoring.dense_layer,
    "relu_layer": scoring.relu_layer,
    "dead_hidden_units": scoring.dead_hidden_units,
    "softmax_layer": scoring.softmax_layer,
    "mlp_forward": scoring.mlp_forward,
    "initial_loss": scoring.initial_loss,
    "image_tensor": data_prep.image_tensor,
    "stream_progress_dedupe": streams.stream_progress_dedupe,
    "stream_speedometer": streams.stream_speedometer,
    "stream_examples_ingest": streams.stream_examples_ingest,
    "stream_run_monitor": streams.stream_run_monitor,
    "stream_progress_windows": streams.stream_progress_windows,
    "stream_checkpoint_watch": streams.stream_checkpoint_watch,
    "csv_parse": summaries.csv_parse,
    "keyed_summary": summaries.keyed_summary,
    "csv_write": summaries.csv_write,
    "summary_top_entities": summaries.summary_top_entities,
    "summary_rollup": summaries.summary_rollup,
    "summary_measure_ranks": summaries.summary_measure_ranks,
    "tag_changes": summaries.tag_changes,
    "summary_file_report": summaries.summary_file_report,
    "checkpoint_learning_curve": scoring.checkpoint_learning_curve,
    "ensemble_scoring": scoring.ensemble_scoring,
    "run_agreement": scoring.run_agreement,
    "checkpoint_leaderboard": scoring.checkpoint_leaderboard,
    "mlp_gradient": scoring.mlp_gradient,
    "gradient_merge": scoring.gradient_merge,
    "sgd_update": scoring.sgd_update,
}
SQL = reference_sql()


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def test_label_merge_is_idempotent_and_order_free(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from digitspark.sources.label_table import LabelTable

    labels = spark.read.parquet(f"{sf001}/digit_labels.parquet")
    whole = LabelTable(spark, tempfile.mkdtemp(prefix="labels-"))
    whole.merge(labels)
    parts = LabelTable(spark, tempfile.mkdtemp(prefix="labels-"))
    cut = labels.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    late, early = labels.where(F.col("ingested_at") > cut), labels.where(F.col("ingested_at") <= cut)
    parts.merge(late)
    parts.merge(early)
    assert parts.merge(late) == 0
    assert sorted_rows(parts.read().collect()) == sorted_rows(whole.read().collect())
