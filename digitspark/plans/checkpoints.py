"""Jobs over saved parameters (``param_checkpoints``) and file records (``checkpoint_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import IMAGE_BYTES
from digitspark.operators import checkpoints as ops
from digitspark.operators.runs import run_options
from digitspark.sources import checkpoint_store
from digitspark.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "param_checkpoints"), read_table(spark, tables_dir, "checkpoint_files")


def latest_usable_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the latest epoch whose rank-0 checkpoint is committed, complete and finite, with usable and unusable counts."""
    return ops.latest_usable(*_tables(spark, tables_dir))


def checkpoint_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every saved checkpoint copy: file record, commit flag, completeness and finiteness of its parameters."""
    return ops.integrity(*_tables(spark, tables_dir)).drop("written_at")


def rank_copy_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each checkpoint copy written by a rank above 0 with the rank-0 copy, parameter by parameter."""
    params, _ = _tables(spark, tables_dir)
    return ops.rank_copy_agreement(params)


def weight_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rank-0 checkpoint and layer: weight and bias counts, L2 norms, largest magnitude and non-finite values."""
    params, _ = _tables(spark, tables_dir)
    return ops.weight_norms(params)


def weight_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each layer moved between consecutive usable checkpoints of a run, absolutely and relative to its size."""
    return ops.weight_drift(*_tables(spark, tables_dir))


def checkpoint_model_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight average of the complete, committed, finite rank copies of every multi-rank checkpoint."""
    return ops.model_average(*_tables(spark, tables_dir))


def checkpoint_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match checkpoint file records with stored parameters and with the path the run's model prefix implies."""
    params, files = _tables(spark, tables_dir)
    opts = run_options(read_table(spark, tables_dir, "train_runs"))
    return ops.file_reconciliation(params, files, opts)


def checkpoint_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the rank-0 parameters of every checkpoint as complete checkpoint folders
    and return what the complete folders hold."""
    params, _ = _tables(spark, tables_dir)
    root = root or runtime.new_work_dir(spark, "checkpoints")
    checkpoint_store.write_checkpoints(params.where(F.col("rank") == 0), root)
    return checkpoint_store.read_checkpoints(spark, root)


def checkpoint_diff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, epoch and layer, how many parameters differ between the copies of different workers, and by how much."""
    params, _ = _tables(spark, tables_dir)
    return ops.copy_differences(ops.worker_copies(params, read_table(spark, tables_dir, "worker_params")))


def restore_checkpoints(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Give every run and epoch one whole saved model: the copy of the lowest rank that is complete and finite.

    Each taken copy is written as its epoch's complete checkpoint under ``root``. Returns its parameters with the rank they came from.
    """
    params, _ = _tables(spark, tables_dir)
    options = run_options(read_table(spark, tables_dir, "train_runs"))
    work = runtime.new_work_dir(spark, "restored")
    ops.worker_copies(params, read_table(spark, tables_dir, "worker_params")).write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    ops.whole_copies(copies, options, IMAGE_BYTES).write.parquet(f"{work}/taken")
    taken = spark.read.parquet(f"{work}/taken")
    root = root or f"{work}/checkpoints"
    whole = copies.join(taken.withColumnRenamed("source_rank", "rank"), ["run_id", "epoch", "rank"])
    checkpoint_store.write_checkpoints(whole, root, [(r["run_id"], r["epoch"]) for r in taken.collect()])
    return checkpoint_store.read_checkpoints(spark, root).join(taken, ["run_id", "epoch"]).select(
        "run_id", "epoch", "layer", "out_idx", "in_idx", "value", "source_rank"
    )
