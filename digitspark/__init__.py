"""Spark-native training and measurement of digit classifiers.

The package turns the work of a small image-classifier training service into
DataFrame jobs: reading IDX image and label files, validating and pairing the
records, shuffling and batching them repeatably, scoring and training a
multilayer perceptron on executors, checking saved checkpoints, reporting
training progress, and reading and totalling headerless CSV summary files.

Layout:

* ``sources``    readers and writers (tables, IDX files, CSV part files, checkpoints)
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame -> DataFrame building blocks and the NumPy network kernel
* ``plans``      the named jobs, each taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the progress and ingest jobs
"""

__version__ = "0.1.0"
