"""The training jobs as they are registered, over small made-up tables whose outcome is known."""

import datetime
import hashlib
import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.operators import model, network, records
from digitspark.plans import data_prep
from digitspark.sources import idx
from digitspark.sources.idx_writer import write_files

START = datetime.datetime(2026, 3, 1)
A, B, C = (f"s3://lab/sets/{x}/" for x in "abc")


def picture(k, digit):
    """An invented image: noise, and a bright row whose position gives the digit away."""
    pixels = np.random.default_rng(k).integers(0, 64, 784)
    pixels[28 * (2 * digit + 4) : 28 * (2 * digit + 5)] += 190
    return bytes(pixels.astype(np.uint8))


def digit(k):
    """The digit of a set's k-th image, which its fold does not give away."""
    return k // 5 % 10


def argv(url, **options):
    return " ".join([f"--data_url {url}", *(f"--{k} {v}" for k, v in options.items())])


RUNS = [
    (1, argv(A, lr=0.2, num_epochs=3), [16]),
    (2, argv(A, lr=0.2, num_epochs=1), [16]),
    (3, argv(A, lr="1e200", num_epochs=2), None),  # diverges
    (4, argv(A, num_classes=5), None),  # has no output for the digits from 5
    (5, argv(B, num_epochs=2, model_prefix="s3://lab/work/five"), [8, 8]),
    (6, argv(C), None),  # more images than labels
    (7, "--lr 0.1", None),
    (8, argv(A, lr="fast"), None),
    (9, argv(A), [0]),
    (10, argv("s3://lab/sets/none/"), None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Set a with 400 images, b with 300, and c without a label for its last image; image 7 of a has a wrong label and its copy in b a right one."""
    folder = str(tmp_path_factory.mktemp("tables"))
    images, labels = [], []
    for image_set, first, n in ((A, 0, 400), (B, 1000, 300), (C, 2000, 200)):
        for k in range(n):
            images.append((first + k, image_set, k, 28, 28, picture(first + k, digit(k)), START))
            labels.append((first + k, image_set, k, digit(k), START))
    labels.pop()
    images[407] = (*images[407][:5], images[7][5], START)
    labels[7] = (7, A, 7, 2, START)
    labels[8] = (8, A, 8, 77, START)
    spark.createDataFrame(images, "image_id long, image_set string, record_no long, height int, width int, pixels binary, ingested_at timestamp").write.parquet(f"{folder}/digit_images.parquet")
    spark.createDataFrame(labels, "label_id long, image_set string, record_no long, label int, ingested_at timestamp").write.parquet(f"{folder}/digit_labels.parquet")
    runs = [(k, START, "owner", line, hidden) for k, line, hidden in RUNS]
    spark.createDataFrame(runs, "run_id long, submitted_at timestamp, owner string, argv string, hidden array<int>").write.parquet(f"{folder}/train_runs.parquet")
    return folder


def examples(spark, tables):
    return [(r["image_id"], r["image_set"], r["pixels"], r["label"]) for r in data_prep.examples_frame(spark, tables).collect()]


def trained(rows, widths, lr, epochs):
    """Plain sequential training of (id, pixels, label) rows, one network per epoch."""
    rows = sorted(rows, key=lambda r: (hashlib.md5(f"10:{r[0]}".encode()).hexdigest(), r[0]))
    net, found = widths, []
    for _ in range(epochs):
        for at in range(0, len(rows) // 128 * 128, 128):
            x = np.stack([np.frombuffer(r[1], np.uint8) for r in rows[at : at + 128]]) / 256
            grads, _ = network.gradient_sums(net, x, np.array([r[2] for r in rows[at : at + 128]]))
            net = network.sgd_step(net, grads, 128, lr, 1e-4)
        found.append(net)
    return found


def accuracy(net, rows):
    x = np.stack([np.frombuffer(r[1], np.uint8) for r in rows]) / 256
    return float((network.score(net, x)[1] == [r[2] for r in rows]).mean())


def same(frame, net):
    values = {(r["layer"], r["out_idx"], r["in_idx"]): r["value"] for r in frame.collect()}
    expected = network.to_columns(net)
    keys = list(zip(*(expected[c].tolist() for c in ("layer", "out_idx", "in_idx"))))
    assert set(values) == set(keys)
    np.testing.assert_allclose([values[k] for k in keys], expected["value"], rtol=1e-9, atol=1e-12)


def test_exported_files_byte_for_byte(spark, tables, tmp_path):
    images = spark.read.parquet(f"{tables}/digit_images.parquet")
    write_files(images.where(F.col("image_set") == A), str(tmp_path), "images")  # replaced below
    got = {(r["image_set"], r["file_name"]): r for r in data_prep.idx_export(spark, tables, f"file://{tmp_path}").collect()}
    rows = {(r["image_set"], r["record_no"]): r for r in data_prep.examples_frame(spark, tables).collect()}
    for image_set in (A, B, C):
        own = [rows[k] for k in sorted(rows) if k[0] == image_set]
        bodies = {
            "train-images-idx3-ubyte": struct.pack(">4i", 2051, len(own), 28, 28) + b"".join(r["pixels"] for r in own),
            "train-labels-idx1-ubyte": struct.pack(">2i", 2049, len(own)) + bytes(r["label"] for r in own),
        }
        folder = tmp_path / runtime.folder_name(image_set)
        assert sorted(os.listdir(folder)) == sorted(bodies)
        for name, body in bodies.items():
            row = got[image_set, name]
            assert (folder / name).read_bytes() == body
            assert (row["n_records"], row["n_bytes"], row["md5"]) == (len(own), len(body), hashlib.md5(body).hexdigest())
    assert len(got) == 6 and len(os.listdir(tmp_path)) == 3


def test_writing_labels_out_of_a_byte_fails_and_leaves_no_parts(spark, tmp_path):
    rows = spark.createDataFrame([("s", 0, 3), ("s", 1, 256)], "image_set string, record_no long, label int")
    with pytest.raises(Exception, match="between 0 and 255"):
        write_files(rows, str(tmp_path), "labels")
    assert idx.read_labels(spark, str(tmp_path)).count() == 0


def test_bad_labels_are_quarantined_even_if_corrected(spark):
    images = spark.createDataFrame([(1, "s", 0, 28, 28, bytes(784), START)], "image_id long, image_set string, record_no long, height int, width int, pixels binary, ingested_at timestamp")
    later = START + datetime.timedelta(days=1)
    labels = spark.createDataFrame([(1, "s", 0, 99, START), (1, "s", 0, 99, START), (2, "s", 0, 4, later), (3, "s", 1, 5, START)], "label_id long, image_set string, record_no long, label int, ingested_at timestamp")
    got = {(r["label_id"], r["reason"]) for r in records.rejected_labels(images, labels).collect()}
    assert got == {(1, "out_of_range"), (3, "no_valid_image")}
