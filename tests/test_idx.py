"""IDX files: exact round trip of made-up images and labels, and failures on bad files."""

import os
import struct
import tempfile

import numpy as np
import pytest

from digitspark.sources import idx

N = 1000


def pixels_of(i):
    return ((31 * i + 7 * np.arange(784)) % 256).astype(np.uint8)


def write_set(folder, n=N, magic_images=idx.IMAGE_MAGIC, magic_labels=idx.LABEL_MAGIC, cut=0, n_labels=None):
    os.makedirs(folder, exist_ok=True)
    body = b"".join(pixels_of(i).tobytes() for i in range(n))
    with open(f"{folder}/train-images-idx3-ubyte", "wb") as f:
        f.write(struct.pack(">iiii", magic_images, n, 28, 28) + body[: len(body) - cut])
    n_labels = n if n_labels is None else n_labels
    with open(f"{folder}/train-labels-idx1-ubyte", "wb") as f:
        f.write(struct.pack(">ii", magic_labels, n_labels) + bytes(i % 10 for i in range(n_labels)))


def test_round_trip_in_parallel(spark):
    root = tempfile.mkdtemp(prefix="idx-")
    write_set(f"{root}/sets/a")
    write_set(f"{root}/sets/b", n=300)
    images = idx.read_images(spark, root, records_per_partition=128)
    labels = idx.read_labels(spark, root, records_per_partition=100)
    assert images.rdd.getNumPartitions() == 8 + 3
    rows = {(r.image_set, r.id): r for r in images.collect()}
    assert len(rows) == N + 300
    a = f"{root}/sets/a/"
    assert os.path.getsize(f"{a}train-images-idx3-ubyte") == 784_016
    assert sum(int(np.frombuffer(rows[(a, i)].pixels, np.uint8).sum()) for i in range(N)) == 99_958_912
    for i in (0, 1, 517, N - 1):
        assert bytes(rows[(a, i)].pixels) == pixels_of(i).tobytes()
        assert (rows[(a, i)].height, rows[(a, i)].width) == (28, 28)
    lab = {(r.image_set, r.id): r.label for r in labels.collect()}
    assert all(lab[(a, i)] == i % 10 for i in range(N))
    paired = idx.pair_examples(images, labels)
    assert paired.count() == N + 300


def test_wrong_magic_fails(spark):
    root = tempfile.mkdtemp(prefix="idx-")
    write_set(f"{root}/s", n=10, magic_images=2049)
    with pytest.raises(Exception, match="magic"):
        idx.read_images(spark, root).collect()


def test_truncated_body_fails(spark):
    root = tempfile.mkdtemp(prefix="idx-")
    write_set(f"{root}/s", n=10, cut=5)
    with pytest.raises(Exception, match="body"):
        idx.read_images(spark, root).collect()


def test_label_values_above_nine_are_kept(spark):
    root = tempfile.mkdtemp(prefix="idx-")
    os.makedirs(f"{root}/s")
    with open(f"{root}/s/train-labels-idx1-ubyte", "wb") as f:
        f.write(struct.pack(">ii", idx.LABEL_MAGIC, 3) + bytes([0, 200, 255]))
    assert [r.label for r in idx.read_labels(spark, root).orderBy("id").collect()] == [0, 200, 255]


def test_pairing_fails_on_unequal_counts(spark):
    root = tempfile.mkdtemp(prefix="idx-")
    write_set(f"{root}/s", n=10, n_labels=9)
    with pytest.raises(ValueError, match="labels"):
        idx.pair_examples(idx.read_images(spark, root), idx.read_labels(spark, root))
