"""IDX image and label files as a Spark data source (``format("idx")``).

An IDX file starts with a big-endian magic number (2051 for rank-3 unsigned
byte images, 2049 for rank-1 unsigned byte labels), then one big-endian 32-bit
size per dimension, then the values row-major. Every file under the load path
whose name ends in ``idx3-ubyte`` (images) or ``idx1-ubyte`` (labels) is read;
its folder, with a trailing slash, is the row's ``image_set``.

Planning reads only the 8- or 16-byte headers and file sizes; a wrong magic
number or a body shorter than the header promises fails the read before any
row is returned. Each file is split into ranges of ``recordsPerPartition``
records, and each task seeks to its range and yields Arrow batches.

Usage::

    register(spark)
    images = spark.read.format("idx").option("kind", "images").load(folder)
    labels = spark.read.format("idx").option("kind", "labels").load(folder)

``idx_writer.write_files`` writes such files.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from digitspark import runtime
from digitspark.sources.idx_writer import IMAGE_MAGIC, LABEL_MAGIC, PartWriter

IMAGE_SCHEMA = "image_set STRING, id BIGINT, height INT, width INT, pixels BINARY"
LABEL_SCHEMA = "image_set STRING, id BIGINT, label INT"
SUFFIX = {"images": "idx3-ubyte", "labels": "idx1-ubyte"}


@dataclass
class IdxRange(InputPartition):
    uri: str
    image_set: str
    header: int
    record_bytes: int
    start: int
    count: int
    height: int
    width: int


def _read_header(fsys: pafs.FileSystem, path: str, kind: str) -> tuple[int, list[int], int]:
    with fsys.open_input_file(path) as f:
        size = f.size()
        head = f.read(16 if kind == "images" else 8)
    if len(head) < 8:
        raise ValueError(f"{path}: too short for an IDX header")
    magic = struct.unpack(">i", head[:4])[0]
    expected = IMAGE_MAGIC if kind == "images" else LABEL_MAGIC
    if magic != expected:
        raise ValueError(f"{path}: magic number {magic}, expected {expected}")
    if kind == "images":
        if len(head) < 16:
            raise ValueError(f"{path}: truncated image header")
        dims = list(struct.unpack(">iii", head[4:16]))
    else:
        dims = [struct.unpack(">i", head[4:8])[0]]
    return len(head), dims, size


class IdxReader(DataSourceReader):
    def __init__(self, options: dict, kind: str):
        self.path = options.get("path")
        self.kind = kind
        self.per_partition = int(options.get("recordsPerPartition", 65536))

    def partitions(self):
        fsys, root = runtime.filesystem(self.path)
        info = fsys.get_file_info(root)
        if info.type == pafs.FileType.File:
            files = [info]
        else:
            files = [
                i
                for i in fsys.get_file_info(pafs.FileSelector(root, recursive=True))
                if i.type == pafs.FileType.File and i.base_name.endswith(SUFFIX[self.kind])
            ]
        scheme = self.path.split("://", 1)[0] + "://" if "://" in self.path else ""
        parts = []
        for f in sorted(files, key=lambda i: i.path):
            header, dims, size = _read_header(fsys, f.path, self.kind)
            count = dims[0]
            rec = dims[1] * dims[2] if self.kind == "images" else 1
            if size < header + count * rec:
                raise ValueError(f"{f.path}: body holds {size - header} bytes, header promises {count * rec}")
            folder = f.path.rsplit("/", 1)[0] + "/"
            uri, set_url = scheme + f.path, scheme + folder
            h, w = (dims[1], dims[2]) if self.kind == "images" else (0, 0)
            for start in range(0, count, self.per_partition):
                parts.append(IdxRange(uri, set_url, header, rec, start, min(self.per_partition, count - start), h, w))
        return parts

    def read(self, partition: IdxRange | None):
        if partition is None:  # a folder without files of this kind
            return
        fsys, path = runtime.filesystem(partition.uri)
        with fsys.open_input_file(path) as f:
            f.seek(partition.header + partition.start * partition.record_bytes)
            body = f.read(partition.count * partition.record_bytes)
        if len(body) < partition.count * partition.record_bytes:
            raise ValueError(f"{partition.uri}: truncated body")
        ids = pa.array(np.arange(partition.start, partition.start + partition.count, dtype=np.int64))
        sets = pa.array([partition.image_set] * partition.count, type=pa.string())
        if self.kind == "labels":
            labels = np.frombuffer(body, dtype=np.uint8).astype(np.int32)
            yield pa.RecordBatch.from_arrays([sets, ids, pa.array(labels)], names=["image_set", "id", "label"])
            return
        rec = partition.record_bytes
        offsets = pa.array(np.arange(0, partition.count * rec + 1, rec, dtype=np.int32))
        pixels = pa.BinaryArray.from_buffers(pa.binary(), partition.count, [None, offsets.buffers()[1], pa.py_buffer(body)])
        yield pa.RecordBatch.from_arrays(
            [
                sets,
                ids,
                pa.array(np.full(partition.count, partition.height, dtype=np.int32)),
                pa.array(np.full(partition.count, partition.width, dtype=np.int32)),
                pixels,
            ],
            names=["image_set", "id", "height", "width", "pixels"],
        )


class IdxDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "idx"

    def _kind(self) -> str:
        kind = self.options.get("kind", "images")
        if kind not in SUFFIX:
            raise ValueError("option kind must be 'images' or 'labels'")
        return kind

    def schema(self) -> str:
        return IMAGE_SCHEMA if self._kind() == "images" else LABEL_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return IdxReader(self.options, self._kind())

    def writer(self, schema, overwrite: bool) -> PartWriter:
        return PartWriter(self.options["path"], self._kind())


def register(spark: SparkSession) -> None:
    """Register the ``idx`` data source with the session (and ship this package to executors)."""
    runtime.ship_package(spark)
    spark.dataSource.register(IdxDataSource)


def read_images(spark: SparkSession, path: str, records_per_partition: int = 65536) -> DataFrame:
    """IDX image files under ``path`` as (image_set, id, height, width, pixels)."""
    register(spark)
    return spark.read.format("idx").option("kind", "images").option("recordsPerPartition", records_per_partition).load(path)


def read_labels(spark: SparkSession, path: str, records_per_partition: int = 1 << 20) -> DataFrame:
    """IDX label files under ``path`` as (image_set, id, label)."""
    register(spark)
    return spark.read.format("idx").option("kind", "labels").option("recordsPerPartition", records_per_partition).load(path)


def pair_examples(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair the i-th image with the i-th label of each set; fails when a set's counts differ.

    The check collects one count pair per set (never per record).
    """
    ic = images.groupBy("image_set").agg(F.count(F.lit(1)).alias("_ni"))
    lc = labels.groupBy("image_set").agg(F.count(F.lit(1)).alias("_nl"))
    bad = ic.join(lc, "image_set", "full_outer").where(
        F.coalesce(F.col("_ni"), F.lit(-1)) != F.coalesce(F.col("_nl"), F.lit(-1))
    ).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"image set {r['image_set']}: {r['_ni']} images but {r['_nl']} labels")
    return images.join(labels, ["image_set", "id"])
