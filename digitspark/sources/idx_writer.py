"""Writing image sets as IDX files: one image file and one label file per set.

A set may be far larger than a task, yet ends up in one file with its records in
order. So many tasks write blocks of records as parts through the ``idx`` data source
(each part counts only once the write commits; parts of a failed write are removed).
Then one task per file puts a header and the file's parts end to end, which needs
neither a sort nor memory, and takes the checksum on the way.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

from digitspark import runtime
from digitspark.functions.columns import IMAGE_BYTES, IMAGE_SIDE
from digitspark.operators.arrow_batches import pixel_matrix

BLOCK = 65_536  # record numbers of a part
COPIED_BYTES = 16 << 20
IMAGE_MAGIC, LABEL_MAGIC = 2051, 2049
FILE_NAME = {"images": "train-images-idx3-ubyte", "labels": "train-labels-idx1-ubyte"}
MANIFEST = "image_set STRING, folder STRING, file_name STRING, n_records BIGINT, n_bytes BIGINT, md5 STRING"


@dataclass
class Part:
    """A written run of records of one set."""

    image_set: str
    block: int
    path: str
    n_records: int


@dataclass
class Parts(WriterCommitMessage):
    parts: list[Part] = field(default_factory=list)


def _bodies(batch: pa.RecordBatch, kind: str) -> np.ndarray:
    if kind == "images":
        return pixel_matrix(batch.column("pixels"), IMAGE_BYTES)
    labels = batch.column("label").to_numpy(zero_copy_only=False)
    if not ((labels >= 0) & (labels <= 255)).all():
        raise ValueError("labels must be between 0 and 255")
    return labels.astype(np.uint8)


class PartWriter(DataSourceArrowWriter):
    """Writes rows (image_set, block, pixels or label), sorted by set and block, as headerless part files."""

    def __init__(self, folder: str, kind: str):
        self.folder, self.kind = folder.rstrip("/"), kind

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Parts:
        done, out = Parts(), None
        for batch in iterator:
            if not batch.num_rows:
                continue
            sets, blocks = batch.column("image_set").to_pylist(), batch.column("block").to_pylist()
            bodies = _bodies(batch, self.kind)
            starts = [i for i in range(len(sets)) if not i or (sets[i], blocks[i]) != (sets[i - 1], blocks[i - 1])]
            for start, end in zip(starts, [*starts[1:], len(sets)]):
                if out is None or (done.parts[-1].image_set, done.parts[-1].block) != (sets[start], blocks[start]):
                    if out is not None:
                        out.close()
                    done.parts.append(Part(sets[start], blocks[start], f"{self.folder}/{uuid.uuid4().hex}", 0))
                    system, path = runtime.filesystem(done.parts[-1].path)
                    out = system.open_output_stream(path)
                out.write(bodies[start:end].tobytes())
                done.parts[-1].n_records += end - start
        if out is not None:
            out.close()
        return done

    def commit(self, messages: list[Parts | None]) -> None:
        system, folder = runtime.filesystem(self.folder)
        with system.open_output_stream(f"{folder}/index.json") as out:
            for message in messages:
                for part in message.parts if message else []:
                    out.write((json.dumps(asdict(part)) + "\n").encode())

    def abort(self, messages: list[Parts | None]) -> None:
        for message in messages:
            for part in message.parts if message else []:
                system, path = runtime.filesystem(part.path)
                system.delete_file(path)


def write_files(rows: DataFrame, root: str, kind: str) -> DataFrame:
    """Write ``rows`` (image_set, record_no, and pixels or label) as one file of ``kind`` per set, by ascending record_no.

    Each set has a folder of its own under ``root``. A file appears there when it is whole, in place of an earlier one.
    Returns one row per file: image_set, folder, file_name, n_records, n_bytes and md5 (of the whole file).
    """
    from digitspark.sources.idx import register

    spark, root = rows.sparkSession, root.rstrip("/")
    register(spark)
    system, place = runtime.filesystem(root)
    staging = f"_parts-{uuid.uuid4().hex[:12]}"
    system.create_dir(f"{place}/{staging}", recursive=True)
    value = "pixels" if kind == "images" else "label"
    blocks = rows.select("image_set", F.floor(F.col("record_no") / BLOCK).cast("bigint").alias("block"), "record_no", value)
    parts = blocks.repartition("image_set", "block").sortWithinPartitions("image_set", "block", "record_no")
    parts.select("image_set", "block", value).write.format("idx").option("kind", kind).mode("append").save(f"{root}/{staging}")

    header = (lambda n: struct.pack(">4i", IMAGE_MAGIC, n, IMAGE_SIDE, IMAGE_SIDE)) if kind == "images" else (lambda n: struct.pack(">2i", LABEL_MAGIC, n))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for image_set, listed in frame.itertuples(index=False):
                folder = runtime.folder_name(image_set)
                system, place = runtime.filesystem(f"{root}/{folder}")
                system.create_dir(place, recursive=True)
                digest, n = hashlib.md5(), int(sum(part["n_records"] for part in listed))
                unfinished = f"{place}/_{uuid.uuid4().hex}"
                with system.open_output_stream(unfinished) as out:
                    out.write(header(n))
                    digest.update(header(n))
                    for part in listed:
                        source_system, source_path = runtime.filesystem(part["path"])
                        with source_system.open_input_stream(source_path) as source:
                            while data := source.read(COPIED_BYTES):
                                out.write(data)
                                digest.update(data)
                    size = out.tell()
                system.move(unfinished, f"{place}/{FILE_NAME[kind]}")
                yield pd.DataFrame([(image_set, folder, FILE_NAME[kind], n, size, digest.hexdigest())], columns=MANIFEST.replace(" STRING", "").replace(" BIGINT", "").split(", "))

    index = spark.read.schema("image_set STRING, block BIGINT, path STRING, n_records BIGINT").json(f"{root}/{staging}/index.json")
    per_set = index.groupBy("image_set").agg(F.array_sort(F.collect_list(F.struct("block", "path", "n_records"))).alias("parts"))
    manifest = f"{runtime.new_work_dir(spark, 'idx-manifest')}/{kind}"
    per_set.mapInPandas(join, MANIFEST).write.parquet(manifest)
    system.delete_dir(f"{place}/{staging}")
    return spark.read.parquet(manifest)
