"""A keyed store of stats entities: one small JSON file for each key, named by a hash of it.

It stands for an external key-value store, and object storage serves it as one. An entity is
read and written by its key alone, so a micro-batch costs as much as the entities it changes,
and whoever reads the store sees the totals of the last commit.
"""

from __future__ import annotations

import json
import sys
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallystream.schemas import KEY, STATS_COLUMNS, USER_STATS
from tallystream.sources.chunked import open_folder

PARALLEL_REQUESTS = 16

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # see tallystream.sources.chunked


class EntityStore:
    """A client of the store at ``root``, for :func:`~tallystream.sources.chunked.write_in_chunks`.

    A commit fetches each key's entity, or creates it, sets the columns given and writes it back
    whole. Values are set, never added, so a commit may be repeated. Each entity is replaced in
    one step. All tasks must reach ``root``.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self) -> EntityStore:
        return self

    def batch(self, query_id: str, batch_id: int) -> EntityStore:
        """The client for one micro-batch: the same store for all."""
        return self

    def fetch(self, keys: list[tuple]) -> list[dict | None]:
        """The entity of each key (project, namespace, kind, user), None where there is none."""
        fs, base = open_folder(self.root)

        def read(key: tuple) -> dict | None:
            try:
                with fs.open_input_stream(f"{base}/{_file_name(key)}") as file:
                    return json.loads(file.read())
            except FileNotFoundError:
                return None

        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            return list(pool.map(read, keys))

    def commit(self, rows: pa.Table, partition_id: int = 0, chunk_no: int = 0) -> None:
        fs, base = open_folder(self.root)
        fs.create_dir(base, recursive=True)
        context = TaskContext.get()
        attempt = context.taskAttemptId() if context is not None else 0
        at = rows.schema.get_field_index("updated")
        changes = rows.set_column(at, "updated", rows.column(at).cast(pa.timestamp("us", "UTC")).cast(pa.int64())).to_pylist()
        keys = [tuple(change[c] for c in KEY) for change in changes]

        def write(key: tuple, stored: dict | None, change: dict) -> None:
            entity = (stored or {}) | {c: v for c, v in change.items() if c in STATS_COLUMNS}
            name = _file_name(key)
            staging = f"{base}/_attempt-{attempt}-{name}"
            with fs.open_output_stream(staging) as file:
                file.write(json.dumps(entity).encode())
            fs.move(staging, f"{base}/{name}")

        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            list(pool.map(write, keys, self.fetch(keys), changes))

    def close(self) -> None:
        pass


def _file_name(key: tuple) -> str:
    return sha256(json.dumps(key).encode()).hexdigest() + ".json"


def read_entities(spark: SparkSession, root: str) -> DataFrame:
    """All entities of the store at ``root`` as a stats table."""
    fields = [StructField("updated", LongType()) if f.name == "updated" else f for f in USER_STATS.fields]
    return spark.read.schema(StructType(fields)).json(root).withColumn("updated", F.timestamp_micros("updated")).select(*STATS_COLUMNS)
