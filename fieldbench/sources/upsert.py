"""Merge-on-read upserts into plain Parquet, for clusters without a table format that supports MERGE.

Each upsert writes its rows as a new delta, then commits a manifest listing the active deltas. Reads resolve each
key to its latest version. Upserts are therefore atomic for readers, and a failed upsert is safe to retry.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbench.operators.ordering import get_latest_records
from fieldbench.runtime import create_small_table
from fieldbench.sources.files import Folder, escape_glob_path

MAX_DELTAS = 16


class Delta(NamedTuple):
    folder: str
    n_rows: int


class UpsertTable:
    """A Parquet table deduplicated on ``keys``, keeping the highest ``version`` and breaking ties by latest write.

    Directories under ``data`` that the latest manifest does not reference are left for a retention job to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = keys
        self._version = version

    def read(self) -> DataFrame:
        """Return the latest committed snapshot. Filters on the key columns are pushed down to the file scans."""
        return self._merged(self._latest_manifest()[1])

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or update the rows in ``updates_df``, whose keys must be unique.

        When there are more than ``MAX_DELTAS`` deltas, the newest are compacted into one. An older delta is included
        only once the newer ones total at least half its size, so write amplification is logarithmic in the table size.
        """
        manifest_version, deltas = self._latest_manifest()
        deltas.append(self._write(updates_df, manifest_version + 1))
        if not deltas[-1].n_rows:
            return
        if len(deltas) > MAX_DELTAS:
            start = len(deltas) - 2
            while start and deltas[start - 1].n_rows <= 2 * sum(
                delta.n_rows for delta in deltas[start:]
            ):
                start -= 1
            deltas[start:] = [
                self._write(
                    self._merged(deltas[start:]).repartitionByRange(*self._keys),
                    manifest_version + 1,
                )
            ]
        temp_manifest = f"manifests/_{uuid.uuid4().hex}"
        self._folder.create(temp_manifest, json.dumps(deltas))
        self._folder.rename(
            temp_manifest, f"manifests/{manifest_version + 1:010d}.json"
        )

    def _merged(self, deltas: Sequence[Delta]) -> DataFrame:
        if len(deltas) < 2:
            return (
                self._scan(deltas[0].folder)
                if deltas
                else create_small_table(self._spark, [], self._schema)
            )
        delta_dfs = (
            self._scan(delta.folder).withColumn("_delta", F.lit(i))
            for i, delta in enumerate(deltas)
        )
        return get_latest_records(
            reduce(DataFrame.union, delta_dfs), self._keys, [*self._version, "_delta"]
        ).drop("_delta")

    def _scan(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            escape_glob_path(self._folder.path_of(folder))
        )

    def _write(self, rows: DataFrame, manifest_version: int) -> Delta:
        folder = f"data/{manifest_version:010d}-{uuid.uuid4().hex}"
        rows.sortWithinPartitions(*self._keys).write.parquet(
            self._folder.path_of(folder)
        )
        return Delta(folder, self._scan(folder).count())

    def _latest_manifest(self) -> tuple[int, list[Delta]]:
        manifests = self._folder.children("manifests")
        if not manifests:
            return 0, []
        entries = json.loads(self._folder.read_text(f"manifests/{manifests[-1]}"))
        return int(manifests[-1].removesuffix(".json")), [
            Delta(*entry) for entry in entries
        ]
