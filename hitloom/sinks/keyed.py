"""Upserts and appends with compaction to keep a versioned table's folder count bounded."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.sinks.versioned import (
    BatchId,
    Manifest,
    VersionedTable,
    get_partition_values,
)
from hitloom.workspace import bind_to_session, persisted

_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class KeyedTable:
    """A table whose ``merge`` function combines a key's existing and new rows into one; the default keeps all rows.

    With ``max_layers`` of 1, every upsert rewrites the affected partitions (copy-on-write), which suits
    small partitions. A larger value lets changes accumulate as layers (merge-on-read). When a partition
    has too many, its small layers are compacted together, and a large one is included only once the
    others have grown to half its size.

    ``keys`` are columns that ``merge`` groups by. When they are set, a merge uses more tasks as the
    table grows, instead of larger ones.
    """

    table: VersionedTable
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    max_layers: int = 1
    keys: Sequence[str] = ()

    def upsert(
        self, changes: DataFrame, batch: BatchId, progress: dict[str, Any] | None = None
    ) -> None:
        """Upsert ``changes``, which must have at most one row per key, unless the batch is already committed."""
        manifest = self.table.manifest()
        if manifest.includes(batch):
            return
        changes = changes.select(*self.table.schema.names)
        full_partitions = {
            name
            for name, layers in manifest.layers().items()
            if len(layers) >= self.max_layers
        }
        if not full_partitions:
            self.table.commit(self._stage(changes), [], batch, progress)
            return
        with persisted(changes):
            to_compact = sorted(
                full_partitions.intersection(
                    get_partition_values(changes, self.table.partition_by)
                )
            )
            replaced_layers = self._layers_to_merge(manifest, to_compact)
            needs_compaction = (
                F.col(self.table.partition_by).cast("string").isin(to_compact)
            )
            merged = self._merged(
                changes.filter(needs_compaction).unionByName(
                    self.table.read(replaced_layers)
                )
            )
            rows = merged.select(*changes.columns).union(
                changes.filter(~needs_compaction)
            )
            self.table.commit(self._stage(rows), replaced_layers, batch, progress)

    def read(self) -> DataFrame:
        """Return the current row for each key, merging layers if needed."""
        manifest = self.table.manifest()
        rows = self.table.read(manifest.folders)
        has_multiple_layers = len(manifest.partitions()) < len(manifest.folders)
        return self._merged(rows) if has_multiple_layers else rows

    def _merged(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return self.merge(rows)
        # Stored rows take a few bytes each, so one task may scan millions of distinct keys. Repartition
        # first, or partial aggregation would hold them all in that task's memory with nothing to combine.
        num_partitions = max(
            self.table.spark.sparkContext.defaultParallelism,
            math.ceil(rows.count() / _ROWS_PER_TASK),
        )
        return self.merge(rows.repartition(num_partitions, *self.keys))

    def _layers_to_merge(self, manifest: Manifest, partitions: list[str]) -> list[str]:
        """Select the layers to compact.

        Only a fraction of the partitions may be fully compacted at once, which spreads the cost across batches.
        """
        layers_by_partition = manifest.layers()
        selected_layers = []
        full_compactions_left = math.ceil(len(partitions) / self.max_layers)
        for partition in partitions:
            layers = layers_by_partition[partition]
            selected_bytes = 0
            while len(layers) > (0 if full_compactions_left else 1):
                layer_bytes = sum(self.table.file_sizes(layers[-1:])[partition])
                if selected_bytes and layer_bytes > 2 * selected_bytes:
                    break
                selected_layers.append(layers.pop())
                selected_bytes += layer_bytes
            full_compactions_left -= not layers
        return selected_layers

    def _stage(self, rows: DataFrame) -> list[str]:
        # A stateful micro-batch's session has adaptive query execution disabled and would ignore the hint.
        return self.table.stage(
            bind_to_session(self.table.spark, rows).hint(
                "rebalance", self.table.partition_by
            )
        )
