"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from pagehop.operators.frames import union_all
from pagehop.operators.skew import join_skewed
from pagehop.sources.parts import hash_partition, prune_partitions, whole
from pagehop.sources.scratch import materialize, temporary_tables
from pagehop.sources.versions import Version, VersionedFolder

# Compact the deltas into one after this many merges to keep reads cheap. The base snapshot is
# rewritten too only once the deltas reach this fraction of its row count.
MERGES_PER_REWRITE = 16
MIN_COMPACTION_RATIO = 0.25


class UpsertTable:
    """A table with one row per key, stored as a base snapshot plus delta layers.

    A merge writes only a delta, and reads deduplicate by key, keeping the row with the greatest
    ``precedence`` columns (nulls lowest) and breaking ties by the latest merge. Merges are
    therefore idempotent. Rows are never removed: a deletion is stored as a tombstone row, which
    prevents a late-arriving older change from undoing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._key = list(key)
        self._precedence = list(precedence)

    def create_if_absent(self, initial_rows: DataFrame) -> None:
        """Create the table from ``initial_rows``, one per key, unless it already exists."""
        if self._versions.latest() is None:
            self._store(initial_rows, builds_on=[])

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows atomically."""
        previous = self._versions.latest()
        builds_on = _layer_names(previous) if previous else []
        delta_version = self._store(self._winners([updates]), builds_on)
        if len(builds_on) >= MERGES_PER_REWRITE:
            names = _layer_names(delta_version)
            base_count, *delta_counts = (
                self._versions.named(name).facts.get("n_rows", 0) for name in names
            )
            if sum(delta_counts) >= MIN_COMPACTION_RATIO * base_count:
                compacted = self._store(self.read(), builds_on=[])
            else:
                _, *deltas = map(whole, self._layers())
                compacted = self._store(self._winners(deltas), builds_on[:1])
            # Retain the superseded layers until the next compaction for in-flight reads.
            self._versions.discard_own_versions(keep=[*names, compacted.name])

    def read(self) -> DataFrame:
        """Return the current row for each key. Only keys present in a delta are aggregated."""
        base, *deltas = map(whole, self._layers())
        if not deltas:
            return base
        delta_keys = union_all(deltas).select(*self._key)
        matched = base.join(delta_keys, self._key, "left_semi")
        unmatched = base.join(delta_keys, self._key, "left_anti")
        return unmatched.unionByName(self._winners([matched, *deltas]))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys`` (a table or cheap view), using partition pruning."""
        keys = keys.select(*self._key)
        pruned_layers = (prune_partitions(layer, keys) for layer in self._layers())
        return self._winners(
            [join_skewed(df, keys, self._key, "left_semi") for df in pruned_layers]
        )

    def _store(self, df: DataFrame, builds_on: list[str]) -> Version:
        with temporary_tables():
            materialized = materialize(df)
            n_rows = materialized.count()
            partitioned = hash_partition(materialized, self._key, n_rows)
            return self._versions.write_table(
                partitioned, builds_on=builds_on, n_rows=n_rows
            )

    def _layers(self) -> list[DataFrame]:
        versions = map(self._versions.named, _layer_names(self._versions.current()))
        return [self._versions.read_table(version) for version in versions]

    def _winners(self, layers: list[DataFrame]) -> DataFrame:
        columns = layers[0].columns
        value_columns = [
            name for name in columns if name not in self._key + self._precedence
        ]
        df = union_all(
            layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)
        )
        latest = F.max(struct(*self._precedence, "_layer", *value_columns)).alias(
            "winner"
        )
        return (
            df.groupBy(*self._key)
            .agg(latest)
            .select(*self._key, "winner.*")
            .select(*columns)
        )


def _layer_names(version: Version) -> list[str]:
    return [*version.facts["builds_on"], version.name]
