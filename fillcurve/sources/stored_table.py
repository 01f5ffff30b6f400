"""A partitioned, merge-on-read Parquet table with atomic, idempotent loads.

Each load writes only the changed keys, as a delta layer in a new directory. It then commits a small manifest that
lists the layers of every partition and the merge rule to apply on read::

    <path>/data/<attempt>/part=<value>/*.parquet
    <path>/loads/<number>-<load id>.json

A partition that has reached ``max_layers`` is compacted into one layer by the next load that writes to it. Concurrent
writers are not supported, and all loads into a table must use the same merge rule.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillcurve.errors import InputError
from fillcurve.operators.cleaning import get_latest_per_key
from fillcurve.schema import quoted
from fillcurve.sources.outputs import literal_pattern

MAX_LAYERS = 8

_DEFAULT_PARTITION = "all"
_INITIAL_COMMIT = {"number": 0, "layers": {}}


class StoredTable:
    """A table at ``path``, optionally partitioned by ``day``, a date expression that must depend only on the row key.

    ``alike`` optionally lists clustering columns: a subset of the key within which rows share most of their values.
    These rows are shuffled and stored together to improve compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: Column | None = None,
        max_layers: int = MAX_LAYERS,
        alike: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._max_layers = max_layers
        self._alike = alike
        self._is_whole = day is None
        self._partition = (
            F.lit(_DEFAULT_PARTITION) if day is None else day.cast("string")
        )
        self._location = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._location(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return len(self._manifests(load_id)) > 0

    def changed_by(self, load_id: str) -> list[str]:
        """Return the partitions written by a committed load."""
        return self._last_manifest(load_id)["changed"]

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to ``partitions`` and the keys in ``among``."""
        manifest = self._last_manifest()
        if manifest is None:
            raise InputError(f"no load has finished in {self.path}")
        selected = manifest["layers"].keys() & (
            manifest["layers"] if partitions is None else partitions
        )
        multi_layer = {part for part in selected if len(manifest["layers"][part]) > 1}
        df = self._scan(manifest, selected - multi_layer, among)
        if multi_layer:
            df = df.unionByName(
                self._merge(self._scan(manifest, multi_layer, among), manifest["rule"])
            )
        return df.filter("NOT _deleted").drop("_load", "_deleted")

    def live_folders(self) -> list[str]:
        """Return the directories in the latest manifest. A retention job may delete any others under ``data``."""
        manifest = self._last_manifest() or _INITIAL_COMMIT
        return self._folders(manifest, manifest["layers"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return (
            [_DEFAULT_PARTITION]
            if self._is_whole
            else df.agg(F.collect_set(self._partition)).first()[0]
        )

    def upsert(
        self,
        load_id: str,
        df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        """Upsert by key, keeping the row ranked highest by the ``precedence`` SQL expressions, then by latest load."""
        self._add_layer(
            load_id,
            df,
            {"how": "latest", "keys": list(keys), "precedence": list(precedence)},
        )

    def accumulate(self, load_id: str, totals: DataFrame, keys: Sequence[str]) -> None:
        """Add the non-key values in ``totals`` to the stored totals for each key."""
        self._add_layer(load_id, totals, {"how": "sum", "keys": list(keys)})

    def replace(self, load_id: str, df: DataFrame, scope: DataFrame) -> None:
        """Delete stored rows that match ``scope`` on all of its columns, and insert ``df`` in their place."""
        tombstones = scope.withColumn("_deleted", F.lit(True))
        changes = df.withColumn("_deleted", F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._add_layer(load_id, changes, {"how": "replace", "keys": scope.columns})

    def overwrite(
        self,
        load_id: str,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite a small table with ``df``, or with ``combine(existing_df, df)`` if ``combine`` is given."""
        if self.has_load(load_id):
            return
        previous = self._last_manifest()
        if combine:
            df = combine(self.read() if previous else df.limit(0), df)
        truncated = {**(previous or _INITIAL_COMMIT), "layers": {}}
        self._store(
            load_id, _add_layer_metadata(df, truncated), {"how": "overwrite"}, truncated
        )

    def _add_layer(self, load_id: str, df: DataFrame, rule: dict) -> None:
        if self.has_load(load_id):
            return
        previous = self._last_manifest() or _INITIAL_COMMIT
        if previous.get("rule", rule) != rule:
            raise InputError(
                f"{self.path} merges its loads by {previous['rule']}, not by {rule}"
            )
        layer = _add_layer_metadata(df, previous)
        at_limit = {
            part
            for part, layers in previous["layers"].items()
            if len(layers) >= self._max_layers
        }
        if to_compact := at_limit and at_limit.intersection(self.partitions_of(df)):
            layer = layer.unionByName(self._scan(previous, to_compact))
            previous = {
                **previous,
                "layers": {
                    part: layers
                    for part, layers in previous["layers"].items()
                    if part not in to_compact
                },
            }
        if to_compact or rule["how"] != "replace":
            layer = self._merge(layer, rule).filter(
                ~(F.col("_deleted") & self._partition.isin(to_compact))
            )
        self._store(load_id, layer, rule, previous)

    def _merge(self, layers: DataFrame, rule: dict) -> DataFrame:
        return _merge_layers(
            layers.repartition(*self._alike) if self._alike else layers, **rule
        )

    def _store(
        self, load_id: str, layer: DataFrame, rule: dict, previous: dict
    ) -> None:
        attempt = uuid.uuid4().hex
        layer_dir = f"{self.path}/data/{attempt}"
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        layer.withColumn("part", self._partition).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(layer_dir)
        written = [
            status.getPath().getName().removeprefix("part=")
            for status in self._files.globStatus(
                self._location(f"{literal_pattern(layer_dir)}/part=*")
            )
        ]
        manifest = {
            "number": previous["number"] + 1,
            "schema": layer.schema.jsonValue(),
            "rule": rule,
            "changed": sorted(written),
            "layers": previous["layers"]
            | {part: [*previous["layers"].get(part, []), attempt] for part in written},
        }
        self._publish(load_id, manifest)

    def _folders(self, manifest: dict, partitions: Collection[str]) -> list[str]:
        layers = manifest["layers"]
        return [
            f"{self.path}/data/{attempt}/part={part}"
            for part in sorted(partitions)
            for attempt in layers[part]
        ]

    def _scan(
        self,
        manifest: dict,
        partitions: Collection[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        df = reader.parquet(
            *map(literal_pattern, self._folders(manifest, partitions)),
            recursiveFileLookup=True,
        )
        if not partitions:
            return df.filter("false")
        return df if among is None else df.join(among, among.columns, "left_semi")

    def _manifests(self, load_id: str | None = None) -> Sequence:
        name = "*" if load_id is None else quote(load_id, safe="")
        pattern = f"{literal_pattern(self.path)}/loads/{'[0-9]' * 10}-{name}.json"
        return self._files.globStatus(self._location(pattern)) or []

    def _last_manifest(self, load_id: str | None = None) -> dict | None:
        manifests = self._manifests(load_id)
        if len(manifests) == 0:
            return None
        stream = self._files.open(manifests[len(manifests) - 1].getPath())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, load_id: str, manifest: dict) -> None:
        temp_path = self._location(f"{self.path}/loads/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        final_path = self._location(
            f"{self.path}/loads/{manifest['number']:010d}-{quote(load_id, safe='')}.json"
        )
        if not self._files.rename(temp_path, final_path):
            raise OSError(f"could not publish load {load_id!r} in {self.path}")


def _add_layer_metadata(df: DataFrame, previous: dict) -> DataFrame:
    is_deleted = F.col("_deleted") if "_deleted" in df.columns else F.lit(False)
    return df.withColumns(
        {"_deleted": is_deleted, "_load": F.lit(previous["number"] + 1)}
    )


def _merge_layers(
    layers: DataFrame, how: str, keys: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Merge rows from multiple layers by key, using the ``how`` strategy."""
    if how == "latest":
        return get_latest_per_key(layers, keys, [*map(F.expr, precedence), "_load"])
    if how == "sum":
        sums = [
            F.sum(quoted(name)).alias(name)
            for name in layers.drop(*keys, "_deleted", "_load").columns
        ]
        return layers.groupBy(*keys).agg(
            *sums, F.lit(False).alias("_deleted"), F.max("_load").alias("_load")
        )
    latest_load = F.max("_load").over(Window.partitionBy(*keys))
    return (
        layers.withColumn("_newest", latest_load)
        .filter("_load = _newest")
        .drop("_newest")
    )


def open_daily_table(
    spark: SparkSession, path: str, time_col: Column | str, alike: Sequence[str] = ()
) -> StoredTable:
    """Open a stored table partitioned by the date of ``time_col``."""
    return StoredTable(spark, path, F.to_date(time_col), alike=alike)
