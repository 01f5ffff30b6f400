"""Saving and loading models as rows of a Parquet table.

Each row records a bundle and the metric for which its model was selected as best. A null metric marks a standalone
model, which matches any metric. A model may span several rows with the same model_id; see ``model_rows``.
"""

import functools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG
from fillcurve.errors import ModelError
from fillcurve.ml.model import Model
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.schema import FEATURES, SAVED_MODEL_TYPES, ddl, require_columns
from fillcurve.session import make_work_dir_path, create_small_df
from fillcurve.sources.files import write_table
from fillcurve.sources.model_rows import (
    INCOMPLETE_TREE_MESSAGE,
    MAX_LOADED_NODES,
    MODEL_ROW_TYPES,
    find_row_error,
    models_to_df,
    assemble_model,
)
from fillcurve.sources.outputs import create_overwrite_writer

_ROW_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True, eq=False)
class StoredModel:
    """A model of any size, backed by a DataFrame of its serialized rows."""

    kind: str
    rows: DataFrame

    @functools.cached_property
    def nodes(self) -> int:
        """The total number of nodes across all trees."""
        return _count_nodes(self.rows)

    def is_small(self) -> bool:
        """Return whether the model is small enough to load in a single process."""
        return self.nodes <= MAX_LOADED_NODES

    def load(self) -> Model:
        """Collect the model to the driver, raising ModelError if it exceeds the node limit."""
        _check_node_limit(self.nodes)
        return assemble_model(self.rows.toArrow())


def _count_nodes(rows: DataFrame) -> int:
    return rows.selectExpr("coalesce(sum(nodes), 0)").first()[0]


def _check_node_limit(nodes: int) -> None:
    if nodes > MAX_LOADED_NODES:
        raise ModelError(
            f"the models have {nodes} nodes; at most {MAX_LOADED_NODES} can be held by one process"
        )


def write_models(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with model rows.

    Row groups are kept small because Spark reads thousands of rows from a group in each batch.
    """
    page_check_options = {
        f"parquet.page.size.row.check.{bound}": 1 for bound in ("min", "max")
    }
    # Parquet v2 delta-encodes a tree's increasing child indices.
    format_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.writer.version": "v2",
        "compression": "zstd",
    }
    create_overwrite_writer(rows, path).options(
        **format_options, **page_check_options
    ).save(format="parquet")


def materialize_model_rows(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize model rows as Parquet, which is smaller than a checkpoint. Uses the shared directory by default."""
    path = path or make_work_dir_path(rows.sparkSession, "fitted")
    write_models(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def model_to_df(spark: SparkSession, model: Model | StoredModel) -> DataFrame:
    """Return a model's serialized rows as a DataFrame."""
    return (
        model.rows
        if isinstance(model, StoredModel)
        else models_to_df(spark, {1: model})
    )


def assign_to_bundle(
    rows: DataFrame, bundle: str, metrics: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Label model rows as the bundle's best model for ``metrics``. Trees are stored under the first metric only."""
    row_metrics = F.when(F.col("tree").isNull(), metrics).otherwise(
        F.slice(metrics, 1, 1)
    )
    exploded_df = rows.drop("metric").select(
        "*", F.posexplode(row_metrics).alias("place", "metric")
    )
    tree_columns = {
        "trees": F.expr("if(place = 0, trees, array())"),
        "nodes": F.expr("if(place = 0, nodes, 0)"),
    }
    return exploded_df.withColumns({"bundle": F.lit(bundle), **tree_columns}).select(
        *keep, *MODEL_ROW_TYPES
    )


def bundle_to_df(
    spark: SparkSession,
    models: Mapping[str | None, Model | StoredModel],
    bundle: str = DEFAULT_CONFIG.bundle,
) -> DataFrame:
    """Serialize a mapping of metric to best model as a DataFrame of bundle rows."""
    model_dfs = []
    for model_id, model in enumerate(dict.fromkeys(models.values()), 1):
        metrics = F.lit(
            [metric for metric, best_model in models.items() if best_model is model]
        ).cast("array<string>")
        rows = model_to_df(spark, model).withColumn(
            "model_id", F.lit(model_id).cast("long")
        )
        model_dfs.append(assign_to_bundle(rows, bundle, metrics))
    return functools.reduce(
        DataFrame.union, model_dfs or [create_small_df(spark, [], ddl(MODEL_ROW_TYPES))]
    )


def save_models(
    spark: SparkSession,
    models: Mapping[str | None, Model | StoredModel],
    path: str,
    bundle: str = DEFAULT_CONFIG.bundle,
) -> None:
    """Overwrite ``path`` with a bundle of the given best model for each metric."""
    write_models(bundle_to_df(spark, models, bundle), path)


def save_model(
    spark: SparkSession,
    model: Model | StoredModel,
    path: str,
    bundle: str = DEFAULT_CONFIG.bundle,
) -> None:
    """Overwrite ``path`` with a standalone model, which matches any metric."""
    save_models(spark, {None: model}, path, bundle)


def save_linear_models(
    weights_df: DataFrame, kind: str, path: str, bundle: str = DEFAULT_CONFIG.bundle
) -> None:
    """Overwrite ``path`` with one standalone model per (symbol, weights) row. The last weight is the intercept."""
    terms = F.zip_with(
        F.lit(list(FEATURES)),
        F.slice("weights", 1, len(FEATURES)),
        lambda name, weight: F.struct(name.alias("feature"), weight.alias("weight")),
    )
    values = [
        F.lit(1),
        F.lit(bundle),
        F.lit(None),
        F.lit(kind),
        F.element_at("weights", -1),
        terms,
        F.array(),
    ]
    columns = [
        value.cast(data_type).alias(name)
        for value, (name, data_type) in zip(values, SAVED_MODEL_TYPES.items())
    ]
    write_table(weights_df.select("symbol", *columns), path)


def _matches_metric(metric: str) -> Column:
    return F.col("metric").isNull() | (F.col("metric") == metric)


def select_models_for_metric(
    models_df: DataFrame, metric: str, bundle: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the rows of the bundle's model for ``metric``, per key. If several match, use the highest model_id."""
    bundle_df = models_df.filter(F.col("bundle") == bundle)
    selected_ids_df = (
        bundle_df.filter(_matches_metric(metric))
        .groupBy(*keys)
        .agg(F.max("model_id").alias("model_id"))
    )
    return bundle_df.join(
        broadcast_if_small(selected_ids_df), [*keys, "model_id"], "left_semi"
    )


def load_models(spark: SparkSession, path: str) -> dict[int, Model]:
    """Load every model in the table into memory, keyed by model_id."""
    models_df = _filter_by_symbol(read_model_rows(spark, path), path, None)
    _check_node_limit(_count_nodes(models_df))
    rows = models_df.toArrow()
    model_ids = sorted(set(rows["model_id"].to_pylist()))
    return {
        model_id: assemble_model(rows.filter(pc.equal(rows["model_id"], model_id)))
        for model_id in model_ids
    }


def find_model(
    spark: SparkSession,
    path: str,
    metric: str = DEFAULT_CONFIG.model_scoring,
    bundle: str = DEFAULT_CONFIG.bundle,
    symbol: str | None = None,
) -> tuple[int, Model | StoredModel]:
    """Look up and validate the bundle's model for ``metric``, returning its ID and the model.

    The model is loaded into memory unless it is too large. ``symbol`` is required for tables of per-security models.
    """
    bundle_df = _filter_by_symbol(read_model_rows(spark, path), path, symbol).filter(
        F.col("bundle") == bundle
    )
    aggs = (
        F.max(_matches_metric(metric)).alias("serves"),
        F.expr("first(model_kind) kind"),
        F.expr("sum(nodes) nodes"),
    )
    selected = (
        bundle_df.groupBy("model_id")
        .agg(*aggs)
        .filter("serves")
        .orderBy(F.desc("model_id"))
        .first()
    )
    if selected is None:
        symbol_suffix = "" if symbol is None else f" of symbol {symbol!r}"
        raise ModelError(
            f"{path} holds no model for metric {metric!r} in bundle {bundle!r}{symbol_suffix}"
        )
    rows = bundle_df.filter(F.col("model_id") == selected.model_id)
    if (selected.nodes or 0) <= MAX_LOADED_NODES:
        return selected.model_id, assemble_model(rows.toArrow())
    validate_models(rows)
    return selected.model_id, StoredModel(selected.kind, rows)


def load_model(
    spark: SparkSession,
    path: str,
    metric: str = DEFAULT_CONFIG.model_scoring,
    bundle: str = DEFAULT_CONFIG.bundle,
    symbol: str | None = None,
) -> Model | StoredModel:
    """Return the model selected by ``find_model``, without its ID."""
    return find_model(spark, path, metric, bundle, symbol)[1]


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a saved model."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException:
        return False


def read_model_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table, adding any missing tree part columns. Per-security tables also have a ``symbol`` column."""
    try:
        models_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise ModelError(f"there are no saved models in {path}") from error
    require_columns(models_df.columns, SAVED_MODEL_TYPES, path)
    defaults = {
        name: F.lit(None).cast(data_type) for name, data_type in MODEL_ROW_TYPES.items()
    }
    defaults["nodes"] = F.expr(
        "aggregate(trees, 0L, (sum, next) -> sum + coalesce(array_size(next.nodes), 0))"
    )
    return models_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in models_df.columns
        }
    )


def _filter_by_symbol(models_df: DataFrame, path: str, symbol: str | None) -> DataFrame:
    if ("symbol" in models_df.columns) != (symbol is not None):
        raise ModelError(
            f"name a symbol exactly if {path} holds one model per security"
        )
    return models_df if symbol is None else models_df.filter(F.col("symbol") == symbol)


def validate_models(rows: DataFrame, keys: Sequence[str] = ()) -> None:
    """Raise ModelError if any model is malformed, without collecting the models into a single process."""

    def find_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                if error := find_row_error(pa.table(batch.slice(i, 1))):
                    yield batch.slice(i, 1).select(model_keys).append_column(
                        "flaw", [error]
                    )

    model_keys = [*keys, "model_id"]
    errors_df = rows.mapInArrow(
        find_errors, rows.select(*model_keys).schema.add("flaw", "string")
    )
    trees_df = rows.groupBy(*model_keys, "tree").agg(
        F.expr("coalesce(sum(buds), 0) != count(leaf) AS incomplete")
    )
    failure = errors_df.union(
        trees_df.filter("incomplete").select(
            *model_keys, F.lit(INCOMPLETE_TREE_MESSAGE)
        )
    ).first()
    if failure:
        key_suffix = "".join(f" of {key} {failure[key]!r}" for key in keys)
        raise ModelError(
            f"model {failure.model_id}{key_suffix} is malformed: {failure.flaw}"
        )
