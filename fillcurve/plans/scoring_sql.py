"""DuckDB SQL for saved-model predictions and evaluation metrics. Trees are traversed with a recursive CTE."""

from fillcurve.plans.features_sql import FEATURE_CTES, Z_SCORE_COLUMNS
from fillcurve.plans.pricing_sql import ORDERS_CTE
from fillcurve.plans.shared_sql import (
    STORED_FEATURE_CTES,
    expand_template,
    sweep_bids_sql,
)
from fillcurve.schema import FEATURES

_FEATURE_POSITION = f"""list_position([{expand_template("'#'", FEATURES)}], feature)"""

METRIC_AGGREGATES = """avg(error * error) AS mse, avg(abs(error)) AS mae,
    CASE WHEN min(selling_cost_label) < max(selling_cost_label) THEN 1 - var_pop(error) / var_pop(selling_cost_label)
         ELSE (min(error) = max(error))::DOUBLE END AS explained_var,
    CASE WHEN min(selling_cost_label) < max(selling_cost_label) THEN 1 - mse / var_pop(selling_cost_label)
         ELSE (mse = 0)::DOUBLE END AS r2"""

ERRORS_SUBQUERY = "(SELECT *, selling_cost_label - y_pred AS error FROM scored)"


def saved_model_sql(bundle: str, metric: str = "mean_mse") -> str:
    """Build a query for the bundle's latest saved model for a metric. A null stored metric matches any metric."""
    predicate = f"bundle = '{bundle}' AND coalesce(metric, '{metric}') = '{metric}'"
    return f"FROM saved_models WHERE {predicate} ORDER BY model_id DESC LIMIT 1"


def build_scoring_ctes(base_ctes: str, input_relation: str, models_query: str) -> str:
    """Build a WITH clause ending in ``scored``, which adds model_id, model_kind and y_pred per input row and model."""
    return f"""WITH RECURSIVE {base_ctes},
models AS MATERIALIZED ({models_query}),
inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no, [{expand_template("#", FEATURES)}] AS x FROM {input_relation}),
trees AS (SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees, max_depth := 2) FROM models),
nodes AS MATERIALIZED (
    SELECT *, {_FEATURE_POSITION} AS position
    FROM (SELECT model_id, tree_no, weight, (generate_subscripts(nodes, 1) - 1)::INT AS node_no,
                 unnest(nodes, max_depth := 2)
          FROM trees)),
cells AS MATERIALIZED (SELECT input_no, generate_subscripts(x, 1) AS position, unnest(x) AS value FROM inputs),
walk AS (
    SELECT input_no, model_id, tree_no, 0 AS node_no FROM inputs, (SELECT model_id, tree_no FROM trees)
    UNION ALL
    SELECT input_no, model_id, tree_no, CASE WHEN value <= threshold THEN lo ELSE hi END
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) LEFT JOIN cells USING (input_no, position)
    WHERE feature IS NOT NULL),
tree_parts AS (
    SELECT input_no, model_id, sum(weight * leaf_value) AS tree_sum, min(leaf_value) FILTER (has_half) AS median
    FROM (SELECT *, sum(weight) OVER (PARTITION BY input_no, model_id ORDER BY leaf_value)
                    >= sum(weight) OVER (PARTITION BY input_no, model_id) / 2 AS has_half
          FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL)
    GROUP BY ALL),
linear_parts AS (
    SELECT input_no, model_id, sum(weight * value) AS linear_sum
    FROM (SELECT *, {_FEATURE_POSITION} AS position FROM (SELECT model_id, unnest(coefficients, max_depth := 2) FROM models))
    JOIN cells USING (position) GROUP BY ALL),
scored AS (
    SELECT *, CASE WHEN model_kind = 'AB' THEN median
                   ELSE intercept + coalesce(linear_sum, 0) + coalesce(tree_sum, 0) END AS y_pred
    FROM (SELECT inputs.*, model_id, model_kind, intercept FROM inputs, models)
    LEFT JOIN tree_parts USING (input_no, model_id) LEFT JOIN linear_parts USING (input_no, model_id))"""


def _accuracy_sql(base_ctes: str, input_relation: str, bundle: str) -> str:
    return f"""{build_scoring_ctes(base_ctes, input_relation, saved_model_sql(bundle))}
    SELECT (SELECT model_id FROM models) AS model_id, count(*) AS scored_rows, {METRIC_AGGREGATES} FROM {ERRORS_SUBQUERY}"""


PREDICT_FROM_TICKS = f"""{build_scoring_ctes(FEATURE_CTES, "unlabelled_features", saved_model_sql("forest"))}
SELECT symbol, time_interval, order_size, y_pred FROM scored"""

EVALUATE_FROM_TICKS = _accuracy_sql(FEATURE_CTES, "labelled_features", "live")

PREDICT_FROM_FEATURES = f"""{build_scoring_ctes(STORED_FEATURE_CTES, "scorable", saved_model_sql("live"))}
SELECT row_id, symbol, time_interval, order_size, y_pred FROM scored"""

EVALUATE_FROM_FEATURES = _accuracy_sql(STORED_FEATURE_CTES, "labelled", "previous")

_ORDER_FEATURE_CTES = f"""{FEATURE_CTES}, {ORDERS_CTE},
priced_orders AS (
    SELECT *, order_size::DOUBLE AS vol FROM {sweep_bids_sql("orders JOIN books USING (symbol, time_interval)")}
    WHERE order_size > 0),
order_features AS (
    SELECT order_id, symbol, time_interval, order_size, {Z_SCORE_COLUMNS}, selling_cost_label
    FROM priced_orders JOIN usable USING (symbol, time_interval), unlabelled_scaler)"""

PREDICT_ORDER_COSTS = f"""{build_scoring_ctes(_ORDER_FEATURE_CTES, "order_features", saved_model_sql("live"))}
SELECT order_id, symbol, time_interval, order_size, y_pred, selling_cost_label FROM scored"""

SCORE_SAVED_MODELS = f"""{build_scoring_ctes(STORED_FEATURE_CTES, "scorable", "FROM saved_models")}
SELECT row_id, model_id, y_pred FROM scored"""

SELECT_BEST_MODELS = f"""{build_scoring_ctes(STORED_FEATURE_CTES, "labelled", "FROM saved_models")},
scores AS (
    SELECT *, CASE WHEN metric LIKE 'mean%' THEN -round(score, 6) ELSE round(score, 6) END AS merit
    FROM (SELECT symbol, model_id, model_kind, {METRIC_AGGREGATES} FROM {ERRORS_SUBQUERY} GROUP BY symbol, model_id, model_kind)
    UNPIVOT (score FOR metric IN (mse AS mean_mse, mae AS mean_mae, explained_var AS ex_var, r2))),
winners AS (
    FROM scores WHERE metric LIKE 'mean%' OR merit > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, metric ORDER BY merit DESC, model_id) = 1)
SELECT symbol, metric, model_id, model_kind, score
FROM (SELECT DISTINCT symbol, metric FROM scores) LEFT JOIN winners USING (symbol, metric)"""

ERROR_BY_SIZE_AND_HOUR = f"""{build_scoring_ctes(STORED_FEATURE_CTES, "labelled", saved_model_sql("live"))}
SELECT order_size, hour(time_interval)::INT AS hour_of_day, count(*) AS scored_rows, avg(error) AS mean_error, {METRIC_AGGREGATES}
FROM {ERRORS_SUBQUERY} GROUP BY 1, 2"""

_LATEST_LABELLED_SUBQUERY = "(FROM labelled QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, time_interval, order_size))"

PRICE_IMPACT_AUDIT = f"""{build_scoring_ctes(STORED_FEATURE_CTES, _LATEST_LABELLED_SUBQUERY, "FROM saved_models")},
impacts AS (
    SELECT model_id, order_size, first(selling_cost_label) OVER curve - selling_cost_label AS actual,
           first(y_pred) OVER curve - y_pred AS predicted
    FROM scored WINDOW curve AS (PARTITION BY model_id, symbol, time_interval ORDER BY order_size)
    QUALIFY row_number() OVER curve > 1)
SELECT model_id, order_size, count(*) AS compared_rows, avg(actual) AS actual_impact,
       avg(predicted) AS predicted_impact, avg((actual - predicted) ** 2) AS impact_mse,
       1 - impact_mse / nullif(avg(actual ** 2), 0) AS skill
FROM impacts GROUP BY 1, 2"""
