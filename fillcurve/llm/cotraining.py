"""Train a document classifier from a few labels by co-training on two feature views (Blum and Mitchell, 1998).

In each round, each view's classifier scores all unlabelled documents, and its most confident predictions are added to
the other view's training set as pseudo-labels. Held-out labelled rows are then used to calibrate and weight the views.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.llm.corpus import keep_documents, select_texts
from fillcurve.llm.views import VIEWS, build_feature_views
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.session import run_in_parallel, materialize, make_work_dir_path

_ROWS_PER_FITTING_TASK = 5_000


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training.

    At most ``max_labelled`` distinct labelled texts are sampled by hash, and a quarter are held out for calibration.
    In each of ``rounds`` rounds, a view contributes up to ``pseudo_labels`` predictions with a probability of at least
    ``confidence``, stratified to match the class distribution of the true labels.
    """

    max_labelled: int = 20_000
    rounds: int = 2
    pseudo_labels: int = 2_000
    confidence: float = 0.9
    penalty: float = 0.1
    max_iterations: int = 30


@dataclass(frozen=True)
class CoTrainedClassifier:
    """One model per view (none if the labels had a single class), plus logistic weights with the intercept last.

    ``calibration`` maps each view's margin to log odds, and ``combination`` maps those to the final log odds.
    ``pseudo_labels`` holds the ``doc_key``, ``label``, ``round`` and ``pupil`` (receiving view) of each pseudo-label.
    """

    models: dict[str, LogisticRegressionModel]
    calibration: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: DataFrame


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> CoTrainedClassifier:
    """Fit a classifier on the 0/1 column ``label_col`` of ``labels``, which covers a subset of ``docs`` by ``doc_id``.

    Null labels and ids are ignored. Duplicate texts count once, with their majority label; ties resolve to 1. If the
    training set has fewer than two classes, every document gets the smoothed positive rate (0.5 with no labels).
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("double") > 0).cast("double").alias("label")
    ).dropna()
    labelled_keys = materialize(select_texts(docs).select("doc_id", "doc_key")).join(
        valid_labels, "doc_id"
    )
    majority_label = F.round(F.avg("label")).alias("label")
    text_labels = materialize(
        labelled_keys.groupBy("doc_key.text_hash").agg(
            F.min("doc_key").alias("doc_key"), majority_label
        )
    )
    labelled = _with_views(
        docs, materialize(text_labels.orderBy("text_hash").limit(settings.max_labelled))
    )
    is_held_out = F.pmod(F.xxhash64("text_hash"), F.lit(4)) == 0
    train_df = labelled.filter(~is_held_out).select("label", *VIEWS)
    positive_rate = train_df.agg(F.avg("label")).first()[0]

    pseudo_labelled = labelled.limit(0).selectExpr(
        "doc_key", "label", "0 AS round", "'' AS pupil", *VIEWS
    )
    if positive_rate in (None, 0, 1):
        n_positive, n_rows = labelled.selectExpr(
            "count_if(label = 1)", "count(*)"
        ).first()
        prior = np.array([0, math.log((n_positive + 1) / (n_rows - n_positive + 1))])
        return CoTrainedClassifier(
            {},
            dict.fromkeys(VIEWS, prior),
            np.append(0, prior),
            pseudo_labelled.drop(*VIEWS),
        )

    models = _fit_view_models(train_df, pseudo_labelled, settings)
    for round_number in range(1, settings.rounds + 1):
        labelled_hashes = text_labels.select("text_hash").union(
            pseudo_labelled.select("doc_key.text_hash")
        )
        margins = _predict_margins(build_feature_views(docs), models).withColumn(
            "text_hash", F.col("doc_key.text_hash")
        )
        unlabelled = margins.join(
            broadcast_if_small(labelled_hashes), "text_hash", "left_anti"
        )
        new_labels = _select_pseudo_labels(
            unlabelled, positive_rate, settings
        ).withColumn("round", F.lit(round_number))
        pseudo_labelled = pseudo_labelled.unionByName(_with_views(docs, new_labels))
        models = _fit_view_models(train_df, pseudo_labelled, settings)

    held_out = (
        _predict_margins(labelled.filter(is_held_out), models, "label")
        .drop("doc_key")
        .toArrow()
    )
    y_true = held_out["label"].to_numpy()
    calibration = {
        view: _fit_platt_scaling(held_out[view].to_numpy()[:, None], y_true)
        for view in VIEWS
    }
    log_odds = np.column_stack(
        [np.polyval(calibration[view], held_out[view].to_numpy()) for view in VIEWS]
    )
    return CoTrainedClassifier(
        models,
        calibration,
        _fit_platt_scaling(log_odds, y_true),
        pseudo_labelled.drop(*VIEWS),
    )


def classify(docs: DataFrame, classifier: CoTrainedClassifier) -> DataFrame:
    """Return ``doc_id``, ``score`` and one score per view for every row. Scores are the probability of label 1.

    A null text is scored as an empty string, and duplicate rows are preserved.
    """
    log_odds = [
        _linear_combination([F.col(view)], classifier.calibration[view])
        for view in VIEWS
    ]
    return _predict_margins(build_feature_views(docs), classifier.models).select(
        "doc_key.doc_id",
        _sigmoid(_linear_combination(log_odds, classifier.combination)).alias("score"),
        *[
            _sigmoid(view_log_odds).alias(f"{view}_score")
            for view, view_log_odds in zip(VIEWS, log_odds)
        ],
    )


def _with_views(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Join the feature views onto a size-bounded selection of documents."""
    views = build_feature_views(keep_documents(docs, selected)).dropDuplicates(
        ["doc_key"]
    )
    return materialize(views.join(broadcast_if_small(selected), "doc_key"))


def _fit_view_models(
    train_df: DataFrame, pseudo_labelled: DataFrame, settings: CoTrainingSettings
) -> dict[str, LogisticRegressionModel]:
    def fit_view(view: str) -> LogisticRegressionModel:
        view_df = train_df.select("label", view).union(
            pseudo_labelled.filter(F.col("pupil") == view).select("label", view)
        )
        n_rows = view_df.count()
        estimator = LogisticRegression(
            featuresCol=view,
            rawPredictionCol=f"{view}_raw",
            probabilityCol="",
            predictionCol="",
            regParam=settings.penalty / n_rows,
            standardization=False,
            maxIter=settings.max_iterations,
        )
        # A newly fitted model references the session through its training summary, and a session that has observed
        # metrics cannot be serialized to tasks. Saving and reloading the model drops the summary.
        path = make_work_dir_path(train_df.sparkSession, f"{view}-classifier")
        estimator.fit(view_df.coalesce(n_rows // _ROWS_PER_FITTING_TASK + 1)).save(path)
        return LogisticRegressionModel.load(path)

    return dict(zip(VIEWS, run_in_parallel(train_df.sparkSession, fit_view, VIEWS)))


def _predict_margins(
    views: DataFrame, models: dict[str, LogisticRegressionModel], *keep_cols: str
) -> DataFrame:
    """Replace each view's feature vector with its model's uncalibrated log odds, or with 0 if there are no models."""
    scored = functools.reduce(
        lambda df, model: model.transform(df), models.values(), views
    )
    margins = [
        vector_to_array(F.col(f"{view}_raw"))[1] if models else F.lit(0.0)
        for view in VIEWS
    ]
    return scored.select(
        "doc_key",
        *keep_cols,
        *[margin.alias(view) for margin, view in zip(margins, VIEWS)],
    )


def _select_pseudo_labels(
    margins: DataFrame, positive_rate: float, settings: CoTrainingSettings
) -> DataFrame:
    """Select each view's most confident predictions on distinct texts as pseudo-labels for the other view."""
    deduplicated = (
        margins.groupBy("text_hash")
        .agg(F.min(F.struct("doc_key", *VIEWS)).alias("first"))
        .select("first.*")
    )
    deduplicated, min_margin = materialize(deduplicated), math.log(
        settings.confidence / (1 - settings.confidence)
    )
    selections = [
        deduplicated.filter(sign * F.col(source_view) >= min_margin)
        .orderBy(-sign * F.col(source_view), "doc_key")
        .limit(math.ceil(settings.pseudo_labels * class_fraction))
        .select(
            "doc_key", F.lit(label).alias("label"), F.lit(target_view).alias("pupil")
        )
        for source_view, target_view in (VIEWS, VIEWS[::-1])
        for label, sign, class_fraction in (
            (1.0, 1, positive_rate),
            (0.0, -1, 1 - positive_rate),
        )
    ]
    return materialize(functools.reduce(DataFrame.union, selections))


def _fit_platt_scaling(log_odds: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on columns of log odds, with a unit L2 penalty that shrinks towards their unweighted mean."""
    design = np.column_stack([log_odds, np.ones(len(y_true))])
    prior = np.append(np.full(log_odds.shape[1], 1 / log_odds.shape[1]), 0)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - y_true * margins)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(prior))
        step = np.linalg.solve(hessian, design.T @ (y_true - probs) - (weights - prior))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights


def _linear_combination(inputs: list[Column], weights: np.ndarray) -> Column:
    return sum(
        (value * float(weight) for value, weight in zip(inputs, weights)),
        F.lit(float(weights[-1])),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
