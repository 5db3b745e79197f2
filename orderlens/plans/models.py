"""Model jobs: splits, weights, training, evaluation, persistence and batch scoring.

Fitting two 200-tree ensembles is the expensive step, so the jobs below share
one training run per session and data folder for as long as its order lines do
not change.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import metrics as MT
from orderlens.operators import models as M
from orderlens.operators import quality
from orderlens.operators.partitioning import balanced
from orderlens.plans.features import features
from orderlens.session import warehouse_dir
from orderlens.sources import warehouse_io
from orderlens.sources.tables import read_order_lines

PREDICTIONS_TABLE = "analytics.ml_predictions"
METRICS_TABLE = "analytics.ml_model_metrics"
KEY = ["order_id", "order_item_id"]


@dataclass
class TrainingRun:
    """Cached feature table and splits of one data folder, and its fitted models."""

    features: DataFrame
    random: DataFrame
    stratified: DataFrame
    demand_params: M.BoostingParams = M.DEMAND_PARAMS
    late_params: M.BoostingParams = M.LATE_RISK_PARAMS
    content: tuple = ()
    demand: PipelineModel | None = None
    late_risk: PipelineModel | None = None
    trained_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def fit(self, demand: bool = True, late_risk: bool = True) -> "TrainingRun":
        """Fit the requested models that are not fitted yet, side by side.

        The two ensembles are independent, so their training jobs are
        submitted from two threads and share the cluster.
        """
        todo = []
        if demand and self.demand is None:
            todo.append(
                ("demand", lambda: M.fit_demand(self.random.where(F.col("split") == "train"), self.demand_params))
            )
        if late_risk and self.late_risk is None:
            todo.append(
                (
                    "late_risk",
                    lambda: M.fit_late_risk(self.stratified.where(F.col("split") == "train"), self.late_params),
                )
            )
        if not todo:
            return self
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            futures = {name: pool.submit(job) for name, job in todo}
            for name, fut in futures.items():
                setattr(self, name, fut.result())
        self.trained_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return self


_RUNS: dict[tuple, TrainingRun] = {}


def training_run(
    spark: SparkSession,
    data_dir: str,
    fit: bool = True,
    demand_params: M.BoostingParams = M.DEMAND_PARAMS,
    late_params: M.BoostingParams = M.LATE_RISK_PARAMS,
) -> TrainingRun:
    """The session's training run for a data folder, created and fitted once for the same order lines."""
    key = (spark.sparkContext.applicationId, data_dir, demand_params, late_params)
    lines = read_order_lines(spark, data_dir)
    row_hash = F.xxhash64(*lines.columns).cast("decimal(20,0)")
    content = tuple(lines.agg(F.count("*"), F.sum(row_hash)).first())
    run = _RUNS.get(key)
    if run is not None and run.content != content:
        for frame in (run.features, run.random, run.stratified):
            frame.unpersist()
        run = None
    if run is None:
        feats = balanced(features(spark, data_dir), content[0]).cache()
        run = TrainingRun(
            features=feats,
            random=M.random_split(feats).cache(),
            stratified=M.stratified_split(feats).cache(),
            demand_params=demand_params,
            late_params=late_params,
            content=content,
        )
        _RUNS[key] = run
    if fit:
        run.fit()
    return run


def model_dir(spark: SparkSession) -> str:
    """Where fitted models are kept: below the session's warehouse folder."""
    return posixpath.join(warehouse_dir(spark).rstrip("/"), "models")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of feature rows for the demand model."""
    return training_run(spark, data_dir, fit=False).random.select(*KEY, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split per late-delivery class."""
    return training_run(spark, data_dir, fit=False).stratified.select(*KEY, "late_delivery_risk", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights from the stratified training rows."""
    run = training_run(spark, data_dir, fit=False)
    return M.class_weights(run.stratified.where(F.col("split") == "train"))


def demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sales predictions of the boosted regressor."""
    run = training_run(spark, data_dir, fit=False).fit(late_risk=False)
    test = run.random.where(F.col("split") == "test")
    return M.predict_sales(run.demand, test).select(
        *KEY, F.col("sales").cast("double").alias("sales"), "predicted_sales"
    )


def late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out late-risk probabilities and classes of the weighted classifier."""
    run = training_run(spark, data_dir, fit=False).fit(demand=False)
    test = run.stratified.where(F.col("split") == "test")
    return M.predict_late_risk(run.late_risk, test).select(
        *KEY, "late_delivery_risk", "predicted_late_risk", "predicted_late_risk_proba"
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important inputs of each model."""
    run = training_run(spark, data_dir)
    rows = M.top_features(run.demand, M.DEMAND_FEATURES, "demand_prediction") + M.top_features(
        run.late_risk, M.LATE_RISK_FEATURES, "late_delivery_risk"
    )
    return spark.createDataFrame(rows, "model_name string, rank int, feature string, importance double")


def score_all(run: TrainingRun, demand: PipelineModel, late_risk: PipelineModel) -> DataFrame:
    """Score every feature row with both models (training rows included)."""
    base = run.features.select(
        *KEY, "order_date", F.col("sales").cast("double").alias("sales"), "late_delivery_risk",
        *sorted(set(M.DEMAND_FEATURES)),
    )
    scored = M.predict_late_risk(late_risk, M.predict_sales(demand, base))
    return scored.select(
        *KEY, "order_date", "sales", "predicted_sales", "late_delivery_risk",
        "predicted_late_risk", "predicted_late_risk_proba",
    )


def batch_predictions(
    spark: SparkSession, data_dir: str, table: str = PREDICTIONS_TABLE, run: TrainingRun | None = None
) -> DataFrame:
    """Score all feature rows and replace the stored prediction table; return it."""
    run = run or training_run(spark, data_dir)
    warehouse_io.replace_table(score_all(run, run.demand, run.late_risk), table)
    return spark.table(table)


def model_roundtrip(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Save both models over older copies, reload them and predict with both versions."""
    run = run or training_run(spark, data_dir)
    root = model_dir(spark)
    paths = {name: posixpath.join(root, name) for name in ("demand_prediction", "late_delivery_risk")}
    M.save_model(run.demand, paths["demand_prediction"])
    M.save_model(run.late_risk, paths["late_delivery_risk"])
    demand2 = M.load_model(paths["demand_prediction"])
    late2 = M.load_model(paths["late_delivery_risk"])
    return _roundtrip_frame(run, demand2, late2)


def _roundtrip_frame(run: TrainingRun, demand2: PipelineModel, late2: PipelineModel) -> DataFrame:
    base = run.features.select(*KEY, "late_delivery_risk", *sorted(set(M.DEMAND_FEATURES)))
    s1 = M.predict_sales(run.demand, base).withColumnRenamed("predicted_sales", "sales_before")
    s2 = M.predict_sales(demand2, s1).withColumnRenamed("predicted_sales", "sales_after")
    p1 = M.predict_late_risk(run.late_risk, s2).withColumnRenamed(
        "predicted_late_risk_proba", "proba_before"
    ).drop("predicted_late_risk")
    p2 = M.predict_late_risk(late2, p1).withColumnRenamed(
        "predicted_late_risk_proba", "proba_after"
    ).drop("predicted_late_risk")
    return p2.select(*KEY, "sales_before", "sales_after", "proba_before", "proba_after")


def evaluate(run: TrainingRun) -> DataFrame:
    """Held-out metrics of both models as the long metrics table."""
    reg_scored = M.predict_sales(run.demand, run.random.where(F.col("split") == "test"))
    reg = MT.regression_metrics(reg_scored, actual="sales", predicted="predicted_sales")
    cls_scored = M.predict_late_risk(run.late_risk, run.stratified.where(F.col("split") == "test"))
    cls = MT.classification_metrics(cls_scored, actual="late_delivery_risk")
    auc = MT.roc_auc(cls_scored, actual="late_delivery_risk")
    train_n = {
        "demand": run.random.where(F.col("split") == "train").count(),
        "late": run.stratified.where(F.col("split") == "train").count(),
    }
    table = MT.model_metrics(reg, cls, auc, run.trained_at)
    return table.withColumn(
        "n_samples_train",
        F.when(F.col("model_name") == "demand_prediction", F.lit(train_n["demand"]))
        .otherwise(F.lit(train_n["late"]))
        .cast("bigint"),
    )


def stored_metrics(scored: DataFrame, table: str = METRICS_TABLE) -> DataFrame:
    """Evaluate scored lines, replace the metrics table with the result and return it."""
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metrics = MT.model_metrics(
        MT.regression_metrics(scored), MT.classification_metrics(scored), MT.roc_auc(scored), run_time
    )
    warehouse_io.replace_table(metrics, table)
    return scored.sparkSession.table(table)


def model_train_and_score(
    spark: SparkSession,
    data_dir: str,
    demand_params: M.BoostingParams = M.DEMAND_PARAMS,
    late_params: M.BoostingParams = M.LATE_RISK_PARAMS,
) -> DataFrame:
    """Train, evaluate, save, score every row, and store predictions and metrics.

    The prediction-error view and the not-empty check run after scoring; an
    empty prediction table raises.  Returns the stored metrics table.
    """
    run = training_run(spark, data_dir, demand_params=demand_params, late_params=late_params)
    model_roundtrip(spark, data_dir, run)
    predictions = batch_predictions(spark, data_dir, run=run)
    MT.prediction_errors(predictions).createOrReplaceTempView("ml_predictions_view")
    if quality.check_not_empty(predictions).count() > 0:
        raise ValueError("prediction table is empty")
    warehouse_io.replace_table(evaluate(run), METRICS_TABLE)
    return spark.table(METRICS_TABLE)
