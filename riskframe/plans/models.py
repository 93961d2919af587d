"""Jobs over the packaged model bundles: inputs, predictions, explanations, evaluation.

Bundles are read once per job, size-checked, compiled and broadcast; every
adult is scored by a narrow Arrow stage. Multi-pass evaluations write the
scored table once (``materialize``) and aggregate from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators import curves, explain, metrics, preprocess, profile, trees
from riskframe.operators.cohort import labelled_rows
from riskframe.operators.splits import make_splits
from riskframe.plans.cohort import feature_table, labelled_table
from riskframe.session import materialize, run_dir
from riskframe.sources.tables import read_table


@dataclass
class Packaged:
    """Bundles loaded once for a job."""

    rows: list
    imputers: list
    ensembles: dict
    shared: object = None

    def scorer(self, spark: SparkSession):
        """The compiled ensembles as one broadcast, made on first use."""
        if self.shared is None:
            self.shared = trees.share(spark, self.ensembles)
        return self.shared

    @property
    def feature_orders(self) -> dict:
        return {r["variant"]: list(r["feature_order"]) for r in self.rows}

    def meta(self, spark: SparkSession) -> DataFrame:
        """(variant, model_id, threshold, low_lt, medium_lt) as a small table."""
        return spark.createDataFrame(
            [(r["variant"], r["model_id"], float(r["threshold"]), float(r["low_lt"]),
              float(r["medium_lt"])) for r in self.rows],
            "variant string, model_id string, threshold double, low_lt double, medium_lt double")


def bundles_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_bundles")


def load_packaged(spark: SparkSession, root: str, check: bool = True) -> Packaged:
    """Collect (size-guarded), check and compile the packaged bundles.

    The structural checks of ``bundle_check`` run on the collected rows, so a
    scoring job stops before any row is scored when a bundle is broken.
    """
    bundles = bundles_table(spark, root)
    rows = trees.load_bundles(spark, bundles)
    if check:
        bad = [v for v, ok in trees.check_rows(rows).items() if not ok]
        if bad:
            raise ValueError(f"model bundles failed their check: {bad}")
    return Packaged(rows, [preprocess.imputer_from_bundle(r) for r in rows],
                    trees.compile_bundles(rows))


def bundle_check(spark: SparkSession, root: str) -> DataFrame:
    """Validate inputs, medians and tree structure of each packaged bundle."""
    return trees.bundle_check(bundles_table(spark, root))


def impute_apply(spark: SparkSession, root: str) -> DataFrame:
    """Model input vectors of every adult for each packaged bundle."""
    pk = load_packaged(spark, root, check=False)
    return preprocess.impute_apply(feature_table(spark, root), pk.imputers)


def _adult_vectors(spark: SparkSession, root: str, pk: Packaged, labelled: bool = False) -> DataFrame:
    if labelled:
        base = labelled_rows(labelled_table(spark, root)).withColumn("y", F.col(P.LABEL))
    else:
        base = feature_table(spark, root)
    return preprocess.impute_apply(base, pk.imputers, keep=["y"] if labelled else [])


def _score_adults(spark: SparkSession, root: str, pk: Packaged, explain_rows: bool,
                  labelled: bool = False) -> DataFrame:
    return trees.score_vectors(_adult_vectors(spark, root, pk, labelled), pk.ensembles, explain=explain_rows)


def predict_proba(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds and probability of every adult under both packaged ensembles."""
    pk = load_packaged(spark, root)
    return _score_adults(spark, root, pk, False).select("variant", P.KEY, "margin", "probability")


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Per adult and per model input, the Shapley contribution to the log-odds."""
    pk = load_packaged(spark, root)
    scored = _score_adults(spark, root, pk, True)
    return explain.explode_contributions(scored, pk.feature_orders)


def top_factors(spark: SparkSession, root: str) -> DataFrame:
    """The three inputs moving each adult's score most, with direction and input value."""
    pk = load_packaged(spark, root)
    return explain.top_factor_rows(_score_adults(spark, root, pk, True), pk.feature_orders)


def shap_importance(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean absolute contribution per model input over all adults, ranked.

    The report is also written as CSV per variant under ``out_dir`` (a new
    shared folder by default).
    """
    pk = load_packaged(spark, root)
    imp = explain.shap_importance(_adult_vectors(spark, root, pk), pk.ensembles)
    out_dir = out_dir or run_dir(spark, "shap_importance")
    imp = materialize(imp, "shap_importance")
    for v in pk.feature_orders:
        imp.filter(F.col("variant") == v).drop("variant").orderBy("rank").coalesce(1) \
            .write.option("header", True).csv(f"{out_dir}/{v}_shap_importance.csv")
    return imp


def risk_curves(spark: SparkSession, root: str) -> DataFrame:
    """How each packaged model's average margin moves as one measurement rises, for judging its reasoning."""
    pk = load_packaged(spark, root)
    return curves.risk_curves(feature_table(spark, root), pk.imputers, pk.ensembles)


def select_top_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve most important inputs per packaged model."""
    pk = load_packaged(spark, root)
    imp = explain.shap_importance(_adult_vectors(spark, root, pk), pk.ensembles)
    return explain.select_top_features(imp)


def risk_band(spark: SparkSession, root: str) -> DataFrame:
    """Low / medium / high band of every adult's probability per bundle."""
    pk = load_packaged(spark, root)
    scored = _score_adults(spark, root, pk, False)
    meta = F.broadcast(pk.meta(spark))  # one row per bundle
    return scored.join(meta, "variant").select(
        "variant", P.KEY, "probability",
        explain.risk_label(F.col("probability"), F.col("low_lt"), F.col("medium_lt"))
        .alias("risk_label"))


def cohort_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Adults per bundle and band, with mean probability and labelled positives."""
    bands = risk_band(spark, root)
    labels = labelled_table(spark, root).select(P.KEY, P.LABEL)
    return bands.join(labels, P.KEY, "left").groupBy("variant", "risk_label").agg(
        F.count(F.lit(1)).cast("long").alias("n_adults"),
        F.avg("probability").alias("mean_probability"),
        F.count(P.LABEL).cast("long").alias("n_labeled"),
        F.count_if(F.col(P.LABEL) == 1).cast("long").alias("n_positive"),
    )


def scored_labelled(spark: SparkSession, root: str, pk: Packaged | None = None) -> DataFrame:
    """(variant, seqn, y, p, threshold) of labelled adults, written once for several passes."""
    pk = pk or load_packaged(spark, root)
    scored = _score_adults(spark, root, pk, False, labelled=True) \
        .select("variant", P.KEY, "y", F.col("probability").alias("p"))
    scored = scored.join(F.broadcast(pk.meta(spark).select("variant", "threshold")), "variant")
    return materialize(scored, "scored_labelled")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """tn, fp, fn, tp of each packaged model at its tuned threshold."""
    s = scored_labelled(spark, root)
    cm = metrics.confusion_matrix(s, ["variant", "threshold"], F.col("threshold"))
    return cm.select("variant", "threshold", "tn", "fp", "fn", "tp")


def precision_recall_f1(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of each packaged model at its tuned threshold."""
    cm = confusion_matrix(spark, root)
    return cm.select("variant", *metrics.prf_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUROC of each packaged model over labelled adults."""
    return metrics.ranking_metrics(scored_labelled(spark, root), ["variant"]) \
        .select("variant", "auroc", "positives", "negatives")


def roc_auc_approx(spark: SparkSession, root: str) -> DataFrame:
    """AUROC from quantile score ranges, for scored sets too large to sort."""
    return metrics.roc_auc_approx(scored_labelled(spark, root), ["variant"]) \
        .select("variant", "auroc", "positives", "negatives")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise area under the precision-recall curve of each packaged model."""
    return metrics.ranking_metrics(scored_labelled(spark, root), ["variant"]) \
        .select("variant", "pr_auc")


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of each packaged model's probability."""
    return metrics.brier_score(scored_labelled(spark, root), ["variant"])


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean prediction against positive share in ten bins per packaged model."""
    return metrics.calibration_curve(scored_labelled(spark, root), ["variant"])


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at 101 thresholds per packaged model."""
    return metrics.threshold_sweep(scored_labelled(spark, root), ["variant"])


def pick_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Best-F1 threshold under a 0.85 recall floor, per packaged model and tie policy."""
    return metrics.pick_threshold(scored_labelled(spark, root), ["variant"])


def metrics_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All evaluation metrics per packaged model at its tuned threshold.

    Each variant's metrics are also written as JSON under ``out_dir`` (a new
    shared folder by default).
    """
    s = scored_labelled(spark, root)
    out = metrics.metrics_summary(s, ["variant", "threshold"], F.col("threshold")) \
        .select("variant", "threshold", "auroc", "pr_auc", "precision", "recall", "f1",
                "brier_score", "tn", "fp", "fn", "tp")
    out_dir = out_dir or run_dir(spark, "metrics_summary")
    out = materialize(out, "metrics_summary")
    for v in [r["variant"] for r in out.select("variant").collect()]:
        out.filter(F.col("variant") == v).coalesce(1).write.json(f"{out_dir}/{v}_metrics.json")
    return out


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of both packaged models per split, side by side."""
    labelled = labelled_table(spark, root)
    splits = make_splits(labelled)
    s = scored_labelled(spark, root).join(splits.hint("merge"), P.KEY)
    out = metrics.metrics_summary(s, ["variant", "split", "threshold"], F.col("threshold"))
    return out.select("variant", "split", "n_rows", "auroc", "pr_auc", "precision", "recall",
                      "f1", "brier_score", "tn", "fp", "fn", "tp")


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Short content hash of the labelled rows, as recorded on model cards."""
    return profile.dataset_fingerprint(labelled_table(spark, root))


def training_data_hash(spark: SparkSession, root: str) -> DataFrame:
    """Content hash of the whole labelled table, recorded on model cards."""
    return profile.training_data_hash(labelled_table(spark, root))
