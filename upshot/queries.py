"""Named queries over a folder of input tables: each takes (spark, data_dir).

These are the entry points a scheduler or notebook calls. Each reads the tables it needs
from ``data_dir`` with declared schemas and returns a lazy DataFrame; jobs that write
outputs put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import math

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upshot.operators import cleaning, correlation, diagnostics, effects, monitoring, outlines, sampling, scores
from upshot.session import materialize
from upshot.sources import tables
from upshot.sources.schemas import Roles

LOG = logging.getLogger("upshot")

PUBLISHED_BUDGET = 10_000.0
PUBLISHED_COST = 0.18
PUBLISHED_VALUE = 1.0
SHARED_BUDGET = 1_000.0
EFFECT_MODEL = "xlearner_v2"
RESPONSE_MODEL = "resp_gbt_v3"
N_BINS = 100


def _roles(spark: SparkSession, data_dir: str) -> Roles:
    return tables.read_roles(spark, data_dir)


def _cleaned(spark: SparkSession, data_dir: str) -> tuple[str, Roles, list[str]]:
    """Output folder of the cleaning job for ``data_dir``, running the job if needed."""
    from upshot.plans import cleaning as clean_plan
    from upshot.plans import store
    roles = _roles(spark, data_dir)
    trials = tables.load_trials(spark, data_dir, roles)
    out = store.job_dir(spark, "clean", data_dir, "trials", "feature_roles")
    with store.job_lock(out):
        if not store.is_done(spark, out):
            clean_plan.clean_job(spark, trials, roles, out)
    return out, roles, trials.columns


def _clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Roles]:
    """The clean units, read from the written output of the cleaning job."""
    from upshot.plans import cleaning as clean_plan
    out, roles, columns = _cleaned(spark, data_dir)
    return clean_plan.read_clean(spark, out, columns), roles


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units with their current outside scores, joined and written once per input."""
    from upshot.plans import store
    units, roles = _clean(spark, data_dir)
    out = store.job_dir(spark, "aligned", data_dir, "trials", "unit_scores", "feature_roles")
    with store.job_lock(out):
        if not store.is_done(spark, out):
            aligned = scores.align_units(units, tables.read_table(spark, data_dir, "unit_scores"), roles)
            aligned.write.mode("overwrite").parquet(f"{out}/units")
            store.mark_done(spark, out)
    return spark.read.parquet(f"{out}/units")


def _effect_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aligned(spark, data_dir).where(F.col("model") == EFFECT_MODEL) \
        .select("unit_id", "test_id", F.col("score").alias("tau"))


# --- loading and cleaning -------------------------------------------------------------

def load_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored exposure record with its declared types; fails on missing roles."""
    return tables.load_trials(spark, data_dir)


def validate_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role column: stored rows that are null or outside the allowed values."""
    roles = _roles(spark, data_dir)
    return cleaning.validate_experiment(tables.load_trials(spark, data_dir, roles), roles)


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid record per unit."""
    return _clean(spark, data_dir)[0]


def quarantined_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose current record is invalid, with the first failing column."""
    from upshot.plans import cleaning as clean_plan
    out, _, _ = _cleaned(spark, data_dir)
    return clean_plan.read_quarantine(spark, out)


def select_arm(spark: SparkSession, data_dir: str, arm: int = 1) -> DataFrame:
    """Role columns of the treated (arm 1) or control (arm 0) clean units."""
    units, roles = _clean(spark, data_dir)
    return units.where(F.col(roles.treatment) == arm).select(
        roles.id_col, *roles.features, roles.outcome, roles.secondary_outcome)


# --- sampling and features ------------------------------------------------------------

def subsample(spark: SparkSession, data_dir: str, n: int = 2_000_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, count) clean units chosen by a seeded hash of the unit id."""
    units, roles = _clean(spark, data_dir)
    cols = [roles.id_col, "test_id", *roles.features, *roles.binary]
    return sampling.subsample(units.select(*cols), n, seed, roles.id_col)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test membership of every clean unit, stratified."""
    units, roles = _clean(spark, data_dir)
    split = sampling.stratified_split(units.select(roles.id_col, roles.treatment, roles.outcome), roles)
    return split.select(roles.id_col, "split", roles.treatment, roles.outcome)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstratified 80/20 membership of every clean unit."""
    units, roles = _clean(spark, data_dir)
    return sampling.holdout_split(units.select(roles.id_col), 0.2, 42, roles.id_col).select(roles.id_col, "split")


# --- diagnostics ----------------------------------------------------------------------

def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit count, treatment rate and outcome rates of all clean units, the treated and the control."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.arm_summary(units, roles)


def per_test_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm summary per test of the catalogue, overall and by arm, empty groups included."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.per_test_arm_summary(units, tables.read_table(spark, data_dir, "tests"), roles)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each value of conversion, visit and treatment among clean units."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.class_balance(units, roles)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives over positives for each outcome, both arms pooled: the weight of a positive row."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.class_weights(units, roles)


def empirical_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean visit of treated minus control units, with both arm sizes and rates."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.empirical_ate(units, roles)


def per_test_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical effect on visit per test, beside its planned and observed treated share."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.per_test_ate(units, tables.read_table(spark, data_dir, "tests"), roles)


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and arm: n, mean, sd, range and exact quartiles, to check randomization."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.covariate_balance(units, roles)


def covariate_balance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and arm quartiles from a quantile sketch, for very large tables."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.covariate_balance_approx(units, roles)


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each feature per arm on 50 shared equal-width bins."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.feature_density(units, roles)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every feature pair, flagging |r| >= 0.5."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.feature_correlation(units, roles)


def density_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth density outline of each feature and of the treatment probability per arm."""
    units, roles = _clean(spark, data_dir)
    return outlines.arm_outlines(units, tables.read_table(spark, data_dir, "unit_propensities"), roles)


def redundant_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly correlated pairs among the products of one, two or three features."""
    units, roles = _clean(spark, data_dir)
    return correlation.redundant_interactions(units, roles)


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile of every clean unit for every feature, ties split by unit id."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.quantile_buckets(units, roles)


def quartile_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated minus control mean outcome per outcome, feature and feature quartile."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.quartile_uplift(units, roles)


# --- outside scores -------------------------------------------------------------------

def align_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units joined to their current valid outside score, one row per unit and model.

    Logs, per model, the score rows left out: superseded, null, NaN and of unknown units.
    """
    units, roles = _clean(spark, data_dir)
    raw = tables.read_table(spark, data_dir, "unit_scores")
    for r in scores.score_quality_report(units, raw, roles).collect():
        LOG.info("scores of %s: %d rows, %d superseded, %d null, %d NaN, %d unknown units, %d usable",
                 r["model"], r["n_rows"], r["n_superseded"], r["n_null"], r["n_nan"], r["n_unknown"], r["n_usable"])
    return scores.align_units(units, raw, roles)


def score_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: score rows superseded, null, NaN, of unknown units, and usable."""
    units, roles = _clean(spark, data_dir)
    return scores.score_quality_report(units, tables.read_table(spark, data_dir, "unit_scores"), roles)


def uplift_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outside score of each model beside the empirical effect on its units."""
    return scores.uplift_calibration(_aligned(spark, data_dir))


def score_decile_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed uplift in each tenth of each model's ranking."""
    return effects.score_decile_uplift(_aligned(spark, data_dir))


def adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test's effect on visits before and after removing what the features explain."""
    units, roles = _clean(spark, data_dir)
    return effects.adjusted_effects(units, roles)


def reweighted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test's overlap of treatment probabilities, and its effect corrected for them."""
    units, roles = _clean(spark, data_dir)
    return effects.reweighted_effects(units, tables.read_table(spark, data_dir, "unit_propensities"), roles)


# --- ranking metrics ------------------------------------------------------------------


# --- targeting ------------------------------------------------------------------------


def allocate_shared_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units to treat when all tests share one budget; writes units, cost and expected value per test."""
    from upshot.plans import store, targeting
    out = store.job_dir(spark, "shared_budget", data_dir, "trials", "unit_scores", "tests", "feature_roles")
    return targeting.spend_shared_budget(spark, _effect_population(spark, data_dir), tables.read_table(spark, data_dir, "tests"), out, SHARED_BUDGET)


# --- learners -------------------------------------------------------------------------

def _split_units(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, Roles]:
    """Clean units with their stratified split, written once per input, and the training part of it."""
    from upshot.plans import store
    units, roles = _clean(spark, data_dir)
    out = store.job_dir(spark, "split", data_dir, "trials", "feature_roles")
    with store.job_lock(out):
        if not store.is_done(spark, out):
            cols = [roles.id_col, "test_id", *roles.features, *roles.binary]
            sampling.stratified_split(units.select(*cols), roles).write.mode("overwrite").parquet(f"{out}/units")
            store.mark_done(spark, out)
    split = spark.read.parquet(f"{out}/units")
    return split, split.where(F.col("split") == "train"), roles


def _learner_kwargs(roles: Roles) -> dict:
    return {"features": list(roles.features), "treatment_col": roles.treatment,
            "label_col": roles.outcome, "id_col": roles.id_col}


def propensity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized logistic probability of treatment of every clean unit, fitted on all of them."""
    from upshot.learners.base import assemble, logistic, p1, training_frame
    units, roles = _clean(spark, data_dir)
    x = assemble(units, roles.features).withColumn("_t", F.col(roles.treatment).cast("double"))
    frame = training_frame(x.select(roles.id_col, "features", "_t"), roles.id_col)
    model = logistic("_t").fit(frame)
    wrong = model.transform(frame).where(F.col("prediction") != F.col("_t"))
    separable = wrong.isEmpty()
    frame.unpersist()
    if separable:
        raise ValueError("the features separate the arms completely, so no finite propensity model exists")
    return model.transform(x).select(roles.id_col, p1("probability").alias("propensity"))


def response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of the outcome from the features, both arms pooled, unweighted."""
    from upshot.learners.base import assemble, boosted_classifier, boosting_frame, p1
    split, train, roles = _split_units(spark, data_dir)
    frame = boosting_frame(assemble(train, roles.features), roles.id_col, roles.outcome, "features")
    model = boosted_classifier(roles.outcome).fit(frame)
    frame.unpersist()
    return model.transform(assemble(split, roles.features)).select(
        roles.id_col, p1("probability").alias("p_visit"))


def _positivity(spark: SparkSession, data_dir: str):
    """Clean units with their holdout split, and the holdout scored once by a model of the treatment."""
    from upshot.learners.base import assemble, boosted_classifier, boosting_frame, p1
    units, roles = _clean(spark, data_dir)
    held = sampling.holdout_split(units.select(roles.id_col, *roles.features, roles.treatment),
                                  0.2, 42, roles.id_col)
    x = assemble(held, roles.features)
    frame = boosting_frame(x.where(F.col("split") == "train"), roles.id_col, roles.treatment, "features")
    model = boosted_classifier(roles.treatment).fit(frame)
    frame.unpersist()
    scored = model.transform(x.where(F.col("split") == "test")).select(
        roles.id_col, F.col(roles.treatment).alias("treatment"), p1("probability").alias("p"))
    return held, materialize(scored), roles


def propensity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the predicted treatment probability per arm of the holdout (50 bins)."""
    _, scored, _ = _positivity(spark, data_dir)
    return diagnostics.probability_histogram(scored, "p", "treatment", 50)


# --- jobs -----------------------------------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str) -> tuple[str, Roles]:
    """Output folder of the preparation job for ``data_dir``, running the job if needed."""
    from upshot.plans import prepare, store
    roles = _roles(spark, data_dir)
    out = store.job_dir(spark, "prepare", data_dir, "trials", "feature_roles")
    with store.job_lock(out):
        if not store.is_done(spark, out):
            prepare.prepare_experiment(spark, _clean(spark, data_dir)[0], roles, out)
    return out, roles


def prepare_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, subsample, split, transform and write; returns the written rows."""
    from upshot.plans import prepare
    out, roles = _prepared(spark, data_dir)
    return prepare.read_prepared(spark, out, roles)


def read_split(spark: SparkSession, data_dir: str, name: str = "test") -> DataFrame:
    """One split of the written preparation output (only its files are read)."""
    from upshot.plans import prepare
    out, roles = _prepared(spark, data_dir)
    return prepare.read_split(spark, out, name, roles)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, treatment rate and outcome rate of each written split."""
    from upshot.plans import prepare
    out, roles = _prepared(spark, data_dir)
    return prepare.split_summary(prepare.read_prepared(spark, out, roles), roles)


def class_weights_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights of the clean units, written as JSON and read back with their schema."""
    from upshot.plans import prepare, store
    units, roles = _clean(spark, data_dir)
    out = store.job_dir(spark, "class_weights", data_dir, "trials", "feature_roles")
    prepare.write_class_weights(diagnostics.class_weights(units, roles), f"{out}/class_weights")
    return prepare.read_class_weights(spark, f"{out}/class_weights")


def target_under_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw records and outside scores: each strategy's target list and its ROI."""
    from upshot.plans import store, targeting
    units, roles = _clean(spark, data_dir)
    out = store.job_dir(spark, "target", data_dir, "trials", "unit_scores")
    return targeting.target_under_budget(spark, tables.load_trials(spark, data_dir, roles),
                                         tables.read_table(spark, data_dir, "unit_scores"), units,
                                         _aligned(spark, data_dir), out, roles,
                                         EFFECT_MODEL, RESPONSE_MODEL, PUBLISHED_BUDGET, PUBLISHED_COST,
                                         PUBLISHED_VALUE)


# --- streaming ------------------------------------------------------------------------

def _record_stream(spark: SparkSession, data_dir: str, job: str, **kwargs):
    from upshot.plans import store
    from upshot.streaming.records import RecordStream
    roles = _roles(spark, data_dir)
    source = tables.table_path(data_dir, "trials")
    out = store.stream_dir(spark, job, source)
    stream = RecordStream(out, roles, **kwargs)
    folder, pattern = tables.stream_source(spark, source)
    with store.job_lock(out):
        stream.run(spark, folder, glob=pattern)
    return stream, roles


def stream_clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exposure records as a stream of files; the maintained clean table."""
    stream, _ = _record_stream(spark, data_dir, "stream_clean")
    return stream.clean(spark)


def stream_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-test arm counts and rates kept up to date by the cleaning stream."""
    stream, _ = _record_stream(spark, data_dir, "stream_clean")
    return stream.arm_summary(spark, tables.read_table(spark, data_dir, "tests"))


# --- readouts and new units -----------------------------------------------------------

def test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test and outcome: effect with its 95% interval, and drift of the treated share."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.test_significance(units, tables.read_table(spark, data_dir, "tests"), roles)


# --- delivery and balance monitors ----------------------------------------------------

def balance_smd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test and feature: standardized mean difference between arms of the clean units."""
    units, roles = _clean(spark, data_dir)
    return diagnostics.balance_smd(units, roles)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test: stored records landing more than three days after exposure."""
    roles = _roles(spark, data_dir)
    return diagnostics.late_arrivals(tables.load_trials(spark, data_dir, roles),
                                     tables.read_table(spark, data_dir, "tests"))


# --- changes over time ----------------------------------------------------------------

def results_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test's effect as it was known at every Monday, before later records arrived."""
    roles = _roles(spark, data_dir)
    return monitoring.results_as_known(tables.load_trials(spark, data_dir, roles), roles)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test and feature: largest gap between the distributions of early and late units."""
    units, roles = _clean(spark, data_dir)
    return monitoring.feature_drift(units, roles)


def rescore_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outside model: rank correlation between the superseded and current scores of its units."""
    return monitoring.rescore_stability(tables.read_table(spark, data_dir, "unit_scores"))
