"""Plan-mix projection and predictive models over the journal.

- Forecast and steady state use the plan-transition matrix, whose size is
  bounded by the catalog (plans squared), never by the journal.
- The churn model is a Spark ML logistic regression over features built
  from each customer's versions up to a cut day.
- The next-plan model is a first-order Markov model: counts of moves from
  each plan to the next, learned from earlier versions only.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.versions import plan_catalog
from tidemark.plans.history import plan_mix, plan_transitions, valid_versions
from tidemark.plans.snapshot import state_as_of
from tidemark.session import broadcast_if_small, scalar, ship_package
from tidemark.sources.tables import Tables


def transition_probabilities(transitions: DataFrame, plans: DataFrame) -> DataFrame:
    """P(a, b) = moves a->b / moves from a; a plan with no moves out stays put."""
    out_totals = transitions.groupBy("from_plan").agg(F.sum("transitions").alias("_out"))
    p = transitions.join(out_totals, "from_plan").select(
        "from_plan", "to_plan", (F.col("transitions") / F.col("_out")).alias("p")
    )
    sinks = plans.join(out_totals, plans.subscription == out_totals.from_plan, "left_anti").select(
        F.col("subscription").alias("from_plan"), F.col("subscription").alias("to_plan"), F.lit(1.0).alias("p")
    )
    return p.unionByName(sinks)


def _plan_set(transitions: DataFrame, mix: DataFrame | None) -> DataFrame:
    plans = transitions.select(F.col("from_plan").alias("subscription")).union(
        transitions.select(F.col("to_plan").alias("subscription"))
    )
    if mix is not None:
        plans = plans.union(mix.select("subscription"))
    return plans.distinct()


def plan_mix_forecast(registers: DataFrame, catalog: DataFrame, steps: int = 6) -> DataFrame:
    """Plan shares for steps 1..`steps`, applying the transition matrix each step.

    Every table here has at most one row per plan or plan pair, so each step
    is a join and an aggregate over catalog-sized data.
    """
    transitions = plan_transitions(registers, catalog).checkpoint()
    mix = plan_mix(registers, catalog).select("subscription", "share").checkpoint()
    plans = _plan_set(transitions, mix).checkpoint()
    p = broadcast_if_small(transition_probabilities(transitions, plans))
    v = plans.join(mix, "subscription", "left").select("subscription", F.coalesce("share", F.lit(0.0)).alias("share"))
    out = []
    for step in range(1, steps + 1):
        moved = v.join(p, v.subscription == p.from_plan).groupBy("to_plan").agg(
            F.sum(F.col("share") * F.col("p")).alias("share")
        )
        v = plans.join(moved.withColumnRenamed("to_plan", "subscription"), "subscription", "left").select(
            "subscription", F.coalesce("share", F.lit(0.0)).alias("share")
        ).checkpoint()
        out.append(v.select(F.lit(step).cast("long").alias("step"), "subscription", "share"))
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


STEADY_TOLERANCE = 1e-12
STEADY_MAX_STEPS = 10_000


def _power_iteration(pdf: pd.DataFrame) -> pd.DataFrame:
    plans = sorted(set(pdf["from_plan"]) | set(pdf["to_plan"]))
    index = {p: i for i, p in enumerate(plans)}
    m = np.zeros((len(plans), len(plans)))
    for a, b, prob in zip(pdf["from_plan"], pdf["to_plan"], pdf["p"]):
        m[index[a], index[b]] += prob
    v = np.full(len(plans), 1.0 / len(plans))
    for _ in range(STEADY_MAX_STEPS):
        nxt = v @ m
        done = np.max(np.abs(nxt - v)) <= STEADY_TOLERANCE
        v = nxt
        if done:
            break
    return pd.DataFrame({"subscription": plans, "share": v})


def transition_steady_state(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long-run plan mix: repeat v <- vP from equal shares until it settles.

    The matrix has at most (catalog plans)^2 entries, so it is iterated as one
    small pandas group (`applyInPandas`), not as thousands of Spark jobs.
    """
    ship_package(registers.sparkSession)
    transitions = plan_transitions(registers, catalog)
    plans = _plan_set(transitions, None)
    p = transition_probabilities(transitions, plans)
    return p.groupBy(F.lit(1).alias("_all")).applyInPandas(
        lambda pdf: _power_iteration(pdf), "subscription string, share double"
    )


# ---------------------------------------------------------------------------
# Churn
# ---------------------------------------------------------------------------

CHURN_CUT = dt.date(2024, 5, 31)


def churn_features(registers: DataFrame, catalog: DataFrame, cut: dt.date) -> DataFrame:
    """Per id, features from journal rows dated on or before `cut`."""
    upto = registers.where((F.col("date") <= F.lit(cut)) & F.col("id").isNotNull())
    versions = valid_versions(upto, catalog)
    w = Window.partitionBy("id").orderBy("date")
    flips = versions.select(
        "id", "date", "active",
        (F.lag("active").over(w) & ~F.col("active")).cast("int").alias("_off"),
        (F.lag("subscription").over(w) != F.col("subscription")).cast("int").alias("_moves"),
    )
    per_id = flips.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg(F.coalesce(F.col("active").cast("double"), F.lit(0.5))).alias("active_share"),
        F.coalesce(F.sum("_off"), F.lit(0)).alias("deactivations"),
        F.coalesce(F.sum("_moves"), F.lit(0)).alias("plan_moves"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
    )
    raw = upto.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    state = state_as_of(upto, catalog, cut).select(
        "id", "active", "subscription", "cost", "end_date", "numberOfChannels"
    )
    feats = state.join(per_id, "id").join(raw, "id")
    return feats.select(
        "id",
        "active",
        "subscription",
        F.log1p(F.col("versions").cast("double")).alias("log_versions"),
        "active_share",
        F.col("deactivations").cast("double").alias("deactivations"),
        F.col("plan_moves").cast("double").alias("plan_moves"),
        F.datediff(F.lit(cut), "_last").cast("double").alias("days_since_change"),
        F.datediff(F.lit(cut), "_first").cast("double").alias("tenure_days"),
        F.log1p(F.col("lines").cast("double")).alias("log_lines"),
        F.coalesce(F.col("cost").cast("double"), F.lit(75.0)).alias("cost"),
        F.coalesce(F.datediff("end_date", F.lit(cut)).cast("double"), F.lit(0.0)).alias("days_left"),
        F.coalesce((F.col("end_date") < F.lit(cut)).cast("double"), F.lit(0.0)).alias("expired"),
        F.coalesce(F.col("numberOfChannels").cast("double"), F.lit(0.0)).alias("channels"),
    )


NUMERIC_CHURN_FEATURES = [
    "log_versions", "active_share", "deactivations", "plan_moves", "days_since_change", "tenure_days",
    "log_lines", "cost", "days_left", "expired", "channels",
]


def churn_training_set(
    registers: DataFrame, catalog: DataFrame, cut: dt.date = CHURN_CUT, end: dt.date | None = None
) -> DataFrame:
    """Eligible ids (active in the state at `cut`) with features and labels.

    The label is 1 when the id's state at `end` (default: the journal's last day)
    is inactive or unknown.
    """
    end = end or scalar(registers.agg(F.max("date")))
    feats = churn_features(registers, catalog, cut).where(F.col("active"))
    final = state_as_of(registers.where(F.col("id").isNotNull()), catalog, end).select(
        "id", F.when(F.col("active"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("label")
    )
    return feats.join(final, "id")


def churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="subscription", outputCol="_plan_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_plan_ix"], outputCols=["_plan_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_CHURN_FEATURES + ["_plan_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=200,
                               standardization=True),
        ]
    )


def churn_scores(registers: DataFrame, catalog: DataFrame, cut: dt.date = CHURN_CUT) -> DataFrame:
    """Churn probability for every id active at `cut`.

    The logistic regression learns at an earlier cut, as long before this one as the
    journal's end lies after it, which customers are lost by this cut. Rows
    dated after the cut are never read, except for the journal's last date.
    Training is deterministic (L-BFGS), so scores are reproducible.
    """
    horizon = scalar(registers.agg(F.max("date"))) - cut
    known = registers.where(F.col("date") <= F.lit(cut))
    model = churn_pipeline().fit(churn_training_set(known, catalog, cut - horizon, cut).checkpoint())
    scored = model.transform(churn_features(known, catalog, cut).where(F.col("active")))
    return scored.select("id", vector_to_array("probability")[1].alias("churn_probability"))


# ---------------------------------------------------------------------------
# Next plan
# ---------------------------------------------------------------------------


def next_plan_predictions(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict each customer's latest plan from the plans before it.

    Training pairs are consecutive versions (a -> b) excluding every
    customer's final move, which is the one being predicted. The prediction
    for a customer whose second-to-last plan is a is the most frequent b
    after a (ties: staying on a, then by name), with Laplace-smoothed
    probability. Counts are aggregated in Spark; only the plans x plans
    count table is ranked.
    """
    cat = plan_catalog(catalog)
    v = valid_versions(registers.where(F.col("id").isNotNull()), cat)
    w = Window.partitionBy("id").orderBy("date")
    last = Window.partitionBy("id")
    seq = v.select(
        "id",
        "subscription",
        F.lag("subscription").over(w).alias("prev"),
        F.row_number().over(w).alias("_n"),
        F.count(F.lit(1)).over(last).alias("_versions"),
    )
    train = seq.where(F.col("prev").isNotNull() & (F.col("_n") < F.col("_versions")))
    counts = train.groupBy("prev", F.col("subscription").alias("nxt")).agg(F.count(F.lit(1)).alias("n"))
    plans = cat.select(F.col("subscription").alias("nxt"))
    n_plans = cat.count()
    totals = counts.groupBy("prev").agg(F.sum("n").alias("_total"))
    rank = Window.partitionBy("prev").orderBy(
        F.col("n").desc(), (F.col("nxt") != F.col("prev")).cast("int"), F.col("nxt")
    )
    best = (
        counts.withColumn("_r", F.row_number().over(rank))
        .where("_r = 1")
        .join(totals, "prev")
        .select(
            "prev",
            F.col("nxt").alias("predicted_plan"),
            ((F.col("n") + 1) / (F.col("_total") + F.lit(n_plans))).alias("probability"),
        )
    )
    targets = seq.where((F.col("_n") == F.col("_versions")) & (F.col("_versions") >= 2)).select("id", "prev")
    joined = targets.join(broadcast_if_small(best), "prev", "left")
    return joined.select(
        "id",
        F.coalesce("predicted_plan", "prev").alias("predicted_plan"),
        F.coalesce("probability", F.lit(1.0 / max(n_plans, 1))).alias("probability"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def plan_mix_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan mix projected six steps ahead with the observed transitions."""
    t = Tables(spark, tables_dir)
    return plan_mix_forecast(t.registers(), t.subscriptions())


def transition_steady_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run plan mix implied by the observed transitions."""
    t = Tables(spark, tables_dir)
    return transition_steady_state(t.registers(), t.subscriptions())


def churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk at the journal's end for customers active on 2024-05-31."""
    t = Tables(spark, tables_dir)
    return churn_scores(t.registers(), t.subscriptions())


def next_plan_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's predicted latest plan from earlier plan history."""
    t = Tables(spark, tables_dir)
    return next_plan_predictions(t.registers(), t.subscriptions())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_VALID_VERSIONS_SQL = """
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.id, r.date ORDER BY r.loaded_at DESC, r.line_no DESC) AS rn
    FROM registers r WHERE r.subscription IN (SELECT subscription FROM subscriptions)) WHERE rn = 1
"""

def _forecast_sql(steps: int = 6) -> str:
    head = f"""
WITH v AS ({_VALID_VERSIONS_SQL}),
tr AS (SELECT lag(subscription) OVER (PARTITION BY id ORDER BY date) AS a, subscription AS b FROM v),
t AS (SELECT a, b, count(*) AS n FROM tr WHERE a IS NOT NULL GROUP BY a, b),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, loaded_at DESC, line_no DESC) AS k
       FROM (SELECT r.* FROM registers r WHERE r.subscription IN (SELECT subscription FROM subscriptions))) WHERE k = 1),
mix AS (SELECT subscription, count(*) / (SELECT count(*) FROM st)::DOUBLE AS share FROM st GROUP BY subscription),
plans AS (SELECT a AS p FROM t UNION SELECT b FROM t UNION SELECT subscription FROM mix),
outs AS (SELECT a, sum(n) AS tot FROM t GROUP BY a),
pm AS (SELECT t.a, t.b, t.n / outs.tot::DOUBLE AS p FROM t JOIN outs ON t.a = outs.a
       UNION ALL SELECT p, p, 1.0 FROM plans WHERE p NOT IN (SELECT a FROM outs)),
v0 AS (SELECT plans.p, coalesce(mix.share, 0.0) AS share FROM plans LEFT JOIN mix ON mix.subscription = plans.p)"""
    steps_sql = "".join(
        f""",
v{i} AS (SELECT plans.p, coalesce(sum(x.share * x.prob), 0.0) AS share FROM plans
        LEFT JOIN (SELECT v{i - 1}.share, pm.p AS prob, pm.b FROM v{i - 1} JOIN pm ON pm.a = v{i - 1}.p) x
        ON x.b = plans.p GROUP BY plans.p)"""
        for i in range(1, steps + 1)
    )
    tail = "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS BIGINT) AS step, p AS subscription, share FROM v{i}" for i in range(1, steps + 1)
    )
    return head + steps_sql + "\n" + tail


PLAN_MIX_FORECAST_SQL = _forecast_sql()
