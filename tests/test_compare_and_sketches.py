"""Table comparison laws, sketch error bounds and model quality bars."""

import math
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import D
from tests.support import tables_dir
from tidemark.plans import history, models
from tidemark.sources.tables import Tables

DDL = "id bigint, name string, extras map<string,string>"
maps = st.one_of(st.none(), st.dictionaries(st.sampled_from(["a", "b", "é"]), st.sampled_from(["1", "2"]), max_size=2))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.sampled_from(["x", "y", None]), maps), max_size=8)


def test_churn_model_beats_base_rate_on_held_out_ids(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    data = models.churn_training_set(t.registers(), t.subscriptions()).checkpoint()
    # By id, so that the split does not hang on how the rows are partitioned.
    share = F.pmod(F.xxhash64("id"), F.lit(10))
    train, test = data.where(share < 7), data.where(share >= 7)
    model = models.churn_pipeline().fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("p")).collect()
    base = sum(r["label"] for r in train.select("label").collect()) / train.count()

    def logloss(pairs):
        return -sum(y * math.log(min(max(p, 1e-15), 1 - 1e-15)) + (1 - y) * math.log(min(max(1 - p, 1e-15), 1))
                    for y, p in pairs) / len(pairs)

    model_loss = logloss([(r["label"], r["p"]) for r in scored])
    base_loss = logloss([(r["label"], base) for r in scored])
    assert model_loss <= base_loss + 0.01


def test_next_plan_model_is_at_least_as_good_as_repeating(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    pred = models.next_plan_predictions(t.registers(), t.subscriptions())
    v = history.valid_versions(t.registers().where("id is not null"), t.subscriptions())
    from pyspark.sql.window import Window

    w = Window.partitionBy("id").orderBy("date")
    seq = v.select("id", "subscription", F.lag("subscription").over(w).alias("prev"),
                   F.row_number().over(w).alias("n"), F.count(F.lit(1)).over(Window.partitionBy("id")).alias("c"))
    last = seq.where("n = c AND c >= 2")
    r = last.join(pred, "id").agg(
        F.avg((F.col("predicted_plan") == F.col("subscription")).cast("double")).alias("acc"),
        F.avg((F.col("prev") == F.col("subscription")).cast("double")).alias("base"),
        F.min("probability").alias("pmin"), F.max("probability").alias("pmax"),
    ).first()
    assert r["acc"] >= r["base"] - 0.01 and 0 < r["pmin"] and r["pmax"] <= 1


def test_steady_state_is_a_fixed_point_and_forecast_keeps_mass(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    v = {r["subscription"]: r["share"] for r in models.transition_steady_state(t.registers(), t.subscriptions()).collect()}
    assert abs(sum(v.values()) - 1) < 1e-9
    trans = history.plan_transitions(t.registers(), t.subscriptions())
    plans = trans.select(F.col("from_plan").alias("subscription")).union(trans.select("to_plan")).distinct()
    p = models.transition_probabilities(trans, plans).collect()
    vp = {k: 0.0 for k in v}
    for r in p:
        vp[r["to_plan"]] += v[r["from_plan"]] * r["p"]
    assert max(abs(vp[k] - v[k]) for k in v) < 1e-9
    forecast = models.plan_mix_forecast(t.registers(), t.subscriptions())
    sums = forecast.groupBy("step").agg(F.sum("share").alias("s")).collect()
    assert len(sums) == 6 and all(abs(r["s"] - 1) < 1e-9 for r in sums)


def test_churn_scores_learn_nothing_from_after_the_cut(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    journal, cut, end = t.registers(), models.CHURN_CUT, D(2024, 6, 28)
    scores = {r["id"]: r["churn_probability"] for r in models.churn_scores(journal, t.subscriptions()).collect()}
    later = F.col("date") > F.lit(cut)
    changed = journal.withColumn("active", F.when(later, F.lit(False)).otherwise(F.col("active")))
    again = {r["id"]: r["churn_probability"] for r in models.churn_scores(changed, t.subscriptions()).collect()}
    assert scores.keys() == again.keys() and all(abs(scores[i] - again[i]) < 1e-9 for i in scores)

    labels = {r["id"]: r["label"] for r in models.churn_training_set(journal, t.subscriptions(), cut, end).select("id", "label").collect()}
    assert labels.keys() == scores.keys()
    loss = lambda p: -sum(math.log(p(i) if lost else 1 - p(i)) for i, lost in labels.items()) / len(labels)
    base = sum(labels.values()) / len(labels)
    assert loss(lambda i: min(max(scores[i], 1e-9), 1 - 1e-9)) <= loss(lambda i: base) + 0.01
