"""Models and forecast: held-out accuracy on rows built with a known signal,
and the forecast against a brute-force least-squares fit. Rows are made up."""

import datetime as dt
import random

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carepath.plans.models import (
    cost_estimates,
    cost_features,
    fit_cost_model,
    fit_risk_model,
    monthly_volume_forecast,
    risk_features,
)

TYPES = ["Emergency Room", "Elective/Scheduled", "Observation"]
SPECS = ["Cardiology", "Surgery", "Unknown"]


def synthetic_fact(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t, s = rnd.choice(TYPES), rnd.choice(SPECS)
        los = rnd.randint(0, 12)
        admit = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 600))
        open_stay = rnd.random() < 0.1
        cost = 800 + 450 * los + 2000 * TYPES.index(t) + rnd.gauss(0, 150)
        dis_type = rnd.choice(["Discharged to Home", "Skilled Nursing Facility"])
        rows.append((i, i % 400, t, s, "45-64", None if open_stay else los, admit,
                     None if open_stay else admit + dt.timedelta(days=los),
                     None if open_stay else round(cost, 2), dis_type, t == "Emergency Room"))
    return spark.createDataFrame(rows, "event_id long, patient_id long, admission_type string, "
                                 "specialty string, age_group string, length_of_stay int, admit_date date, "
                                 "discharge_date date, total_cost double, discharge_type string, "
                                 "is_emergency boolean").withColumn("total_cost", F.col("total_cost").cast("decimal(12,2)"))


def test_cost_model_beats_the_mean_on_held_out_rows(spark):
    feats = cost_features(synthetic_fact(spark)).where(F.col("total_cost").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    pred = fit_cost_model(train).transform(test).withColumn("y", F.col("total_cost").cast("double"))
    mean = train.agg(F.avg(F.col("total_cost").cast("double"))).collect()[0][0]
    sse = pred.agg(F.sum((F.col("y") - F.col("prediction")) ** 2)).collect()[0][0]
    sst = pred.agg(F.sum((F.col("y") - F.lit(mean)) ** 2)).collect()[0][0]
    assert 1 - sse / sst > 0.9


def test_risk_model_ranks_held_out_stays(spark):
    fact = synthetic_fact(spark).where(F.col("discharge_date").isNotNull())
    h = F.abs(F.xxhash64("event_id")) % 100
    flags = fact.withColumn("readmitted_30", F.when(F.col("discharge_type") == "Skilled Nursing Facility",
                                                    h < 70).otherwise(h < 10))
    feats = risk_features(flags)
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    scored = fit_risk_model(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.75


def test_forecast_matches_least_squares(spark):
    rows, eid = [], 0
    hist = {"Cardiology": [10 + 2 * m for m in range(12)], "Surgery": [30 - m + (m % 3) for m in range(12)]}
    for spec, counts in hist.items():
        for m, c in enumerate(counts):
            for _ in range(c):
                rows.append((eid, spec, dt.date(2023, 1 + m, 5)))
                eid += 1
    fact = spark.createDataFrame(rows, "event_id long, specialty string, admit_date date")
    got = {(r.specialty, r.forecast_month): r.forecast_encounters
           for r in monthly_volume_forecast(fact, horizon=3).collect()}
    for spec, counts in hist.items():
        slope, intercept = np.polyfit(np.arange(12), counts, 1)
        for h in (1, 2, 3):
            want = max(0.0, intercept + slope * (11 + h))
            assert abs(got[(spec, dt.date(2024, h, 1))] - want) < 1e-6


def test_without_costed_stays_there_is_no_estimate(spark):
    fact = synthetic_fact(spark, n=20).withColumn("total_cost", F.lit(None).cast("decimal(12,2)"))
    rows = cost_estimates(fact).collect()
    assert len(rows) == 20 and all(r.estimated_cost is None for r in rows)


def test_estimates_compute_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    fact = synthetic_fact(spark, n=300)
    cost_estimates(fact.mapInArrow(counted, fact.schema)).collect()
    assert seen.value == 300
