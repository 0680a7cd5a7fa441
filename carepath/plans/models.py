"""Learned estimates over the fact table, trained with Spark ML.

Both models encode the categorical fact columns with one-hot vectors and fit
a generalised linear model; fitting and scoring are distributed (the
optimiser aggregates gradients across partitions). Features are written once,
since encoding, fitting and scoring each read them. The volume forecast is a
per-specialty least-squares trend computed with SQL regression aggregates
over the monthly counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions import month_start
from carepath.sources import materialize


def saved(model: PipelineModel, spark, label: str) -> PipelineModel:
    """Save a fitted pipeline under the shared checkpoint folder and load it
    back. The loaded model is what gets applied: it carries no training
    summary (which holds the session and cannot be shipped to tasks), and it
    stays on shared storage for later scoring runs."""
    from carepath.sources.workspace import run_dir
    path = run_dir(spark, label)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _encoders(cats: list[str], nums: list[str]) -> list:
    stages = [StringIndexer(inputCols=cats, outputCols=[f"_{c}_i" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"_{c}_i" for c in cats],
                                outputCols=[f"_{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"_{c}_v" for c in cats] + nums,
                                  outputCol="features", handleInvalid="keep"))
    return stages


COST_CATS = ["admission_type", "specialty", "age_group"]


def cost_features(fact: DataFrame) -> DataFrame:
    """Features for cost: the categories, the known stay (0 when open) and an
    open-stay indicator."""
    return fact.select(
        "event_id", *COST_CATS, "total_cost",
        F.coalesce(F.greatest(F.col("length_of_stay"), F.lit(0)), F.lit(0)).cast("double").alias("los"),
        F.col("discharge_date").isNull().cast("double").alias("is_open"))


def fit_cost_model(train: DataFrame, reg: float = 0.01):
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                          elasticNetParam=0.0)
    data = train.where(F.col("total_cost").isNotNull()).withColumn(
        "label", F.col("total_cost").cast("double"))
    return saved(Pipeline(stages=[*_encoders(COST_CATS, ["los", "is_open"]), lr]).fit(data),
                 train.sparkSession, "cost-model")


def cost_estimates(fact: DataFrame) -> DataFrame:
    """Fit on costed stays and estimate every encounter's cost; the open
    stays are the ones the estimate is for. Without any costed stay there is
    nothing to learn from, and all estimates are NULL."""
    feats = materialize(cost_features(fact), "cost-features")
    if feats.where(F.col("total_cost").isNotNull()).isEmpty():
        return feats.select("event_id", F.col("is_open").cast("boolean").alias("is_open_stay"), "total_cost",
                            F.lit(None).cast("decimal(12,2)").alias("estimated_cost"))
    model = fit_cost_model(feats)
    return model.transform(feats).select(
        "event_id", F.col("is_open").cast("boolean").alias("is_open_stay"), "total_cost",
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).cast("decimal(12,2)")
        .alias("estimated_cost"))


RISK_CATS = ["age_group", "specialty", "admission_type", "discharge_type"]


def risk_features(flags: DataFrame) -> DataFrame:
    """Features for readmission risk: the categories, stay length, emergency
    admission and the number of the patient's earlier discharged stays
    (from the bucketed prior-stay scan, so a frequent patient is not one
    task's work)."""
    from carepath.operators.episodes import prior_stay_values
    prior = prior_stay_values(flags.select("event_id", "patient_id", "admit_date", "discharge_date"))
    f = flags.join(prior.select("event_id", "prior_stays"), "event_id")
    return f.select(
        "event_id", "patient_id", *RISK_CATS,
        F.col("length_of_stay").cast("double").alias("los"),
        F.col("is_emergency").cast("double").alias("emergency"),
        F.col("prior_stays").cast("double").alias("prior_stays"),
        F.col("readmitted_30").cast("double").alias("label"))


def fit_risk_model(train: DataFrame, reg: float = 0.01):
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg)
    return saved(Pipeline(stages=[*_encoders(RISK_CATS, ["los", "emergency", "prior_stays"]), lr])
                 .fit(train), train.sparkSession, "risk-model")


def readmission_risk(flags: DataFrame) -> DataFrame:
    """Probability of a 30-day readmission for every discharged stay."""
    feats = materialize(risk_features(flags), "risk-features")
    model = fit_risk_model(feats)
    return model.transform(feats).select(
        "event_id", "patient_id", F.col("label").cast("boolean").alias("readmitted_30"),
        vector_to_array("probability")[1].alias("readmit_probability"))


def monthly_volume_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of encounters per specialty from a
    least-squares line through its monthly history (months without
    encounters count as zero), floored at zero."""
    monthly = (fact.groupBy("specialty", month_start("admit_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("encounters")))
    # The calendar span of the whole history, attached to every specialty;
    # the window runs over the monthly aggregate (specialties x months rows).
    everything = Window.partitionBy(F.lit(0))
    per_spec = (monthly.select("specialty", F.min("month").over(everything).alias("lo"),
                               F.max("month").over(everything).alias("hi"))
                .groupBy("specialty").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi")))
    filled = (per_spec.select("specialty", F.explode(F.sequence(
                  "lo", "hi", F.expr("interval 1 month"))).alias("month"))
              .join(monthly, ["specialty", "month"], "left")
              .withColumn("encounters", F.coalesce("encounters", F.lit(0)))
              .withColumn("t", (F.year("month") * 12 + F.month("month")).cast("double")))
    fit = filled.groupBy("specialty").agg(
        F.regr_slope("encounters", "t").alias("slope"),
        F.regr_intercept("encounters", "t").alias("intercept"),
        F.max("month").alias("last_month"), F.avg("encounters").alias("mean"))
    ahead = fit.select("specialty", "slope", "intercept", "mean",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_month")
    target = F.add_months("last_month", F.col("h"))
    t = (F.year(target) * 12 + F.month(target)).cast("double")
    est = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("mean"))
    return ahead.select("specialty", target.alias("forecast_month"),
                        F.greatest(est, F.lit(0.0)).alias("forecast_encounters"))
