"""Learned models: loan approval scoring and customer spend segments.

Both are Spark ML pipelines, so fitting and scoring are distributed:
features are built with DataFrame expressions, encoders and the model run
on the executors, and only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import cents, from_cents
from cardflow.operators.reports import PIVOT_TYPES

# Applicant attributes the approval model learns from.
LOAN_FEATURES = [
    "Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History",
    "Property_Area", "Income",
]
_MISSING = "<missing>"


def _loan_feature_frame(loans: DataFrame) -> DataFrame:
    """Features as text, a missing value being a category of its own."""
    return loans.withColumns({
        f"_f_{c}": F.coalesce(F.col(c).cast("string"), F.lit(_MISSING)) for c in LOAN_FEATURES
    })


def fit_loan_approval(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit a logistic regression of ``Y`` against ``N`` on one-hot features.

    Rows whose status is neither ``Y`` nor ``N`` are not used.
    """
    train = _loan_feature_frame(
        labelled.where(F.col("Application_Status").isin("Y", "N"))
    ).withColumn("_label", (F.col("Application_Status") == F.lit("Y")).cast("double"))
    indexer = StringIndexer(inputCols=[f"_f_{c}" for c in LOAN_FEATURES],
                            outputCols=[f"_i_{c}" for c in LOAN_FEATURES],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in LOAN_FEATURES],
                            outputCols=[f"_o_{c}" for c in LOAN_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_o_{c}" for c in LOAN_FEATURES], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg_param, maxIter=200)
    return Pipeline(stages=[indexer, encoder, assembler, model]).fit(train)


def score_loans(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """Approval probability and predicted status of each application, beside
    its own status, which is never a feature.
    """
    scored = model.transform(_loan_feature_frame(applications))
    p = vector_to_array("probability")[1]
    return scored.select(
        "Application_ID",
        p.alias("P_APPROVED"),
        F.when(p >= F.lit(0.5), F.lit("Y")).otherwise(F.lit("N")).alias("PREDICTED_STATUS"),
        "Application_Status",
    )


def approval_accuracy(scored: DataFrame) -> DataFrame:
    """Share of scored records with a known ``Y``/``N`` status predicted
    right, and how many such records there were."""
    return scored.where(F.col("Application_Status").isin("Y", "N")).agg(
        F.count(F.lit(1)).alias("KNOWN"),
        F.avg((F.col("PREDICTED_STATUS") == F.col("Application_Status")).cast("double")).alias("ACCURACY"),
    )


def spend_profiles(tx_parts: DataFrame) -> DataFrame:
    """Per SSN: total spend, active months, mean monthly spend and the
    share of spend in each transaction type."""
    t = F.col("TRANSACTION_TYPE")
    c = cents("TRANSACTION_VALUE")
    shares = {k: F.sum(F.when(t == F.lit(v), c)) for k, v in PIVOT_TYPES.items()}
    rows = tx_parts.where(F.col("CUST_SSN").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull())
    agg = rows.groupBy("CUST_SSN").agg(
        F.sum(c).alias("_total"),
        F.count_distinct("YEAR", "MONTH").alias("ACTIVE_MONTHS"),
        F.count(F.lit(1)).alias("TRANSACTIONS"),
        *[v.alias(f"_c_{k}") for k, v in shares.items()],
    )
    total = F.col("_total").cast("double")
    return agg.select(
        "CUST_SSN",
        from_cents("_total").alias("TOTAL_VALUE"),
        "ACTIVE_MONTHS",
        "TRANSACTIONS",
        (from_cents("_total") / F.greatest(F.col("ACTIVE_MONTHS"), F.lit(1))).alias("MONTHLY_VALUE"),
        *[F.coalesce(F.try_divide(F.col(f"_c_{k}").cast("double"), total), F.lit(0.0)).alias(f"SHARE_{k}")
          for k in PIVOT_TYPES],
    )


def customer_spend_segments(tx_parts: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster customers into ``k`` spending segments with k-means.

    Features: log monthly spend, log transaction count, active months and
    the per-type spend shares, standardised. The segment number is the
    cluster index; segments are comparable within one run.
    """
    # The profiles feed several k-means passes and the final scoring; an
    # eager checkpoint to the shared folder computes them once.
    profiles = spend_profiles(tx_parts).withColumns({
        "_log_monthly": F.log1p(F.greatest(F.col("MONTHLY_VALUE"), F.lit(0.0))),
        "_log_tx": F.log1p(F.col("TRANSACTIONS").cast("double")),
        "_months": F.col("ACTIVE_MONTHS").cast("double"),
    }).checkpoint()
    inputs = ["_log_monthly", "_log_tx", "_months", *[f"SHARE_{k_}" for k_ in PIVOT_TYPES]]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="SEGMENT", k=k, seed=seed, maxIter=20),
    ])
    model = pipeline.fit(profiles)
    out = model.transform(profiles)
    top_type = F.greatest(*[F.struct(F.col(f"SHARE_{k_}").alias("s"), F.lit(k_).alias("t")) for k_ in PIVOT_TYPES])
    return out.select(
        F.col("CUST_SSN"), F.col("SEGMENT").cast("int").alias("SEGMENT"),
        "TOTAL_VALUE", "MONTHLY_VALUE", "ACTIVE_MONTHS", "TRANSACTIONS",
        top_type["t"].alias("TOP_TYPE"),
    )
