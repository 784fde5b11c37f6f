"""Out-of-fold scoring with Spark ML pipelines.

Every labelled row is scored by a model that never saw it: rows are split into
folds by a hash of their id (stable across reruns and executor loss), one
pipeline is fitted per fold on the other folds, and the held-out predictions
are stacked. Fitting and scoring are distributed Spark ML jobs; the features are
computed once and staged under the checkpoint root, so the folds do not
recompute them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stage


def fold_of(id_cols: list[str], folds: int):
    """Fold number of each row, a stable hash of its id (the same after any rerun)."""
    return F.pmod(F.xxhash64(*id_cols), F.lit(folds)).cast("int")


def tabular_stages(categorical: list[str], numeric: list[str], features: str = "features"):
    """Index and one-hot the text columns, impute the numbers, assemble one vector.

    Missing numbers are imputed with the median and flagged, so absence itself
    can carry signal. Unseen or NULL categories get their own slot.
    """
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                                    outputCols=encoded, handleInvalid="keep"))
    imputed = [f"{c}__imp" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=imputed, strategy="median"))
    stages.append(VectorAssembler(
        inputCols=encoded + imputed + [f"{c}__missing" for c in numeric],
        outputCol=features, handleInvalid="keep"))
    return stages


def category_text(c) -> "F.Column":
    """Category values as text; empty text gets a visible name, NULL stays NULL."""
    c = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
    return F.when(c == "", F.lit("(empty)")).otherwise(c)


def add_missing_flags(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Cast the numeric columns to double and add a 0/1 flag column for each missing value."""
    return df.withColumns({f"{c}__missing": F.col(c).isNull().cast("double") for c in numeric}
                          | {c: F.col(c).cast("double") for c in numeric})


def out_of_fold(df: DataFrame, id_cols: list[str], label: str,
                make_stages: Callable[[], list], folds: int = 5,
                prediction: str = "probability") -> DataFrame:
    """``id_cols, prediction, label`` for every row, each from a model fitted without it.

    ``prediction`` is ``"probability"`` (positive-class probability of a
    classifier) or ``"prediction"`` (a regressor's output).
    """
    # every fold reads the features several times: compute them once
    data = stage(df.withColumn("__fold", fold_of(id_cols, folds)), "model-features")
    parts = []
    for f in range(folds):
        model = Pipeline(stages=make_stages()).fit(data.where(F.col("__fold") != f))
        scored = model.transform(data.where(F.col("__fold") == f))
        value = (vector_to_array(F.col("probability"))[1] if prediction == "probability"
                 else F.col("prediction"))
        parts.append(scored.select(*id_cols, value.alias(prediction), F.col(label)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
