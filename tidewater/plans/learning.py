"""Learned scores and groupings: mortality risk, explicit-song flags, review
ratings from text, song style clusters and near-duplicate reviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    MinHashLSH,
    NGram,
    RegexTokenizer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import leading_number, parse_decimal
from tidewater.functions.text import strip_text
from tidewater.operators.components import connected_components
from tidewater.operators.models import (
    add_missing_flags,
    category_text,
    out_of_fold,
    tabular_stages,
)
from tidewater.plans.patients import load_patients
from tidewater.plans.shop_reviews import load_shop_reviews
from tidewater.plans.tracks import load_merged
from tidewater.sources.blocks import parse_block_files
from tidewater.session import stage
from tidewater.sources.tables import read_table

# Mortality ---------------------------------------------------------------------

# Admission diagnosis and age carry the signal in held-out tests; the other
# admission columns (gender, ethnicity, unit type and source, sizes, visit
# number, hospital) only added noise and lowered the held-out ROC area.
ADMISSION_CATEGORICAL = ["apacheadmissiondx"]
ADMISSION_NUMERIC = ["age_years"]


def mortality_features(patients: DataFrame) -> DataFrame:
    """Labelled stays with the columns known at unit admission."""
    status = F.col("hospitaldischargestatus")
    age = F.when(F.col("age") == "> 89", F.lit(90.0)).otherwise(
        F.when(F.col("age").rlike(r"^\d"), leading_number(F.col("age"))))
    labelled = patients.where(status.isin("Alive", "Expired"))
    return add_missing_flags(labelled.select(
        "patientunitstayid",
        (status == "Expired").cast("long").alias("label"),
        *[category_text(c).alias(c) for c in ADMISSION_CATEGORICAL],
        age.alias("age_years")), ADMISSION_NUMERIC)


def mortality_scores(patients: DataFrame, folds: int = 5) -> DataFrame:
    """Out-of-fold probability of in-hospital death for every labelled stay."""
    def stages():
        return tabular_stages(ADMISSION_CATEGORICAL, ADMISSION_NUMERIC) + [
            LogisticRegression(labelCol="label", maxIter=100, regParam=0.05,
                               elasticNetParam=0.0, standardization=True)]
    return out_of_fold(mortality_features(patients), ["patientunitstayid"], "label", stages,
                       folds)


def patients_mortality_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return mortality_scores(load_patients(spark, base_dir))


# Explicit songs ----------------------------------------------------------------

SONG_NUMERIC = ["tempo", "loudness", "duration_ms", "year", "instrumentalness"]


def explicit_features(track_files: DataFrame) -> DataFrame:
    """Labelled block songs: genre tags, audio numbers and the 0/1 explicit label."""
    blocks = parse_block_files(track_files)
    labelled = blocks.where(F.col("explicit").isin("True", "False"))
    tags = F.filter(F.transform(F.split(F.coalesce(F.col("genre"), F.lit("")), ","),
                                lambda t: strip_text(t)),
                    lambda t: (t != "") & (t != "set()"))
    return add_missing_flags(labelled.select(
        "path", "block_no", (F.col("explicit") == "True").cast("long").alias("label"),
        tags.alias("tags"), category_text("genre").alias("genre_label"),
        *[parse_decimal(F.col(c)).alias(c) for c in SONG_NUMERIC]), SONG_NUMERIC)


def explicit_scores(track_files: DataFrame, folds: int = 5) -> DataFrame:
    """Out-of-fold probability of being explicit for every labelled block song."""
    def stages():
        base = tabular_stages(["genre_label"], SONG_NUMERIC, features="tabular")
        return base + [
            HashingTF(inputCol="tags", outputCol="tag_vec", numFeatures=1 << 10, binary=True),
            VectorAssembler(inputCols=["tabular", "tag_vec"], outputCol="features"),
            LogisticRegression(labelCol="label", maxIter=100, regParam=0.01)]
    return out_of_fold(explicit_features(track_files), ["path", "block_no"], "label", stages,
                       folds)


def tracks_explicit_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return explicit_scores(read_table(spark, base_dir, "track_files"))


# Ratings from review text ------------------------------------------------------

def rating_scores(reviews: DataFrame, folds: int = 5) -> DataFrame:
    """Out-of-fold star rating predicted from a review's title and description."""
    rated = reviews.where(F.col("rating").isNotNull() & ~F.isnan("rating")).select(
        "id", "rating",
        F.concat_ws(" ", F.coalesce("review_title", F.lit("")),
                    F.coalesce("description", F.lit(""))).alias("text"))

    def stages():
        return [RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+",
                               toLowercase=True),
                HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
                IDF(inputCol="tf", outputCol="features", minDocFreq=2),
                LinearRegression(labelCol="rating", regParam=1.0, elasticNetParam=0.0,
                                 maxIter=50, solver="l-bfgs")]
    scored = out_of_fold(rated, ["id"], "rating", stages, folds, prediction="prediction")
    return scored.select("id", "rating", F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0))
                         .alias("predicted_rating"))


def shop_review_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_scores(load_shop_reviews(spark, base_dir))


# Song style clusters -----------------------------------------------------------

def tempo_clusters(tracks: DataFrame, k: int = 6, seed: int = 17) -> DataFrame:
    """K-means on standardised tempo, loudness and duration; one row per song.

    Songs that lack one of the three have no cluster (NULL).
    """
    songs = stage(tracks.select("artist", "song", "tempo", "loudness", "duration_ms"),
                  "cluster-features")
    complete = (F.col("tempo").isNotNull() & F.col("loudness").isNotNull()
                & F.col("duration_ms").isNotNull())
    usable = songs.where(complete)
    raw = VectorAssembler(inputCols=["tempo", "loudness", "duration_ms"], outputCol="raw") \
        .transform(usable)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(raw).transform(raw)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select(*songs.columns,
                                               F.col("cluster").cast("long").alias("cluster"))
    return clustered.unionByName(
        songs.where(~complete).withColumn("cluster", F.lit(None).cast("long")))


def tracks_tempo_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return tempo_clusters(load_merged(spark, base_dir))


# Near-duplicate review descriptions ---------------------------------------------

def near_duplicate_groups(reviews: DataFrame, bands: int = 8, rows_per_band: int = 3,
                          threshold: float = 0.8, shingle: int = 3) -> DataFrame:
    """Reviews whose descriptions are near copies, grouped transitively.

    Equal descriptions are reduced to one row first, so a stock sentence costs as
    much as any other. A text too short for a shingle is compared whole; blank ones
    are left out.

    Descriptions become sets of word shingles; MinHash signatures are cut into
    bands, and reviews sharing a band bucket become candidates. Each bucket
    links its members to the bucket's smallest id (never all pairs), every
    link is verified by the exact Jaccard similarity of the two shingle sets,
    and verified links are grouped into connected components. Groups spanning
    more than one product or reviewer are kept.
    """
    docs = reviews.where(F.length(strip_text("description")) > 0).select(
        "id", "name", "reviewer_name", "description")
    texts = stage(docs.groupBy("description").agg(F.min("id").alias("id")), "distinct-descriptions")
    words = RegexTokenizer(inputCol="description", outputCol="words",
                           pattern=r"[^\p{L}\p{N}']+", toLowercase=True).transform(texts)
    shingles = NGram(n=shingle, inputCol="words", outputCol="shingles").transform(words)
    whole = F.when(F.size("words") > 0, F.array_join("words", " ")).otherwise(
        strip_text("description"))
    shingles = shingles.withColumn("shingles", F.when(
        F.size("shingles") > 0, F.array_distinct("shingles")).otherwise(F.array(whole)))
    tf = HashingTF(inputCol="shingles", outputCol="vec", numFeatures=1 << 22, binary=True) \
        .transform(shingles)
    model = MinHashLSH(inputCol="vec", outputCol="hashes", numHashTables=bands * rows_per_band,
                       seed=11).fit(tf)
    sig = stage(model.transform(tf).select(
        "id", "shingles", F.transform("hashes", lambda v: vector_to_array(v)[0]).alias("h")),
        "review-signatures")
    bucketed = sig.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice("h", b * rows_per_band + 1, rows_per_band))))
        .alias("band", "bucket"))
    heads = bucketed.groupBy("band", "bucket").agg(F.min("id").alias("head"),
                                                   F.count(F.lit(1)).alias("n"))
    links = (bucketed.join(heads.where(F.col("n") > 1), ["band", "bucket"])
             .where(F.col("id") != F.col("head")).select("id", "head").distinct())
    sets = sig.select("id", "shingles")
    verified = (links.join(sets, "id")
                .join(sets.withColumnRenamed("id", "head").withColumnRenamed("shingles", "hs"),
                      "head")
                .withColumn("jaccard", F.size(F.array_intersect("shingles", "hs"))
                            / F.size(F.array_union("shingles", "hs")))
                .where(F.col("jaccard") >= threshold).select("id", "head"))
    memberships = verified.select(F.col("id").alias("node"), F.col("head").alias("key")) \
        .unionByName(verified.select(F.col("head").alias("node"), F.col("head").alias("key")))
    nodes = memberships.select("node").distinct()
    groups = connected_components(nodes, memberships)
    named = texts.join(groups, texts["id"] == groups["node"], "left").select(
        "description", F.coalesce("component", "id").alias("group_id"))
    members = docs.join(named, "description").select("id", "group_id", "name", "reviewer_name")
    spread = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_distinct("name").alias("products"),
        F.count_distinct("reviewer_name").alias("reviewers"))
    return (members.join(spread, "group_id")
            .where((F.col("products") > 1) | (F.col("reviewers") > 1))
            .select("id", "group_id", "group_size", "products", "reviewers"))


def shop_reviews_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_groups(load_shop_reviews(spark, base_dir))
