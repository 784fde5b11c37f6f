"""Out-of-fold models, clusters and near-duplicate groups."""

import collections

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests import brute
from tidewater.plans import learning, tracks


def _auc(df):
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label") \
        .evaluate(df.withColumn("label", F.col("label").cast("double")))


def test_mortality_scores_each_labelled_stay_once(spark, sf001):
    scores = learning.patients_mortality_model(spark, sf001).cache()
    labelled = (spark.read.parquet(f"{sf001}/patients.parquet")
                .where(F.col("hospitaldischargestatus").isin("Alive", "Expired")))
    assert scores.count() == labelled.count()
    assert scores.select("patientunitstayid").distinct().count() == scores.count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert _auc(scores) >= 0.58


def test_explicit_scores_each_labelled_block_once(spark, sf001):
    scores = learning.tracks_explicit_model(spark, sf001).cache()
    expected = sum(1 for f in brute.read_rows(f"{sf001}/track_files.parquet")
                   for _, rec in brute.parse_blocks(f["body"])
                   if rec.get("explicit") in ("True", "False"))
    assert scores.count() == expected
    assert scores.select("path", "block_no").distinct().count() == expected
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert _auc(scores) >= 0.60


def test_rating_predictions_cover_rated_reviews(spark, sf001):
    preds = learning.shop_review_rating_model(spark, sf001).cache()
    rated = spark.read.parquet(f"{sf001}/shop_reviews.parquet").where(
        F.col("rating").isNotNull())
    assert preds.count() == rated.count()
    assert preds.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)) \
        .count() == 0


def test_every_song_appears_in_the_clusters(spark, sf001):
    clusters = learning.tracks_tempo_clusters(spark, sf001).cache()
    assert clusters.count() == tracks.load_merged(spark, sf001).count()
    incomplete = (F.col("tempo").isNull() | F.col("loudness").isNull()
                  | F.col("duration_ms").isNull())
    assert clusters.where(F.col("cluster").isNull() != incomplete).count() == 0
    assert clusters.where("cluster is not null").select("cluster").distinct().count() == 6


def test_short_equal_descriptions_form_a_group(spark):
    # made-up reviews
    rows = [(1, "p1", "ann", "Fits as described."), (2, "p1", "bob", "Fits as described."),
            (3, "p2", "cid", "fits as described"), (4, "p3", "dan", "!!"), (5, "p4", "eve", "!!"),
            (6, "p5", "fay", "Good"), (7, "p6", "gus", " "), (8, "p7", "hal", " "),
            (9, "p8", "ida", None)]
    df = spark.createDataFrame(rows, "id long, name string, reviewer_name string, "
                                     "description string")
    got = {r.id: r.group_id for r in learning.near_duplicate_groups(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}


def test_near_duplicates_link_similar_texts(spark):
    # made-up reviews: three near copies by different reviewers and one unrelated text
    base = "the zipper broke on day one and the seams came apart after two washes"
    rows = [(1, "p1", "ann", base), (2, "p2", "bob", base + " sadly"),
            (3, "p3", "cid", base + " really"), (4, "p4", "dan",
                                                  "great value would buy again for the kids")]
    df = spark.createDataFrame(rows, "id long, name string, reviewer_name string, "
                                     "description string")
    got = {r.id: r.group_id for r in learning.near_duplicate_groups(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1}


def test_near_duplicate_groups_are_consistent(spark, sf001):
    groups = learning.shop_reviews_near_duplicates(spark, sf001).collect()
    by_group = collections.defaultdict(set)
    for r in groups:
        by_group[r.group_id].add(r.id)
    for gid, members in by_group.items():
        assert min(members) == gid
        assert all(r.group_size == len(by_group[r.group_id]) for r in groups
                   if r.group_id == gid)
