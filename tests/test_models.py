import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobstar import jobs
from jobstar.plans import models


def test_relocation_classifier_auc(spark, data_dir):
    for folder in ["sf0.01", "sf0.1"]:
        scored = jobs.relocation_classifier(spark, os.path.join(data_dir, folder))
        rows = scored.collect()
        assert all(0.0 <= r.score <= 1.0 for r in rows)
        assert all(int(r.id) % 10 >= 8 for r in rows)
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
            scored.withColumn("label", F.col("label").cast("double")))
        assert auc >= 0.8, (folder, auc)
        again = {r.id: r.score for r in jobs.relocation_classifier(spark, os.path.join(data_dir, folder)).collect()}
        assert again == {r.id: r.score for r in rows}


def test_relocation_classifier_scores_after_an_observed_write(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Postings made up for this test: every third one pays relocation and says so.
    postings = spark.range(40).select(
        "id", F.lit("2024-01-01").alias("run_date"), F.lit("m").alias("market"), F.lit(0).alias("page_offset"),
        F.col("id").alias("position"), F.when(F.col("id") % 3 == 0, "relocation paid").alias("role_description"),
        F.lit(None).cast("string").alias("perks"), F.lit("DE").alias("country_code"), F.lit("Full Time").alias("type"),
        F.lit(0).alias("remote"), F.lit("Senior Developer").alias("title"))
    labels = postings.select(F.col("id").cast("string").alias("id"), (F.col("id") % 3 == 0).cast("int").alias("has_relocation_package"))
    scores = {int(r.id): r.score for r in models.relocation_classifier(labels, postings).collect()}
    assert sorted(scores) == [8, 9, 18, 19, 28, 29, 38, 39]
    assert all((score > 0.5) == (i % 3 == 0) for i, score in scores.items())


def test_salary_estimator_error(spark, data_dir):
    for folder in ["sf0.01", "sf0.1"]:
        pred = jobs.salary_estimator(spark, os.path.join(data_dir, folder))
        assert pred.where("predicted <= 0").count() == 0
        err = pred.select((F.abs(F.col("predicted") - F.col("actual").cast("double")) / F.col("actual").cast("double")).alias("e"))
        median = err.approxQuantile("e", [0.5], 0.0)[0]
        assert median <= 0.25, (folder, median)


def test_skill_suggestion_only_for_untagged(spark, sf001):
    out = jobs.skill_suggestion(spark, sf001)
    assert out.groupBy("id").count().where("count > 3").count() == 0
    facts = jobs._facts(spark, sf001)
    tagged = facts.where(F.size(F.filter(F.split(F.coalesce("tags", F.lit("")), ","), lambda t: F.trim(t) != "")) > 0)
    assert out.join(tagged.select("id"), "id", "left_semi").count() == 0
