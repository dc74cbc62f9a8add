"""Models learned from stored postings with Spark ML.

All training and scoring run as Spark ML pipelines over DataFrames; features are
built with built-in column expressions.  Splits are deterministic (by posting id),
and the solvers are deterministic, so the same input gives the same output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.text import skills_of
from jobstar.operators.keys import first_per_key
from jobstar.session import work_dir

# Tokens are hashed to this many features, so no vocabulary is gathered.
FEATURES = 1 << 18
TOKEN_PATTERN = "[^\\p{L}0-9_]+"

# Word stems that postings use to announce relocation help.
RELOCATION_CUES = ["relocat", "moving", "visa", "sponsor", "permit"]
# Seniority words that lead titles.
SENIORITY_WORDS = ["junior", "mid-level", "senior", "lead", "staff", "principal"]


def holdout_flag(id_col) -> F.Column:
    """Training rows: ids whose integer value mod 10 is below 8."""
    return (id_col.cast("bigint") % 10) < 8


def _categorical_tokens(*pairs) -> F.Column:
    """'name=value' tokens for categorical fields (NULL becomes its own value)."""
    return F.array(*[F.concat(F.lit(f"{name}="), F.coalesce(c.cast("string"), F.lit("null"))) for name, c in pairs])


def _seniority(title) -> F.Column:
    first = F.lower(F.regexp_extract(F.coalesce(title, F.lit("")), "^\\s*(\\S+)", 1))
    return F.when(first.isin(SENIORITY_WORDS), first).otherwise(F.lit("none"))


def _role(title) -> F.Column:
    """The title without its leading seniority word, lower-cased."""
    lowered = F.lower(F.trim(F.coalesce(title, F.lit(""))))
    return F.regexp_replace(lowered, "^(" + "|".join(SENIORITY_WORDS) + ")\\s+", "")


# ---------------------------------------------------------------- relocation

def relocation_features(vacancies: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per posting: its label and feature tokens from the staged fields.

    The cue features count relocation words in the role description and in the perks;
    country, employment type, remoteness and title seniority are categorical tokens.
    """
    first = first_per_key(staged, ["id"], ["run_date", "market", "page_offset", "position"])
    fields = first.select(
        F.col("id").cast("string").alias("id"),
        F.lower(F.coalesce(F.col("role_description"), F.lit(""))).alias("_role"),
        F.lower(F.coalesce(F.col("perks"), F.lit(""))).alias("_perks"),
        _categorical_tokens(("country", F.col("country_code")), ("type", F.col("type")),
                            ("remote", F.col("remote")), ("seniority", _seniority(F.col("title")))).alias("cats"),
    )
    cues = []
    for cue in RELOCATION_CUES:
        cues.append(F.when(F.col("_role").contains(cue), F.lit(f"role_{cue}")))
        cues.append(F.when(F.col("_perks").contains(cue), F.lit(f"perks_{cue}")))
    feats = fields.select("id", F.concat("cats", F.filter(F.array(*cues), lambda c: c.isNotNull())).alias("tokens"))
    return vacancies.select("id", F.col("has_relocation_package").cast("int").alias("label")).join(feats, "id")


def relocation_classifier(vacancies: DataFrame, staged: DataFrame, seed: int = 7) -> DataFrame:
    """Logistic regression on relocation cues and categorical fields; scores held-out postings."""
    data = relocation_features(vacancies, staged).withColumn("_train", holdout_flag(F.col("id")))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", binary=True, numFeatures=FEATURES),
        LogisticRegression(featuresCol="features", labelCol="_label", maxIter=200, regParam=0.05),
    ])
    train = data.where("_train").withColumn("_label", F.col("label").cast("double"))
    # A fitted classifier holds a training summary, and that holds the session, which can't be
    # sent to tasks once it has observed a DataFrame.  A saved model comes back without it.
    saved = work_dir(data.sparkSession, "relocation-model")
    pipe.fit(train).save(saved)
    scored = PipelineModel.load(saved).transform(data.where("not _train"))
    return scored.select("id", "label", vector_to_array("probability")[1].alias("score"))


# ---------------------------------------------------------------- salary

def salary_training_rows(staged: DataFrame) -> DataFrame:
    """First staged row per id (input order) that states a lower salary bound."""
    first = first_per_key(staged, ["id"], ["run_date", "market", "page_offset", "position"])
    return first.where(F.col("gross_salary_low").isNotNull())


def salary_estimator(staged: DataFrame) -> DataFrame:
    """Log-linear regression of the lower salary bound on country, seniority and role.

    Pay scales multiply (a country's level times a seniority step), so the model is
    additive in log salary over one-hot categorical features.
    """
    rows = salary_training_rows(staged)
    data = rows.select(
        "id", F.col("gross_salary_low").alias("actual"),
        F.log(F.col("gross_salary_low").cast("double")).alias("_label"),
        _categorical_tokens(("country", F.col("country_code")), ("seniority", _seniority(F.col("title"))),
                            ("role", _role(F.col("title")))).alias("tokens"),
        holdout_flag(F.col("id")).alias("_train"),
    )
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", binary=True, numFeatures=FEATURES),
        LinearRegression(featuresCol="features", labelCol="_label", solver="l-bfgs", maxIter=100, regParam=0.05, elasticNetParam=0.0),
    ])
    model = pipe.fit(data.where("_train"))
    scored = model.transform(data.where("not _train"))
    return scored.select("id", "actual", F.exp("prediction").alias("predicted"))


# ---------------------------------------------------------------- skill suggestion

def title_words(title) -> F.Column:
    words = F.split(F.lower(F.coalesce(title, F.lit(""))), TOKEN_PATTERN, -1)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= 2))


def skill_suggestion(tagged: DataFrame, untagged: DataFrame, k: int = 3) -> DataFrame:
    """Top-k skills for untagged postings by naive-Bayes style evidence from title words.

    From tagged postings, count (word, skill) co-occurrences and word and skill
    frequencies (all partial aggregations).  A candidate skill's score for a posting
    is the sum over its title words of log P(skill | word) / P(skill) (pointwise
    mutual information) over every pair that was seen.  The
    per-posting ranking keeps the top ``k`` (the report's size, by design).
    """
    t = tagged.select("id", title_words(F.col("title")).alias("words"), skills_of(F.col("tags")).alias("skills")) \
              .where((F.size("skills") > 0) & (F.size("words") > 0))
    n = t.count()
    if n == 0:
        return untagged.sparkSession.createDataFrame([], "id string, skill string, score double, rank int")
    word_skill = (t.select(F.explode("words").alias("word"), "skills")
                  .select("word", F.explode("skills").alias("skill"))
                  .groupBy("word", "skill").agg(F.count(F.lit(1)).alias("n_ws")))
    word_n = t.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_w"))
    skill_n = t.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("n_s"))
    pmi = (word_skill.join(word_n, "word").join(skill_n, "skill")
           .select("word", "skill", F.log((F.col("n_ws") * F.lit(float(n))) / (F.col("n_w") * F.col("n_s"))).alias("w")))
    # Many postings share a title, so each title is scored once.
    words = untagged.select("title").distinct().select("title", F.explode(title_words(F.col("title"))).alias("word"))
    scored = words.join(pmi, "word").groupBy("title", "skill").agg(F.sum("w").alias("score")).where(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy("title").orderBy(F.desc("score"), F.asc("skill")))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return untagged.select("id", "title").join(best, "title").select("id", "skill", "score", F.col("rank").cast("int"))
