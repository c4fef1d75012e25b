"""Learned fill-ins for the catalogue with Spark ML (distributed training and scoring).

Every title is described by one bag of tokens built with built-in
expressions: description words, ``g:`` categories, ``c:`` countries, ``p:``
people and a few ``f:`` flags from other fields.  The bag is hashed into a
sparse vector (``HashingTF``), so no vocabulary is collected to the driver,
and fed to logistic regression, naive Bayes or k-means.  Only model
parameters travel to the driver.

Hold-out rule used by the classifiers: a labelled title whose show_id digits,
read as an integer, are divisible by 5 is a test title; the other labelled
titles train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_refinery.functions.parsing import words

NUM_FEATURES = 1 << 18
# Fits end when they have converged, long before this many steps.
MAX_STEPS = 10_000
# Naive Bayes keeps one dense row of feature weights per category.
TAGGER_FEATURES = 1 << 16


def _tagged(col: str, prefix: str) -> Column:
    return F.transform(F.coalesce(F.col(col), F.array()), lambda x: F.concat(F.lit(prefix), x))


def _flag(name: str, cond: Column) -> Column:
    return F.when(cond, F.array(F.lit("f:" + name))).otherwise(F.array().cast("array<string>"))


ALL_PARTS = ("words", "categories", "countries", "people", "flags", "type", "rating")


def title_tokens(parts: tuple[str, ...] = ALL_PARTS) -> Column:
    """The token bag of a title built from the chosen ``parts`` (see module docstring)."""
    pieces = {
        "words": lambda: [F.coalesce(words("description"), F.array().cast("array<string>"))],
        "categories": lambda: [_tagged("listed_in", "g:")],
        "countries": lambda: [_tagged("country", "c:")],
        "people": lambda: [_tagged("director", "p:d:"), _tagged("cast", "p:c:")],
        "flags": lambda: [
            _flag("minutes", F.col("duration").isNotNull()),
            _flag("seasons", F.col("num_seasons").isNotNull()),
            _flag("no_director", F.coalesce(F.size("director"), F.lit(0)) == 0),
        ],
        "type": lambda: [F.array(F.concat(F.lit("t:"), F.coalesce(F.lower(F.trim("type")), F.lit("?"))))],
        "rating": lambda: [F.array(F.concat(F.lit("r:"), F.coalesce(F.col("rating"), F.lit("?"))))],
    }
    return F.concat(*[c for p in parts for c in pieces[p]()])


def is_test_title(show_id: Column | str = "show_id") -> Column:
    """Hold-out rule: show_id digits, read as an integer, divisible by 5."""
    digits = F.regexp_replace(F.col(show_id) if isinstance(show_id, str) else show_id, "[^0-9]", "")
    return F.coalesce((F.when(digits != "", digits).cast("decimal(38,0)") % 5) == 0, F.lit(False))


def _classify(
    labelled: DataFrame, unlabelled: DataFrame, prediction_name: str, reg: float = 0.001
) -> DataFrame:
    """Train on labelled non-test rows; predict test and unlabelled rows.

    Inputs have ``show_id``, ``tokens`` and (labelled only) ``label_text``.
    Returns show_id, the predicted label text and ``labelled``.
    """
    labelled = labelled.withColumn("_test", is_test_title("show_id"))
    train = labelled.where(~F.col("_test"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(maxIter=MAX_STEPS, regParam=reg, elasticNetParam=0.0, family="multinomial")
    model = Pipeline(stages=[indexer, tf, idf, lr]).fit(train)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol=prediction_name, labels=labels)
    targets = labelled.where(F.col("_test")).select("show_id", "tokens", F.lit(True).alias("labelled")).unionByName(
        unlabelled.select("show_id", "tokens", F.lit(False).alias("labelled"))
    )
    scored = to_text.transform(model.transform(targets.withColumn("label_text", F.lit(labels[0]))))
    return scored.select("show_id", prediction_name, "labelled")


def title_type_classifier(cur: DataFrame) -> DataFrame:
    """Predict 'Movie' or 'TV Show' for held-out titles and for titles whose type is missing or malformed."""
    parts = ("words", "categories", "countries", "people", "flags", "rating")
    rows = cur.select("show_id", "type", title_tokens(parts).alias("tokens"))
    good = F.col("type").isin("Movie", "TV Show")
    labelled = rows.where(good).select("show_id", "tokens", F.col("type").alias("label_text"))
    unlabelled = rows.where(~good | F.col("type").isNull()).select("show_id", "tokens")
    return _classify(labelled, unlabelled, "predicted_type")


def rating_audience_classifier(cur: DataFrame, rating_codes: DataFrame) -> DataFrame:
    """Predict the audience group (kids, general, teen, adult) of held-out titles and titles without a usable rating.

    Categories, type and format flags carry the audience signal; description
    words and people mostly add noise to it, so they are left out.
    """
    codes = rating_codes.where(F.col("audience").isNotNull()).select(F.col("rating").alias("_code"), "audience")
    rows = cur.join(codes, cur.rating == codes._code, "left").select(
        "show_id", "audience", title_tokens(("categories", "type", "flags")).alias("tokens")
    )
    labelled = rows.where(F.col("audience").isNotNull()).select("show_id", "tokens", F.col("audience").alias("label_text"))
    unlabelled = rows.where(F.col("audience").isNull()).select("show_id", "tokens")
    return _classify(labelled, unlabelled, "predicted_audience", reg=0.1)


def genre_tagger(cur: DataFrame, suggestions: int = 3) -> DataFrame:
    """Suggest up to ``suggestions`` categories for titles that list none.

    A multinomial naive Bayes model is trained on (title tokens, category)
    rows of categorised titles - one row per listed category - and each
    untagged title gets its most probable categories with their probability.
    Listed categories are no input: the titles to tag have none.
    """
    parts = tuple(p for p in ALL_PARTS if p != "categories")
    rows = cur.select("show_id", "listed_in", title_tokens(parts).alias("tokens"))
    tagged = rows.where(F.size("listed_in") > 0).select(
        "tokens", F.explode(F.array_distinct("listed_in")).alias("label_text")
    )
    untagged = rows.where(F.coalesce(F.size("listed_in"), F.lit(0)) == 0).select("show_id", "tokens")
    indexer = StringIndexer(inputCol="label_text", outputCol="label")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=TAGGER_FEATURES)
    model = Pipeline(stages=[indexer, tf, NaiveBayes(smoothing=1.0, modelType="multinomial")]).fit(tagged)
    labels = model.stages[0].labels
    scored = model.transform(untagged.withColumn("label_text", F.lit(labels[0])))
    probs = scored.select("show_id", F.posexplode(vector_to_array("probability")).alias("idx", "score"))
    w = Window.partitionBy("show_id").orderBy(F.desc("score"), F.asc("idx"))
    top = probs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= suggestions)
    names = F.array(*[F.lit(x) for x in labels])
    return top.select("show_id", names[F.col("idx")].alias("category"), "score", F.col("rank").cast("int"))


def title_clusters(cur: DataFrame, k: int = 12, seed: int = 5) -> DataFrame:
    """Cluster titles by categories, countries and people with k-means on normalised hashed token counts."""
    tokens = F.concat(_tagged("listed_in", "g:"), _tagged("country", "c:"), _tagged("director", "p:"), _tagged("cast", "p:"))
    rows = cur.select("show_id", tokens.alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    norm = Normalizer(inputCol="tf", outputCol="features", p=2.0)
    km = KMeans(k=k, seed=seed, maxIter=MAX_STEPS, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[tf, norm, km]).fit(rows)
    return model.transform(rows).select("show_id", F.col("cluster").cast("int"))
