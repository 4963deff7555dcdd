"""Text work on portal notices: missing categories and keyword search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlake.functions.text import tidy, trim_space

# Words of the learned categories are hashed to this many features.
WORD_FEATURES = 1 << 16
# Share of the categorised notices that is held out to measure the accuracy.
HELD_OUT = 5


def words(text: Column) -> Column:
    """The longest runs of letters and digits of any script, in lower case; null has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(runs, F.lower)


def _evidence(notices: DataFrame) -> DataFrame:
    """Notices with their trimmed category and the words that tell it.

    Pairs of neighbouring words in the title count as words of their own: "water meters" says
    more than both do apart.
    """
    title = words(F.col("title"))
    pairs = F.zip_with(title, F.slice(title, 2, F.greatest(F.size(title), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    given = trim_space(F.col("category_raw"))
    return notices.withColumns({
        "_given": F.when(given != "", given),
        "_words": F.concat(title, pairs, words(F.col("description")))})


@dataclass
class CategoryModel:
    """A word model of the categories and its accuracy on held-out notices (null if none)."""
    model: PipelineModel
    accuracy: float | None


def _fit(labelled: DataFrame) -> PipelineModel:
    labels = StringIndexer(inputCol="_given", outputCol="_label").fit(labelled)
    hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=WORD_FEATURES)
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_class",
                       smoothing=0.1)
    names = IndexToString(inputCol="_class", outputCol="_predicted", labels=labels.labels)
    model = bayes.fit(hashed.transform(labels.transform(labelled)))
    return PipelineModel([hashed, model, names])


def learn_categories(notices: DataFrame) -> CategoryModel | None:
    """Learn categories from the notices that have one; None if no notice has."""
    labelled = _evidence(notices).where(F.col("_given").isNotNull()).select(
        "_given", "_words", (F.pmod(F.xxhash64("notice_id"), F.lit(HELD_OUT)) == 0).alias("_test"))
    if labelled.isEmpty():
        return None
    accuracy = None
    if not labelled.where(~F.col("_test")).isEmpty():
        scored = _fit(labelled.where(~F.col("_test"))).transform(labelled.where("_test"))
        accuracy = scored.agg(F.avg((F.col("_predicted") == F.col("_given")).cast("int"))).first()[0]
    return CategoryModel(_fit(labelled), accuracy)


def fill_categories(notices: DataFrame, learned: CategoryModel | None) -> DataFrame:
    """Every notice with its own category, or the predicted one where it has none."""
    rows = _evidence(notices)
    rows = (rows.withColumn("_predicted", F.lit(None).cast("string")) if learned is None
            else learned.model.transform(rows))
    return rows.select("notice_id", "source_system", "opportunity_id",
                       F.coalesce("_given", "_predicted").alias("category"),
                       F.col("_given").isNull().alias("is_predicted"))


def keyword_index(notices: DataFrame) -> DataFrame:
    """One row per word and notice: ``tf`` occurrences in a notice of ``length`` words.

    Notices without a word keep one row with a null word, so that they count in averages.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    per_notice = notices.select("notice_id", words(text).alias("words"))
    return per_notice.select(
        "notice_id", F.size("words").alias("length"), F.explode_outer("words").alias("word"),
    ).groupBy("word", "notice_id", "length").agg(F.count("word").alias("tf"))


def write_keyword_index(notices: DataFrame, path: str) -> None:
    """Write the index in word order, so that a search reads only the files of its words."""
    keyword_index(notices).repartitionByRange("word", "notice_id").sortWithinPartitions(
        "word", "notice_id").write.parquet(path)


def search(index: DataFrame, notices: DataFrame, search_texts: list[str], best: int = 10,
           ) -> DataFrame:
    """The ``best`` notices for each search text by BM25 (k1 = 1.2, b = 0.75).

    Only the searched words are read from the index; each task keeps its own best rows
    before they meet.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(t,) for t in search_texts], "search_text string").select(
        "search_text", F.explode(F.array_distinct(words(F.col("search_text")))).alias("word"))
    searched = [r.word for r in asked.select("word").distinct().collect()]
    size = notices.agg(F.count(F.lit(1))).first()[0]
    total = index.agg(F.sum("tf")).first()[0]
    found = index.where(F.col("word").isin(searched))
    held_by = found.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weight = F.log(1 + (size - F.col("df") + 0.5) / (F.col("df") + 0.5))
    average = (total or 1) / max(size, 1)
    spread = 1.2 * (0.25 + 0.75 * F.col("length") / average)
    # A word's weight goes to the few search texts first, then to the notices holding it.
    weighted = asked.join(held_by, "word").select("search_text", "word", weight.alias("weight"))
    scores = found.join(F.broadcast(weighted), "word").groupBy("search_text", "notice_id").agg(
        F.sum(F.col("weight") * 2.2 * F.col("tf") / (F.col("tf") + spread)).alias("score"))
    ranked = Window.partitionBy("search_text").orderBy(F.desc("score"), "notice_id")
    top = scores.where("score > 0").withColumn("position", F.row_number().over(ranked)).where(
        F.col("position") <= best)
    return notices.join(F.broadcast(top), "notice_id").select(
        "search_text", "position", "notice_id", "source_system", "title", "score")


def link_to_buyers(notices: DataFrame, buyers: DataFrame) -> DataFrame:
    """Each notice with the registered buyer that its free-text buyer name stands for.

    Names are compared without regard to case and stray white space. ``match`` is 'full' for a
    registered name, else 'shortened' if a registered name goes on after it with another word,
    else 'none'. The buyer is given only if no other one fits (``candidates`` is 1). Every
    beginning of a registered name is a key of its own, so one join on equal names finds both.
    """
    name = F.lower(tidy(F.col("buyer_name")))
    registered = buyers.where(F.col("buyer_id").isNotNull()).select(
        "source_system", "buyer_id", name.alias("name")).where("name <> ''").distinct()
    parts = F.split("name", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        F.array_join(F.slice(parts, 1, n), " ").alias("name"), (n < F.size(parts)).alias("shortened")))
    keys = registered.select("source_system", "buyer_id", F.explode(beginnings).alias("k")).select(
        "k.*", F.struct("source_system", "buyer_id").alias("buyer")).distinct()
    known = keys.groupBy("name", "shortened").agg(F.count("*").alias("n"), F.min("buyer").alias("buyer"))
    known = known.groupBy("name").agg(F.min(F.struct("shortened", "n", "buyer")).alias("best"))
    buyer = lambda field: F.when(F.col("best.n") == 1, F.col(f"best.buyer.{field}"))
    return notices.select("notice_id", "source_system", name.alias("name")).join(known, "name", "left").select(
        "notice_id", "source_system",
        F.when(F.col("best").isNull(), "none").when(F.col("best.shortened"), "shortened")
        .otherwise("full").alias("match"),
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("candidates"),
        buyer("source_system").alias("buyer_source"), buyer("buyer_id").alias("buyer_id"))
