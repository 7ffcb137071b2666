"""Toxicity by a classifier chain over the words of a text.

Categories are predicted one after the other. Each has a sparse linear model
over the words present in the text and over the probabilities of the
categories before it. While training, those probabilities come from models
that haven't seen the row (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from statistics import NormalDist

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, stored

#: Labelled documents learned from, chosen by a hash of doc_id.
TRAINING_ROWS = 20_000
#: Words known to the models: the most frequent ones found in at least so many training texts, or one in a thousand.
VOCABULARY, MIN_TEXTS = 65_536, 5
FOLDS = 3
#: Letters of a stem, which catches inflected words.
STEM = 5
#: Chance that any word passes as telling without being so.
CHANCE = 0.01
TOXIC_FROM = 0.5


def _words(df: DataFrame, text: str, out: str) -> DataFrame:
    """The text's words in lower case, and their stems (first letters) marked by a star."""
    plain = free_name(df, "plain")
    split = RegexTokenizer(inputCol=plain, outputCol=out, pattern=r"[^\p{L}]+", gaps=True)
    df = split.transform(df.withColumn(plain, F.coalesce(text, F.lit("")))).drop(plain)
    stems = F.transform(F.array_distinct(out), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return df.withColumn(out, F.concat(out, stems))


def _probability(model, df: DataFrame, out: str) -> DataFrame:
    """Adds the model's probability; a constant where there was nothing to tell labels apart."""
    if isinstance(model, float):
        return df.withColumn(out, F.lit(model))
    return model.transform(df).withColumn(out, vector_to_array(f"{out}_p")[1]).drop(*[f"{out}_{x}" for x in ("own", "in", "p", "raw", "y")])


def _goes_with(n: int, positive: int, texts: int, both: int) -> float:
    """Pearson's chi-square of a word and a label: n rows, `positive` with the label, `texts` with the word, `both` with both."""
    spread = positive * (n - positive) * texts * (n - texts)
    return n * (n * both - positive * texts) ** 2 / spread if spread else 0.0


def _telling_words(rows: DataFrame, vocabulary: list[str], labels: list[str]) -> dict[tuple[str, int | None], list[int]]:
    """Positions of the words that go with a label beyond chance, by label and left-out fold (None: all rows).

    One pass counts each word by fold and label; at most the vocabulary's counts reach the driver.
    """
    names = [(y, f) for y in labels for f in range(FOLDS)]
    counts = [c for k, (y, f) in enumerate(names) for own in [F.when(F.col("fold") == f, F.col(y))]
              for c in (F.count(own).alias(f"n{k}"), F.coalesce(F.sum(own), F.lit(0.0)).cast("long").alias(f"p{k}"))]
    known = rows.sparkSession.createDataFrame([(w, i) for i, w in enumerate(vocabulary)], "word string, at int")
    total = rows.agg(*counts).first()
    words = (rows.select("fold", *labels, F.explode(F.array_distinct("words")).alias("word"))
             .join(F.broadcast(known), "word").groupBy("at").agg(*counts).orderBy("at").collect())
    # Testing many words at once, each must be that much less likely by chance.
    least = NormalDist().inv_cdf(CHANCE / len(vocabulary) / 2) ** 2
    out = {}
    for y in labels:
        for left_out in (None, *range(FOLDS)):
            used = [k for k, (label, f) in enumerate(names) if label == y and f != left_out]
            n, positive = (sum(total[f"{c}{k}"] for k in used) for c in "np")
            out[y, left_out] = [w["at"] for w in words if _goes_with(n, positive, *(sum(w[f"{c}{k}"] for k in used) for c in "np")) > least]
    return out


def _fit(rows: DataFrame, label: str, telling: list[int], before: list[str], out: str):
    """Logistic regression over the words at the positions `telling`, and the columns `before`."""
    rows = rows.where(F.col(label).isNotNull())
    mean = rows.agg(F.mean(label)).first()[0]
    if mean in (None, 0.0, 1.0) or not telling and not before:
        return float(mean or 0)
    own = [VectorSlicer(inputCol="features", outputCol=f"{out}_own", indices=telling)] if telling else []
    joined = VectorAssembler(inputCols=[*[f"{out}_own" for _ in own], *before], outputCol=f"{out}_in")
    regression = LogisticRegression(featuresCol=f"{out}_in", labelCol=label, probabilityCol=f"{out}_p", rawPredictionCol=f"{out}_raw",
                                    predictionCol=f"{out}_y", regParam=1e-4, standardization=False, maxIter=40)
    return Pipeline(stages=[*own, joined, regression]).fit(rows)


@dataclass
class ChainModel:
    vectors: object = None
    #: (category, model) in the order of prediction.
    links: list[tuple[str, object]] = field(default_factory=list)

    def score(self, docs: DataFrame, out: str) -> DataFrame:
        """The table with a column `out`: a struct of one probability per category."""
        if self.vectors is None:
            return docs.withColumn(out, F.struct(*[F.lit(0.0).alias(c) for c, _ in self.links]))
        # Everything else travels in one column, so no name can clash.
        df = self.vectors.transform(_words(docs.select(F.struct("*").alias("row")), "row.text", "words")).drop("words")
        for k, (_, model) in enumerate(self.links):
            df = _probability(model, df, f"p{k}")
        scores = F.struct(*[F.col(f"p{k}").alias(c) for k, (c, _) in enumerate(self.links)])
        return df.select("row", scores.alias("scores")).select("row.*", F.col("scores").alias(out))


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column]) -> ChainModel:
    """Learn `categories`, an ordered dict of names and 0/1 columns of `labels` (null: unknown)."""
    named = {f"y{k}": c.cast("double") for k, c in enumerate(categories.values())}
    chosen = (labels.where("doc_id is not null").select("doc_id", *[c.alias(n) for n, c in named.items()])
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS))
    rows = _words(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "words").drop("text")
    rows = stored(rows, "labelled")
    model = ChainModel(None, [(c, 0.0) for c in categories])
    n = rows.count()
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=max(MIN_TEXTS, n // 1000), binary=True)
    if not n:
        return model
    try:
        model.vectors = counter.fit(rows)
    except Exception as error:
        if "vocabulary" not in str(error).lower():
            raise
        return model  # no word is frequent enough to learn from
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)))
    telling = _telling_words(rows, model.vectors.vocabulary, list(named))
    rows = stored(model.vectors.transform(rows).drop("words"), "features")
    for k, name in enumerate(categories):
        label, out, before = f"y{k}", f"p{k}", [f"p{j}" for j in range(k)]
        model.links[k] = (name, _fit(rows, label, telling[label, None], before, out))
        if k + 1 < len(categories):
            unseen = [_probability(_fit(rows.where(F.col("fold") != f), label, telling[label, f], before, out), rows.where(F.col("fold") == f), out)
                      for f in range(FOLDS)]
            rows = stored(reduce(DataFrame.unionByName, unseen), "features")
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ChainModel:
    """Chain of the two labelled categories: low quality, then toxic."""
    return train_chain(docs, labels, {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")})


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and the category probabilities of every document judged toxic."""
    scored = toxicity_model(docs, labels).score(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "scores")
    return scored.where(F.col("scores.toxic") >= TOXIC_FROM).select("doc_id", "scores.low_quality", "scores.toxic")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The same table without the documents judged toxic."""
    name = free_name(docs, "scores")
    return toxicity_model(docs, labels).score(docs, name).where(F.col(name)["toxic"] < TOXIC_FROM).drop(name)
