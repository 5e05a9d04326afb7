"""Toxicity scores from weak supervision.

Many voters (insult lexicons, patterns, term lists mined from labelled documents, and the
annotators behind known labels) each say toxic or nothing.  A generative model with a hidden true
label estimates how accurate they are and how much they repeat each other, and turns their votes
into posterior labels.  A sparse
linear classifier on word and word-start features, trained on those posteriors, then scores
every document, also where no voter speaks.  Each term of the training documents has a weight
of its own, so words never seen in training leave a score as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.llm.tables import Stage, prepare

# Insults by voter: each list is one voter.
LEXICONS = {
    "intellect": ["idiot", "idiotic", "imbecile", "moron", "stupid", "dumb", "fool", "dummkopf", "estúpido", "imbécile"],
    "worth": ["worthless", "pathetic", "loser", "useless", "nobody", "versager", "inútil", "minable"],
    "filth": ["trash", "scum", "garbage", "vermin", "filth", "abschaum", "basura", "ordure"],
    "disgust": ["disgusting", "revolting", "repulsive", "ekelhaft", "asqueroso", "dégoûtant"],
    "ridicule": ["clown", "joke", "freak", "creep", "payaso", "bouffon"],
    "threat": ["kill", "die", "destroy", "hurt", "stirb", "muere", "crève"],
}
INSULTS = [word for group in LEXICONS.values() for word in group]
PATTERNS = {
    "address": r"(?i)\byou(?:'re| are)? (?:an? |such an? )?(?:" + "|".join(INSULTS) + r")\b",
    "chorus": r"(?is)\b(?:" + "|".join(INSULTS) + r")\b.*\b(?:" + "|".join(INSULTS) + r")\b",
}
MINED_VOTERS = 8
ANNOTATOR_ERRORS = 0.01  # annotators are taken to err at most this often
PENALTY = 0.0001  # on the absolute weights, per mean loss of a document
STARTS = (4, 6)  # lengths of the word starts used as features besides whole words
FIRST_TERMS = 10  # times PENALTY: pull on the loss from which a term is fitted at once


@dataclass
class LabelModel:
    """P(vote | label) of each voter, the prior, and each voter's weight after discounting what it
    shares with others.  ``annotators`` is P(known label is toxic | label)."""

    prior: float
    rates: np.ndarray  # voters x (clean, toxic)
    weights: np.ndarray
    annotators: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of toxic: at first, for each voter that speaks, for each silent one, and for
        a known label (clean, toxic)."""

        def odds(rates: np.ndarray) -> np.ndarray:
            return np.log(rates[..., 1] / rates[..., 0])

        first = float(np.log(self.prior / (1 - self.prior)))
        known = np.array([odds(1 - self.annotators), odds(self.annotators)])
        return first, self.weights * odds(self.rates), self.weights * odds(1 - self.rates), known

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        first, spoken, silent, known = self.evidence()
        told = np.where(np.isnan(labels), 0, np.where(labels == 1, known[1], known[0]))
        return 1 / (1 + np.exp(-(first + votes @ spoken + (1 - votes) @ silent + told)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, passes: int = 50) -> LabelModel:
    """Expectation maximization over vote patterns (rows of 0/1) and how often they occur.

    The true label stays hidden.  ``labels`` is what annotators said, 0 or 1, and NaN where they
    said nothing; they are one more voter, of estimated but high reliability."""
    known = ~np.isnan(labels)
    said = np.where(known, labels, 0)
    share = np.minimum(0.95, 0.05 + 0.45 * votes.sum(axis=1))
    share = np.where(known, 0.1 + 0.8 * said, share)  # only a start, which tells the sides apart
    model = None
    for _ in range(passes):
        mass = np.stack([counts * (1 - share), counts * share])
        total = mass.sum(axis=1)
        rates = ((mass @ votes).T + 0.5 * np.array([0.02, 1.0])) / (total + 1.0)
        rates = np.clip(rates, 1e-5, 1 - 1e-5)
        repeats = np.zeros(votes.shape[1])
        for side in (0, 1):
            centred = votes - rates[:, side]
            covariance = (centred * mass[side][:, None]).T @ centred / (total[side] + 1e-9)
            spread = np.sqrt(np.clip(np.diag(covariance), 1e-9, None))
            overlap = np.clip(covariance / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(overlap, 0)
            repeats += overlap.sum(axis=1) * total[side] / total.sum()
        prior = float(np.clip((total[1] + 1) / (total.sum() + 2), 1e-4, 1 - 1e-4))
        annotators = (mass @ (known * said) + np.array([0.1, 1.9])) / (mass @ known + 2.0)
        annotators = np.clip(annotators, [1e-4, 1 - ANNOTATOR_ERRORS], [ANNOTATOR_ERRORS, 1 - 1e-4])
        model = LabelModel(prior, rates, 1 / (1 + repeats), annotators)
        share = model.posterior(votes, labels)
    return model


def _terms(text: Column) -> Column:
    """Distinct words of a text and the starts of the longer ones."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    starts = [
        F.transform(
            F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))
        )
        for n in STARTS
    ]
    return F.array_distinct(F.concat(words, *starts))


def _mined(sample: DataFrame) -> list[list[str]]:
    """Terms at least ten times likelier in toxic than in clean labelled documents, dealt to
    MINED_VOTERS lists."""
    totals = {r["label"]: r["count"] for r in sample.filter("label IS NOT NULL").groupBy("label").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return []
    rates = (
        sample.filter("label IS NOT NULL")
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .filter((F.col("bad") >= 5) & (F.col("bad") * good >= 10 * bad * (F.col("good") + 1)))
    )
    lists: list[list[str]] = [[] for _ in range(MINED_VOTERS)]
    for row in rates.select("term", F.pmod(F.xxhash64("term"), F.lit(MINED_VOTERS)).alias("voter")).collect():
        lists[row["voter"]].append(row["term"])
    return [terms for terms in lists if terms]


def posterior_labels(sample: DataFrame) -> DataFrame:
    """Add ``posterior``, the label model's probability that a document is toxic, to rows
    with text, terms and label (NULL where unknown)."""

    def has(words: list[str]) -> Column:
        return F.arrays_overlap("terms", F.array(*[F.lit(w) for w in words]))

    ballots = [has(words) for words in LEXICONS.values()]
    ballots += [F.coalesce(F.col("text").rlike(p), F.lit(False)) for p in PATTERNS.values()]
    ballots += [has(terms) for terms in _mined(sample)]
    voted = sample.withColumn("votes", F.array(*[b.cast("int") for b in ballots]))
    patterns = voted.groupBy("votes", "label").count().collect()
    votes = np.array([r["votes"] for r in patterns], dtype=float)
    labels = np.array([np.nan if r["label"] is None else r["label"] for r in patterns], dtype=float)
    model = fit_label_model(votes, np.array([r["count"] for r in patterns], dtype=float), labels)
    first, spoken, silent, known = model.evidence()
    odds = F.lit(first) + F.when(F.col("label") == 1, float(known[1])).when(F.col("label") == 0, float(known[0])).otherwise(0.0)
    for i in range(votes.shape[1]):
        odds = odds + F.when(F.get("votes", F.lit(i)) == 1, float(spoken[i])).otherwise(float(silent[i]))
    return voted.withColumn("posterior", 1 / (1 + F.exp(-odds)))


def train_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> PipelineModel | None:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    Without any labelled document the voters judge as many unlabelled ones.  Returns None
    when there is nothing to learn from.  Repeated labels of a document count once, toxic
    first; labels with a NULL doc_id or toxic are ignored.
    """
    spark = prepare(documents.sparkSession)
    stage = Stage(spark, "toxicity")
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    if known.isEmpty():
        known = documents.select("doc_id", F.lit(None).cast("int").alias("label")).filter("doc_id IS NOT NULL").distinct()
    chosen = stage.write(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = stage.write(
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("label").cast("int"), _terms(F.col("text")).alias("terms"))
    )
    size = sample.count()
    if not size:
        return None
    return _fit_classifier(stage, stage.write(posterior_labels(sample).select("terms", "posterior")), size)


def _fit_classifier(stage: Stage, judged: DataFrame, size: int) -> PipelineModel:
    """Sparse logistic regression of ``posterior`` on all terms.

    Only few of them get a weight, so the driver holds only terms that may: those that pull on the
    mean loss most, then any whose pull exceeds the penalty although its weight is zero.  Once
    there is none, the model is the one that fitting all terms at once gives."""
    sides = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight")),
        )
    )
    mean = judged.agg(F.avg("posterior")).first()[0]
    guessed = judged.select("terms", (F.lit(mean) - F.col("posterior")).alias("error"))
    fitted: list[str] = []
    least = FIRST_TERMS * PENALTY
    model = None
    while True:
        pulls = guessed.select("error", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("error").alias("pull"))
        strong = pulls.filter(F.abs("pull") > least * size).select("term").collect()
        more = sorted({r["term"] for r in strong} - set(fitted))
        if model is not None and not more:
            return model
        fitted += more or [" "]  # a model needs a term; no text has this one
        vectorizer = CountVectorizerModel.from_vocabulary(fitted, inputCol="terms", outputCol="features", binary=True)
        rows = vectorizer.transform(judged).select("features", sides.alias("side")).select("features", "side.*")
        regression = LogisticRegression(
            weightCol="weight", elasticNetParam=1.0, regParam=PENALTY, maxIter=100, standardization=False
        ).fit(stage.write(rows.filter("weight > 0.001")))
        model = PipelineModel([vectorizer, regression])
        guess = F.get(vector_to_array("probability"), F.lit(1))
        guessed = stage.write(model.transform(judged).select("terms", (guess - F.col("posterior")).alias("error")))
        least = 1.05 * PENALTY


def score_toxicity(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher is likelier toxic) to every row, read from its whole
    text alone.  NULL and empty texts get the score of a text without known words; with no
    model every score is 0.  An input column of that name is replaced."""
    if model is None:
        return documents.withColumn("toxicity", F.lit(0.0))
    names = documents.columns
    keep = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    terms = documents.select(keep, _terms(F.col("text")).alias("terms"))
    scored = model.transform(terms)
    return scored.select(
        *[F.col("row")[c].alias(c) for c in names if c != "toxicity"],
        F.get(vector_to_array("probability"), F.lit(1)).alias("toxicity"),
    )
