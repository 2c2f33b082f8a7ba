"""Predict whether an article event will be judged relevant from its articles' titles.

A Bernoulli naive Bayes model written as Spark aggregations and joins:

1. Titles of the distinct articles are lower-cased and split into words
   (letter and digit runs) and pairs of neighbouring words, and every token
   is hashed into one of 2**18 features.  The feature space is therefore
   bounded, whatever the vocabulary.
2. An event's features are the distinct (event, feature) pairs of its
   articles: a grouped aggregate, never a list of titles per event, so an
   event with very many articles costs no more than its distinct features.
3. Training counts, per feature, the labelled events of each class that
   contain it, and turns the counts into smoothed log-likelihood ratios.
4. Scoring sums the ratios of an event's features plus the prior log-odds
   and maps the sum through the logistic function.

The weight table has at most 2**18 rows, so it is broadcast to the scoring
join by construction; a common token therefore never becomes a hot shuffle
key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
SMOOTHING = 1.0


def title_tokens(col: str | Column) -> Column:
    """Array of a title's unigrams and bigrams.

    Lower-cased runs of letters and digits longer than one character are the
    words; each pair of neighbouring words is a bigram.  Built from regular
    expressions and split, so the expression stays in generated code.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))
    # Drop one-character words, then tidy the spaces they leave.
    words_only = F.trim(F.regexp_replace(F.regexp_replace(spaced, r"(?<=^| )[\p{L}\p{N}](?= |$)", ""), " +", " "))
    unigrams = F.split(words_only, " ")
    bigrams = F.regexp_extract_all(words_only, F.lit(r"(?<=^| )(?=(\S+ \S+))"), 1)
    return F.concat(unigrams, bigrams)


def event_features(articles: DataFrame, n_features: int = FEATURES) -> DataFrame:
    """Distinct (event_id, feature) pairs over the titled articles of each event."""
    titled = articles.where(F.col("article_event_id").isNotNull() & F.col("title").isNotNull())
    # Copies of an article are identical, so a distinct over these columns keeps one of each.
    unique = titled.select("id", "article_event_id", "title").distinct()
    tokens = unique.select(F.col("article_event_id").alias("event_id"), F.explode(title_tokens("title")).alias("t"))
    hashed = tokens.where(F.col("t") != "").select(
        "event_id", F.pmod(F.xxhash64("t"), F.lit(n_features)).alias("feature"))
    return hashed.distinct()


def train_weights(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Per-feature log-likelihood ratios and the prior log-odds.

    `labels` is (event_id, label) with a boolean label.  Only events that
    have at least one feature are counted in the class totals.
    """
    labelled = features.join(labels, "event_id")
    per_class = labelled.groupBy("feature").agg(
        F.count_if(F.col("label")).alias("pos"), F.count_if(~F.col("label")).alias("neg"))
    totals = labels.join(features.select("event_id").distinct(), "event_id").agg(
        F.count_if(F.col("label")).alias("pos"), F.count_if(~F.col("label")).alias("neg")).first()
    n_pos, n_neg = int(totals["pos"] or 0), int(totals["neg"] or 0)
    a = SMOOTHING
    weights = per_class.select(
        "feature",
        (F.log((F.col("pos") + a) / F.lit(n_pos + 2 * a)) - F.log((F.col("neg") + a) / F.lit(n_neg + 2 * a))
         ).alias("weight"),
    )
    prior = math.log((n_pos + a) / (n_neg + a))
    return weights, prior


def score_events(features: DataFrame, weights: DataFrame, prior: float) -> DataFrame:
    """(event_id, p_relevant): logistic of prior + summed feature weights."""
    joined = features.join(F.broadcast(weights), "feature", "left")
    summed = joined.groupBy("event_id").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("_logit"))
    return summed.select("event_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_logit") + F.lit(prior))))
                                      ).alias("p_relevant"))


def relevance_title_model(events: DataFrame, articles: DataFrame, holdout_modulus: int = 5,
                          n_features: int = FEATURES) -> DataFrame:
    """(id, p_relevant, is_relevant) for every event with at least one titled article.

    Events whose id is divisible by `holdout_modulus` are held out of
    training so that the scores on them measure the model; NULL verdicts are
    never used as labels.
    """
    # Features feed training, the class totals and scoring: materialise them
    # once in the shared checkpoint folder instead of recomputing them.
    from newsfunnel.session import shared_dir

    shared_dir(articles.sparkSession)
    features = event_features(articles, n_features).checkpoint(eager=True)
    labels = events.where(F.col("is_relevant").isNotNull() & (F.col("id") % holdout_modulus != 0)).select(
        F.col("id").alias("event_id"), F.col("is_relevant").alias("label"))
    weights, prior = train_weights(features, labels)
    scored = score_events(features, weights, prior)
    # Events whose titles yield no token are still scored, at the prior.
    titled = articles.where(F.col("article_event_id").isNotNull() & F.col("title").isNotNull()).select(
        F.col("article_event_id").alias("event_id")).distinct()
    prior_p = 1.0 / (1.0 + math.exp(-prior))
    all_scored = titled.join(scored, "event_id", "left").select(
        "event_id", F.coalesce("p_relevant", F.lit(prior_p)).alias("p_relevant"))
    return all_scored.join(events.select(F.col("id").alias("event_id"), "is_relevant"), "event_id").select(
        F.col("event_id").alias("id"), "p_relevant", "is_relevant")
