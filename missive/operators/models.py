"""Learned jobs on mail texts with Spark ML: topics, clusters, reply odds.

Features are built with built-in expressions (the term tokenizer, thread
roots, list ids) and hashed into sparse vectors, so no vocabulary is ever
gathered on the driver.  Predictions for
labelled mails are cross-fitted: the labelled mails are split into folds by
a hash of their id, and each fold is scored by a model trained on the
others, so no mail is scored by a model that saw its own label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import address_of, is_reply, own_text
from missive.functions.stop_words import STOP_WORDS
from missive.functions.text import terms
from missive.operators.labels import resolve_labels
from missive.operators.store import latest_versions
from missive.operators.threads import thread_roots
from missive.operators.topics import fit_topics, mixtures
from missive.session import written

TOPICS = ("bug", "release", "question", "vote", "design", "build")
HASH_FEATURES = 1 << 18


def _kept_terms(text: Column, prefix: str = "") -> Column:
    kept = F.filter(terms(text), lambda t: ~t.isin(list(STOP_WORDS)))
    return F.transform(kept, lambda t: F.concat(F.lit(prefix), t)) if prefix else kept


def mail_tokens(mails: DataFrame) -> DataFrame:
    """Per distinct message id: tokens of its subject, thread root subject, text and list.

    Subject and root-subject tokens carry their own prefixes so that a tag in
    the thread's first subject weighs separately from the same word in a body.
    """
    latest = latest_versions(mails, columns=("subject", "body", "reply_to", "list_id")).checkpoint()
    roots = thread_roots(mails, latest=latest).select("message_id", "root_id")
    root_subjects = latest.select(F.col("message_id").alias("root_id"),
                                  F.col("subject").alias("root_subject"))
    rows = latest.join(roots, "message_id", "left").join(root_subjects, "root_id", "left")
    tokens = F.concat(
        _kept_terms(F.coalesce("subject", F.lit("")), "s_"),
        _kept_terms(F.coalesce("root_subject", F.lit("")), "r_"),
        _kept_terms(own_text("body")),
        F.array(F.concat(F.lit("list_"), F.col("list_id").cast("string"))))
    return rows.select("message_id", tokens.alias("tokens"))


def _fold(column: str, k: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(k))


def topic_classifier(mails: DataFrame, labels: DataFrame, folds: int = 5,
                     model_path: str | None = None) -> DataFrame:
    """A topic for every mail; labelled mails scored by cross-fitted models.

    Training labels are the resolved (majority, non-tied) labels of mails in
    the archive whose category is one of the known topics.  The model fitted
    on all labels scores the unlabelled mails and is saved to ``model_path``.
    """
    # Both tables are read by every fold; checkpointing them once keeps the
    # folds from recomputing thread roots and label resolution.
    tokens = mail_tokens(mails).checkpoint()
    resolved = (resolve_labels(labels).where(F.col("category").isin(list(TOPICS)))
                .select("message_id", F.col("category").alias("label_text")))
    labelled = (tokens.join(resolved, "message_id", "inner")
                .withColumn("fold", _fold("message_id", folds)).checkpoint())
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    # Multinomial naive Bayes over hashed token counts: one pass over the
    # training data per fit, which keeps the cross-fitting cheap.
    stages = [indexer,
              HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
              NaiveBayes(modelType="multinomial", smoothing=0.5)]
    pipeline = Pipeline(stages=stages)

    def fit_predict(train: DataFrame, score: DataFrame) -> DataFrame:
        model = pipeline.fit(train)
        names = IndexToString(inputCol="prediction", outputCol="category",
                              labels=model.stages[0].labels)
        return names.transform(model.transform(score)), model

    parts = []
    for k in range(folds):
        scored, _ = fit_predict(labelled.where(F.col("fold") != k),
                                labelled.where(F.col("fold") == k).drop("label_text"))
        parts.append(scored.select("message_id", "category").checkpoint())
    unlabelled = tokens.join(resolved, "message_id", "left_anti")
    scored, full = fit_predict(labelled, unlabelled)
    if model_path:
        full.write().overwrite().save(model_path)
    result = scored.select("message_id", "category", F.lit(False).alias("labelled"))
    for part in parts:
        result = result.unionByName(part.withColumn("labelled", F.lit(True)))
    return result


def record_tokens(records: DataFrame) -> DataFrame:
    """``records`` with tokens of a mail's own subject, text and list, for jobs that see one mail at a time."""
    tokens = F.concat(_kept_terms(F.coalesce("subject", F.lit("")), "s_"), _kept_terms(own_text("body")),
                      F.array(F.concat(F.lit("list_"), F.coalesce(F.col("list_id").cast("string"), F.lit("")))))
    return records.withColumn("tokens", tokens)


def fit_record_labeller(mails: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Learn topics from the labelled mails, by what each mail holds itself, and save the model."""
    wanted = resolve_labels(labels).select("message_id", (F.array_position(F.array(*map(F.lit, TOPICS)), F.col("category")) - 1)
                                           .cast("double").alias("label")).where("label >= 0")
    rows = record_tokens(latest_versions(mails, columns=("subject", "body", "list_id"))).join(wanted, "message_id").select("tokens", "label").checkpoint()
    if rows.isEmpty():
        raise ValueError("no labelled mail to learn topics from")
    stages = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
              NaiveBayes(modelType="multinomial", smoothing=0.5)]
    Pipeline(stages=stages).fit(rows).write().overwrite().save(model_path)


def label_records(records: DataFrame, model: PipelineModel) -> DataFrame:
    """``records`` with the ``category`` that a model of :func:`fit_record_labeller` gives each."""
    category = F.element_at(F.array(*map(F.lit, TOPICS)), F.col("prediction").cast("int") + 1)
    return model.transform(record_tokens(records)).select(*records.columns, category.alias("category"))


def load_topic_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def kmeans_clusters(mails: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster distinct mails by their L2-normalised TF-IDF vectors.

    Mails without terms are left out.  Returns message_id and cluster.
    """
    latest = latest_versions(mails, columns=("body",))
    docs = (latest.select("message_id", _kept_terms(own_text("body")).alias("tokens"))
            .where(F.size("tokens") > 0))
    # Written, as every fit and the final scoring read them again.
    counts = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES).transform(docs)
    counts = written(counts.select("message_id", "tf"), "term-counts")
    # Each round sums up dense centres for every partition, so there are only a few for each core.
    counts = counts.coalesce(4 * counts.sparkSession.sparkContext.defaultParallelism)
    stages = [IDF(inputCol="tf", outputCol="tfidf"),
              Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
              KMeans(k=k, seed=seed, maxIter=30, distanceMeasure="cosine",
                     predictionCol="cluster")]
    model = Pipeline(stages=stages).fit(counts)
    return model.transform(counts).select("message_id", F.col("cluster").cast("int").alias("cluster"))


def topic_mixtures(mails: DataFrame, k: int = 6, features: int = HASH_FEATURES, seed: int = 7,
                   max_iter: int = 20) -> DataFrame:
    """Latent topics (LDA) over mail texts; each mail's topic mixture.

    Terms are hashed into ``features`` columns, so that all of them count, and
    every round learns from all mails.  A mail without terms has no evidence
    for any topic and gets an even mixture.
    """
    latest = latest_versions(mails, columns=("body",))
    columns = F.transform(_kept_terms(own_text("body")), lambda t: F.pmod(F.hash(t), F.lit(features)))
    # Written, as every round and the final scoring read them again.
    docs = written(latest.select("message_id", F.coalesce(columns, F.array().cast("array<int>")).alias("terms")), "mail-terms")
    scored = docs.where(F.size("terms") == 0).select("message_id", F.array(*[F.lit(1.0 / k)] * k).alias("topic_mixture"))
    texts = docs.where(F.size("terms") > 0)
    if not texts.isEmpty():
        # Each round sums up all terms of a partition, so there are only a few for each core.
        texts = texts.coalesce(4 * texts.sparkSession.sparkContext.defaultParallelism)
        scored = scored.unionByName(mixtures(texts, fit_topics(texts, k, features, seed, max_iter)))
    return scored.select("message_id", "topic_mixture",
                         F.array_position("topic_mixture", F.array_max("topic_mixture"))
                         .cast("int").alias("top_topic"))


def reply_prediction(mails: DataFrame, folds: int = 5) -> DataFrame:
    """Probability that a thread start gets a reply, cross-fitted per start.

    Features: subject and text terms, the sender address and the list.  The
    outcome is whether any archive row replies to the start.
    """
    latest = latest_versions(mails, columns=("subject", "body", "sender", "reply_to", "list_id"))
    starts = latest.where(~is_reply("reply_to"))
    answered = (mails.select(F.col("reply_to").alias("message_id")).distinct()
                .withColumn("answered", F.lit(True)))
    tokens = F.concat(
        _kept_terms(F.coalesce("subject", F.lit("")), "s_"),
        _kept_terms(own_text("body")),
        F.array(F.concat(F.lit("from_"), address_of("sender")),
                F.concat(F.lit("list_"), F.col("list_id").cast("string"))))
    data = (starts.join(answered, "message_id", "left")
            .select("message_id", tokens.alias("tokens"),
                    F.coalesce("answered", F.lit(False)).alias("answered"))
            .withColumn("label", F.col("answered").cast("double"))
            .withColumn("fold", _fold("message_id", folds))
            .checkpoint())
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=20, regParam=0.01)])
    result = None
    for k in range(folds):
        model = pipeline.fit(data.where(F.col("fold") != k))
        scored = model.transform(data.where(F.col("fold") == k)).select(
            "message_id", vector_to_array("probability")[1].alias("p_reply"), "answered")
        scored = scored.checkpoint()
        result = scored if result is None else result.unionByName(scored)
    return result.select("message_id", "p_reply", (F.col("p_reply") >= 0.5).alias("predicted"),
                         "answered")
