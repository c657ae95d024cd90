"""Learned jobs: held-out accuracy, planted near-duplicates, output sanity."""

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from missive.operators import topics
from missive.operators.duplicates import min_hashes, near_duplicate_groups
from missive.operators.labels import resolve_labels
from missive.operators.models import kmeans_clusters, topic_mixtures
from missive.operators.models import reply_prediction as predict_replies
from missive.plans.models import mail_kmeans, mail_topic_classifier, mail_topic_model, reply_prediction

SCHEMA = ("message_id string, sent_at string, sender string, subject string, body string, "
          "reply_to string, list_id long, archived_at timestamp_ntz")


def test_topic_classifier_cross_fitted_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = mail_topic_classifier(spark, tables).checkpoint()
    mails = spark.read.parquet(os.path.join(tables, "mail_archive.parquet"))
    assert out.count() == mails.select("message_id").distinct().count()
    assert {r[0] for r in out.select("category").distinct().collect()} <= {
        "bug", "release", "question", "vote", "design", "build"}
    truth = (resolve_labels(spark.read.parquet(os.path.join(tables, "mail_labels.parquet")))
             .where(F.col("category").isNotNull())
             .join(mails.select("message_id").distinct(), "message_id", "left_semi"))
    scored = out.where("labelled").join(truth.select("message_id", F.col("category").alias("t")),
                                        "message_id")
    assert scored.count() == truth.count()
    accuracy = scored.select(F.avg((F.col("category") == F.col("t")).cast("double"))).first()[0]
    assert accuracy >= 0.8


def test_near_duplicates_found_and_distinct_texts_apart(spark):
    # Made-up mails: three copies of one text with a word changed each, two
    # unrelated texts, and an empty body.
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    base = [rnd.choice(vocab) for _ in range(120)]
    rows = []
    for i in range(3):
        words = list(base)
        words[10 + 30 * i] = "changed"
        rows.append((f"dup{i}", " ".join(words)))
    rows += [("other1", " ".join(rnd.choice(vocab) for _ in range(120))),
             ("other2", " ".join(rnd.choice(vocab) for _ in range(120))), ("empty", "")]
    t = dt.datetime(2015, 1, 1)
    df = spark.createDataFrame([(m, "2015-01-01", "a@x", "s", b, "null", 101, t) for m, b in rows],
                               SCHEMA)
    got = {r.message_id: (r.group_id, r.group_size) for r in near_duplicate_groups(df).collect()}
    assert got == {f"dup{i}": ("dup0", 3) for i in range(3)}


def test_signatures_are_the_smallest_seeded_hashes(spark):
    rnd = random.Random(4)
    sets = spark.createDataFrame([(f"m{i}", [rnd.randrange(-2**63, 2**63) for _ in range(1 + i % 9)]) for i in range(600)],
                                 "message_id string, g array<long>")
    seeded = sets.select("message_id", F.array(*[F.array_min(F.transform("g", lambda h: F.xxhash64(F.lit(seed), h))) for seed in range(7)]).alias("sig"))
    assert min_hashes(sets, 7).exceptAll(seeded).isEmpty() and min_hashes(sets, 7).count() == 600


@pytest.mark.parametrize("job", [mail_kmeans, mail_topic_model])
def test_one_row_per_mail_with_terms(spark, small, job):
    out = job(spark, small)
    assert out.count() == out.select("message_id").distinct().count() > 0


def test_topic_mixtures_sum_to_one(spark, small):
    sums = mail_topic_model(spark, small).where(F.col("topic_mixture").isNotNull()).select(
        F.aggregate("topic_mixture", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-6).count() == 0


def test_reply_prediction_probabilities(spark, small):
    out = reply_prediction(spark, small)
    assert out.where((F.col("p_reply") < 0) | (F.col("p_reply") > 1)).count() == 0
    assert out.count() == out.select("message_id").distinct().count() > 0


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up thread starts on three subjects with words of their own; those on the first get replies."""
    rnd = random.Random(11)
    t = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(240):
        topic = i % 3
        body = " ".join(f"{'abc'[topic]}word{rnd.randrange(30)}" for _ in range(40))
        rows.append((f"m{i}", "2015-01-01", f"u{i % 7}@x", "s", body, "null", 101, t))
        if topic == 0:
            rows.append((f"r{i}", "2015-01-02", "v@x", "s", "", f"m{i}", 101, t))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("fit, column", [(kmeans_clusters, "cluster"), (topic_mixtures, "top_topic")])
def test_planted_topics_are_told_apart(planted, fit, column):
    groups = {}
    for row in fit(planted, k=3).where("message_id LIKE 'm%'").collect():
        groups.setdefault(row[column], []).append(int(row.message_id[1:]) % 3)
    assert sum(map(len, groups.values())) == 240 and len(groups) == 3
    assert sum(max(map(own.count, range(3))) for own in groups.values()) >= 0.9 * 240


def test_clusters_read_the_texts_once(planted):
    plan = kmeans_clusters(planted, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "term-counts" in plan and "body" not in plan


def test_topics_read_the_texts_once(planted):
    plan = topic_mixtures(planted, k=3, max_iter=1)._jdf.queryExecution().executedPlan().toString()
    assert "mail-terms" in plan and "body" not in plan


def test_long_texts_are_worked_on_in_pieces(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"terms": [[1] * 5, [2], [3] * 90, [4, 5]]})
    monkeypatch.setattr(topics, "PIECE_TERMS", 10)
    pieces = [(terms.tolist(), sizes.tolist()) for _, terms, sizes in topics._pieces(batch)]
    assert sum((terms for terms, _ in pieces), []) == [1] * 5 + [2] + [3] * 90 + [4, 5]
    assert len(pieces) > 1 and sum((sizes for _, sizes in pieces), []) == [5, 1, 90, 2]


def test_reply_prediction_beats_the_base_rate(planted):
    starts = [r for r in predict_replies(planted).collect() if r.message_id.startswith("m")]
    assert len(starts) == 240 and sum(r.answered for r in starts) == 80
    assert sum(r.predicted == r.answered for r in starts) >= 0.9 * 240


def test_topics_of_mails_without_terms_are_even(planted):
    assert topic_mixtures(planted.limit(0)).count() == 0
    blank = topic_mixtures(planted.where("body = ''"), k=4).collect()
    assert len(blank) == 80 and all(r.topic_mixture == [0.25] * 4 for r in blank)
