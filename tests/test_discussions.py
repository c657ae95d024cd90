"""Reading order, communities, cores, quotes, alerts and reports on small, made-up archives."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from missive.operators import communities, graph, quotes, reports
from missive.operators.reading_order import reading_order
from missive.streaming import jobs

SCHEMA = ("message_id string, sent_at string, sender string, subject string, body string, reply_to string, "
          "list_id long, archived_at timestamp_ntz")
BEGIN = dt.datetime(2015, 1, 1)


def mail(name, minute, reply_to="null", body="", sender="a@example.org", subject="", list_id=1):
    return (name, "2015-01-01-00:00:00", sender, subject, body, reply_to, list_id, BEGIN + dt.timedelta(minutes=minute))


def test_reading_order_of_deep_and_wide_threads(spark):
    rng = random.Random(1)
    rows = [mail("deep0", 0), mail("wide0", 0), mail("tree0", 0), mail("lost", 0, "unknown"), mail("x", 0, "y"), mail("y", 0, "x")]
    rows += [mail(f"deep{i}", i, f"deep{i - 1}") for i in range(1, 3000)]
    rows += [mail(f"wide{i}", rng.randrange(9999), "wide0") for i in range(1, 3000)]
    rows += [mail(f"tree{i}", rng.randrange(9999), f"tree{rng.randrange(i)}") for i in range(1, 300)]
    below = defaultdict(list)
    for name, *_, parent, _, at in rows:
        below[parent].append((at, name))
    expected = {}
    for root in ("deep0", "wide0", "tree0", "lost"):
        stack, position = [(root, 0)], 0
        while stack:
            name, depth = stack.pop()
            position += 1
            expected[name] = (root, position, depth)
            stack += [(child, depth + 1) for _, child in sorted(below[name], reverse=True)]
    found = reading_order(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.message_id: (r.root_id, r.position, r.depth) for r in found} == expected


def modularity(weights, group):
    total = sum(weights.values())
    degree, inside = Counter(), Counter()
    for (a, b), w in weights.items():
        degree[group[a]] += w
        degree[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in degree)


def greedy_search(weights):
    """Move single nodes, then whole communities, while modularity rises."""
    names = sorted({n for pair in weights for n in pair})
    group = {n: n for n in names}
    while True:
        before = modularity(weights, group)
        for unit in (lambda n: n, lambda n: group[n]):
            moved = True
            while moved:
                moved = False
                for own in sorted({unit(n) for n in names}):
                    members = [n for n in names if unit(n) == own]
                    near = {group[b if a in members else a] for a, b in weights if (a in members) != (b in members)}
                    value, to = max((modularity(weights, group | dict.fromkeys(members, g)), g) for g in near | {group[members[0]]})
                    if value > modularity(weights, group) + 1e-12:
                        group |= dict.fromkeys(members, to)
                        moved = True
        if modularity(weights, group) <= before + 1e-12:
            return modularity(weights, group)


def test_communities_are_as_good_as_a_greedy_search(spark):
    rng = random.Random(4)
    weights = Counter()
    for _ in range(110):
        a = rng.randrange(24)
        b = rng.randrange(24) if rng.random() < 0.2 else a // 6 * 6 + rng.randrange(6)
        if a != b:
            weights[tuple(sorted((f"p{a:02}", f"p{b:02}")))] += 1
    edges = spark.createDataFrame([(a, b, n) for (a, b), n in weights.items()] + [("p00", "p00", 9)], "replier string, author string, n_replies long")
    found = {r.address: r for r in communities.communities(edges).collect()}
    group = {name: r.community_id for name, r in found.items()}
    assert modularity(weights, group) >= 0.9 * greedy_search(weights)
    sizes = Counter(group.values())
    assert all(r.community_size == sizes[r.community_id] and r.community_id <= r.address for r in found.values())


def test_cores_equal_peeling(spark):
    rng = random.Random(3)
    near = defaultdict(set)
    for i in range(160):
        a, b = rng.randrange(12) if i % 2 else 0, rng.randrange(60)
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, k = {n: set(m) for n, m in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        core[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    edges = spark.createDataFrame([(a, b) for a in near for b in near[a] if rng.random() < 0.7 or a < b], "replier long, author long")
    assert {r.address: (r.n_partners, r.core) for r in graph.cores(edges).collect()} == {n: (len(near[n]), core[n]) for n in near}


def test_sources_of_quotes(spark, monkeypatch):
    monkeypatch.setattr(quotes, "RARE", 3)
    rows = [mail("a", 0, body="Hi all,\nthe build fails on the second machine"), mail("b", 1, body="Hi all,\nsomething else entirely")]
    rows += [mail(f"n{i}", 2, body=f"Hi all,\nnumber {i}") for i in range(9)]
    rows += [mail("q", 3, body="> Hi all,\n> the build fails on the sec\nsince when?"),
             mail("r", 4, body="> > the build fails on the sec\n> since when?\nyesterday"), mail("s", 5, body="> never written"), mail("t", 6, body=None)]
    found = {r.message_id: r.source_id for r in quotes.quote_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"q": "a", "r": "q", "s": None}


def test_streams_go_on_after_a_stop(spark, small, tmp_path):
    """Alerts and labels of two runs over files added in between equal those of one run."""
    mails = spark.read.parquet(f"{small}/mail_archive.parquet").orderBy("archived_at")
    middle = mails.agg(F.percentile_approx(F.col("archived_at").cast("timestamp").cast("long"), 0.5)).first()[0]
    early = F.col("archived_at").cast("timestamp").cast("long") <= middle
    tables, model = str(tmp_path / "tables"), str(tmp_path / "model")
    files = spark.read.parquet(f"{small}/archive_files.parquet")
    wanted = jobs.stream_topic_labels(spark, small, model)
    for part, condition in enumerate((early, ~early)):
        mails.where(condition).coalesce(1).write.mode("append").parquet(f"{tables}/mail_archive.parquet")
        files.withColumn("archive_name", F.concat("archive_name", F.lit(str(part)))).write.mode("append").parquet(f"{tables}/archive_files.parquet")
        jobs.unanswered_alerts_job(spark, tables, str(tmp_path / "alerts"), str(tmp_path / "c1")).awaitTermination()
        jobs.topic_labels_job(spark, tables, str(tmp_path / "labels"), str(tmp_path / "c2"), model).awaitTermination()
    alerts = spark.read.parquet(str(tmp_path / "alerts")).drop("batch_id")
    assert Counter(map(tuple, alerts.collect())) == Counter(map(tuple, jobs.stream_unanswered_alerts(spark, small).collect()))
    labels = spark.read.parquet(str(tmp_path / "labels"))
    assert labels.count() == labels.select("archive_name", "record_no").distinct().count() == 2 * wanted.count()
    assert labels.select("record_no", "message_id", "category").distinct().exceptAll(wanted.drop("archive_name").distinct()).isEmpty()


def test_vote_turnout_counts_active_people(spark):
    day = 24 * 60
    rows = [mail("v", 20 * day, subject=" [Vote] Release", sender="p0@x"), mail("v1", 100 * day, "v", sender="p1@x"), mail("v2", 30 * day, "v", sender="p9@x", list_id=2)]
    rows += [mail(f"m{i}", i * day, sender=f"p{i % 40}@x", list_id=1 + i % 2) for i in range(200)]
    active = {r[2] for r in rows if r[6] == 1 and 20 * day <= (r[7] - BEGIN).total_seconds() // 60 < 101 * day}
    found = reports.vote_turnout(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.root_id, r.n_voters) for r in found] == [("v", 2)]
    assert abs(found[0].n_active - len(active)) <= 1


def test_snapshot_changes(spark):
    old = [mail("same", 0), mail("gone", 0), mail("edited", 0, body="old", subject=None)]
    new = [mail("same", 5), mail("same", 5), mail("edited", 0, body=None, subject=""), mail("new", 1)]
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    assert {tuple(r)[:2] for r in reports.snapshot_changes(old, new).collect()} == {("gone", "removed"), ("new", "added"), ("edited", "changed")}
    assert reports.snapshot_changes(new, old).where("change = 'changed'").first().changed_columns == ["subject", "body"]
