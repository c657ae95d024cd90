"""Search phrases, tracker issues, build outages and near duplicates on made-up mails and by brute force."""

import datetime as dt

from pyspark.sql import functions as F

from missive.functions.mail import own_text
from missive.functions.text import words
from missive.operators.builds import build_outages
from missive.operators.duplicates import near_duplicate_groups
from missive.operators.search import issue_discussions, search_mails
from missive.operators.store import latest_versions

SCHEMA = ("message_id string, sent_at string, sender string, subject string, body string, reply_to string, "
          "list_id long, archived_at timestamp")
START = dt.datetime(2015, 1, 1)


def archive(spark, rows):
    """Made-up mails from (id, hours after the start, subject, body)."""
    return spark.createDataFrame([(i, "", "a@example.org", subject, body, "null", 101, START + dt.timedelta(hours=hours))
                                  for i, hours, subject, body in rows], SCHEMA)


def test_outages_last_over_days(spark):
    states = [(0, "F"), (1, "F"), (2, "X"), (3, "X"), (30, "F"), (80, "F"), (81, "X"), (82, "F"), (83, "X"), (84, "F"), (84, "F"), (200, "F")]
    rows = [(f"{n:02}", hours, "s", f"Build #{n} of main {'FAILED' if state == 'F' else 'was fixed'}\nlog") for n, (hours, state) in enumerate(states)]
    rows += [rows[0], ("x", 5, "s", " Build #1 of main FAILED"), ("y", 5, "s", None), ("z", 5, "s", "Build #1 of dev was fixed")]
    found = sorted(((r.broken_at - START).total_seconds() / 3600, r.n_failures, r.duration_s) for r in build_outages(archive(spark, rows)).collect())
    assert found == [(0, 2, 7200), (30, 2, 51 * 3600), (82, 1, 3600), (84, 3, None)]
    assert build_outages(archive(spark, [])).count() == 0


def test_issues_are_whole_names(spark):
    mails = archive(spark, [("a", 0, "ABC-12", "see (ABC-12). and AB_2-3\n> X-1 abc-12 ABC-12-x ABC-012 X-ABC-12 ABC-12b"), ("b", 1, None, "ABC-12"), ("c", 1, None, None)])
    assert sorted((r.issue, r.root_id, r.n_mails) for r in issue_discussions(mails).collect()) == [("ABC-12", "a", 1), ("ABC-12", "b", 1), ("AB_2-3", "a", 1)]
    assert {r.issue for r in issue_discussions(mails, keys=["AB_2"]).collect()} == {"AB_2-3"}


def test_search_ignores_case_order_and_repeats(spark):
    mails = archive(spark, [("a", 0, "A", "broken build"), ("b", 1, "B", "build build"), ("c", 2, "C", "other words"), ("d", 3, None, None)])
    for phrase in ("build broken", "Broken BUILD build"):
        found = search_mails(mails, [phrase, phrase, "the", ""], k=2).orderBy("rank").collect()
        assert [(r.phrase, r.rank, r.message_id, r.subject, r.score) for r in found] == [(phrase, 1, "a", "A", 6.0), (phrase, 2, "b", "B", 4.0)]


def test_near_duplicates_against_brute_force(spark, small):
    mails = spark.read.parquet(f"{small}/mail_archive.parquet")
    # A second copy of each mail with other words in front, from one to many.
    front = F.concat(F.repeat(F.lit("changed words "), F.length("body") % 9), F.lit("changed "), "body")
    mails = mails.unionByName(mails.withColumns({"message_id": F.concat("message_id", F.lit("~")), "body": front}))
    rows = latest_versions(mails, columns=("body",)).select("message_id", words(own_text("body")).alias("w")).where("size(w) > 0").collect()
    sets = {r.message_id: {tuple(r.w[i:i + 3]) for i in range(max(1, len(r.w) - 2))} for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    group = {r.message_id: r.group_id for r in near_duplicate_groups(mails).collect()}
    found = sum(a in group and group[a] == group.get(b) for a, b in links)
    assert links and found >= 0.9 * len(links)
    # Every member has a partner that is similar by its whole text.
    assert set(group) <= {mail for link in links for mail in link}
