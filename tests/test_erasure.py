"""Erasing people, against a plain-Python version; the mails of the first test are made up."""

import re
from collections import Counter

import pytest

from missive.operators.erasure import erase_people
from missive.operators.people import sender_identities
from missive.operators.store import store_rows
from missive.sources.tables import MAIL_COLUMNS, read_table

RUN = r"""[^\x00-\x20<>()\[\]{}"',;:]+"""


def addresses(text):
    cores = (run.strip(".") for run in re.findall(RUN, text or ""))
    return {core.lower() for core in cores if "@" in core[1:-1]}


def plainly_erased(rows, latest, senders):
    erased = {r.message_id for r in rows if r.sender in senders}
    gone = set().union(*(addresses(sender) for sender in senders))
    parents = {r.message_id: r.reply_to for r in latest}

    def is_below(parent):
        seen = set()
        while parent not in (None, "null") and parent not in seen:
            if parent in erased:
                return True
            seen.add(parent)
            parent = parents.get(parent)
        return False

    def clean(text):
        def new(run):
            core = run[0].strip(".")
            return run[0].replace(core, "[erased]") if "@" in core[1:-1] and core.lower() in gone else run[0]
        return text if text is None else re.sub(RUN, new, text)

    for r in rows:
        if r.message_id not in erased:
            body = r.body
            if body is not None and is_below(r.reply_to):
                body = "\n".join(line for line in body.split("\n") if not (line.startswith(">") or line.endswith("wrote:")))
            yield (r.message_id, r.sent_at, clean(r.sender), clean(r.subject), clean(body), r.reply_to, r.list_id, r.archived_at)


def check(mails, condition):
    people = sender_identities(mails).where(condition)
    senders = {r.sender for r in people.collect()}
    out = erase_people(mails, people.select("person_id"))
    assert out.columns == list(MAIL_COLUMNS)
    want = Counter(plainly_erased(mails.collect(), store_rows(mails).collect(), senders))
    got = Counter(map(tuple, out.collect()))
    assert got == want
    return got


def test_threads_quotes_and_addresses(spark):
    quoting = "On Monday Kim wrote:\n> hello\nMail ..KIM@x.example. or bob@x.example\n"
    rows = [("1", "Kim <kim@x.example>", "hello", "null"), ("2", "bob@x.example", quoting, "1"), ("3", "bob@x.example", quoting, "2"),
            ("4", "bob@x.example", quoting, "null"), ("5", "bob@x.example", quoting, "6"), ("6", "bob@x.example", quoting, "5"),
            ("7", "bob@x.example", None, "1"), ("7", "bob@x.example", None, "1"), ("8", "bob@x.example", "two versions", "null"),
            ("8", "kim@x.example", "of one mail", "null"), ("9", "ann@x.example (cc kim@x.example)", "> quote", "8"), (None, "", "", None)]
    mails = spark.createDataFrame(rows, "message_id string, sender string, body string, reply_to string").selectExpr(
        "message_id", "'' AS sent_at", "sender", "'to kim@x.example' AS subject", "body", "reply_to", "1L AS list_id",
        "timestamp_ntz'2015-01-01 00:00:00' AS archived_at")
    left = {row[0]: row for row in check(mails, "person_id = 'kim@x.example'")}
    assert left["3"][4] == "Mail ..[erased]. or bob@x.example\n" and left["4"][4].startswith("On Monday Kim wrote:\n> hello\nMail ..[erased].")
    assert check(mails, "false").total() == len(rows)
    assert erase_people(mails.limit(0), sender_identities(mails).select("person_id")).isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_archive(spark, request, folder):
    mails = read_table(spark, request.getfixturevalue(folder), "mail_archive")
    assert 0 < check(mails, "person_id < 'f'").total() < mails.count()
