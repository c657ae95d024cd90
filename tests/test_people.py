"""Sender identities and publishing, against plain-Python versions on made-up senders and texts."""

import hashlib
import hmac
import re

from missive.operators.people import public_archive, sender_identities, with_pseudonyms
from missive.sources.archive import archive_records, read_records, write_archive_files
from missive.sources.tables import read_table


def test_sender_identities(spark):
    # Invented people: one with three mailboxes, spellings of one mailbox, and names too short to join by.
    want = {"Ann Lee <ann@x.example>": ("ann@x.example", "ann lee", "al@y.example"),
            '"Lee, ANN" <AL@y.example>': ("al@y.example", "ann lee", "al@y.example"),
            "al@y.example (Al B. Lee)": ("al@y.example", "al b. lee", "al@y.example"),
            "Al B. Lee <z@z.example>": ("z@z.example", "al b. lee", "al@y.example"),
            "Bob <bob@x.example>": ("bob@x.example", "bob", "bob@x.example"),
            "Bob <bob@y.example>": ("bob@y.example", "bob", "bob@y.example"),
            "a, b, c\t<c@d>": ("c@d", "a b c", "c@d"), "@ x@ @y": (None, "@ x@ @y", None), "": (None, "", None)}
    rows = spark.createDataFrame([(s,) for s in [*want, "Bob <bob@x.example>"]], "sender string")
    found = sender_identities(rows).collect()
    assert len(found) == len(want)
    assert {r.sender: (r.mailbox, r.name, r.person_id) for r in found} == want


def pseudonymous(text: str, secret: str) -> str:
    def replaced(run: re.Match) -> str:
        core = run[0].strip(".")
        if "@" not in core[1:-1]:
            return run[0]
        key = hashlib.sha256(secret.encode()).digest()
        return run[0].replace(core, "p" + hmac.new(key, core.lower().encode(), "sha256").hexdigest()[:32])
    return re.sub(r"""[^\x00-\x20<>()\[\]{}"',;:]+""", replaced, text)


def test_pseudonyms(spark):
    texts = ["Mail me: ..Ann@x.example... or <ann@X.example>,\nbob@y", "@a a@ @ a@@ .@. é@ü x [c@d]", "none here", "", None, "x" * 100_000 + "@y " * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for secret in ("made-up secret", "another one"):
        out = with_pseudonyms(rows, ["text"], secret)
        assert {r.n: r.text for r in out.collect()} == {n: text if text is None else pseudonymous(text, secret) for n, text in enumerate(texts)}
        assert secret not in out._jdf.queryExecution().toString()


def test_public_archive(spark, small):
    mails, lists = (read_table(spark, small, name) for name in ("mail_archive", "mailing_lists"))
    out = public_archive(mails, lists, "made-up secret")
    public = [r.list_id for r in lists.where("is_public").collect()]
    want = {(r.message_id, *(t if t is None else pseudonymous(t, "made-up secret") for t in (r.sender, r.subject, r.body)))
            for r in mails.where(mails.list_id.isin(public)).collect()}
    assert out.columns == mails.columns and out.count() == mails.where(mails.list_id.isin(public)).count() > 0
    assert {(r.message_id, r.sender, r.subject, r.body) for r in out.collect()} == want


def test_archive_files_round_trip(spark, odd, tmp_path):
    mails = read_table(spark, odd, "mail_archive")
    # Fields that hold a delimiter or form one with what follows.
    broken = [("a#|#b", "null"), ("c#|", "null"), ("d", "x##//"), ("e##//##", None)]
    extra = mails.limit(1).drop("subject", "reply_to").crossJoin(spark.createDataFrame(broken, "subject string, reply_to string"))
    mails = mails.unionByName(extra)
    files, quarantine = str(tmp_path / "files"), str(tmp_path / "quarantine")
    write_archive_files(mails, files, quarantine)
    kept = archive_records(mails).where("readable")
    back = read_records(spark, f"{files}/*/*")
    assert spark.read.parquet(quarantine).count() == mails.count() - kept.count() >= len(broken)
    fields = kept.selectExpr("coalesce(message_id, '')", "coalesce(sent_at, '')", "coalesce(sender, '')", "coalesce(subject, '')",
                             "coalesce(body, '')", "coalesce(reply_to, 'null')")
    assert back.count() == kept.count() and back.exceptAll(fields).isEmpty()
