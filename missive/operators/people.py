"""People behind From headers: one id for all spellings, pseudonyms for publishing."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import fold_case
from missive.operators.graph import connected_components
from missive.operators.hot_keys import with_group_value

_MAILBOX_CHAR = r'[^\x00-\x20<>(),";]'
# A whole run of such characters with an '@' inside it.
_MAILBOX = rf"(?<!{_MAILBOX_CHAR}){_MAILBOX_CHAR}+@{_MAILBOX_CHAR}+"

# Characters that end an address, and the runs without and with them that make up a text.
_ENDS = r"""\x00-\x20<>()\[\]{}"',;:"""
_PIECES = f"[^{_ENDS}]++|[{_ENDS}]++"
# A run without them: dots, the address, dots.
_ADDRESS = r"(?s)^(\.*+)([^.].*@.*[^.])(\.*)$"


def _person_name(rest: Column) -> Column:
    plain = F.translate(fold_case(rest), '<>()";', " " * 6)
    parts = F.split(plain, ",")
    turned = F.when(F.size(parts) == 2, F.concat_ws(" ", F.get(parts, 1), F.get(parts, 0))).otherwise(F.translate(plain, ",", " "))
    return F.array_join(F.filter(F.split(turned, r"[\x00-\x20]+"), lambda word: word != ""), " ")


def sender_identities(mails: DataFrame) -> DataFrame:
    """Map every distinct sender text to a mailbox, a name and a person.

    Mailboxes belong to one person if they appear with the same name of two
    words or more, directly or through further mailboxes.  The person is
    named by its smallest mailbox; a sender without a mailbox has none.
    """
    found = F.nullif(F.regexp_extract("sender", _MAILBOX, 0), F.lit(""))
    before = F.split_part(F.col("sender"), F.col("found"), F.lit(1))
    rest = F.concat(before, F.substring("sender", F.length(before) + F.length("found") + 1, F.length("sender")))
    senders = (mails.select("sender").distinct().withColumn("found", found)
               .select("sender", fold_case("found").alias("mailbox"),
                       F.coalesce(_person_name(F.coalesce(rest, "sender")), F.lit("")).alias("name")).checkpoint())
    named = senders.where("mailbox IS NOT NULL AND name LIKE '% %'").select("name", "mailbox").distinct()
    linked = with_group_value(named, "name", "mailbox", F.min("mailbox"), F.min, "least").where("least < mailbox")
    people = connected_components(linked.select(F.col("least").alias("u"), F.col("mailbox").alias("v")).distinct())
    return (senders.join(people.toDF("mailbox", "component"), "mailbox", "left")
            .select("sender", "mailbox", "name", F.coalesce("component", "mailbox").alias("person_id")))


def _keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 in hex; ``inner`` and ``outer`` are the padded keys."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def replace_addresses(text: Column | str, new: Callable[[Column], Column]) -> Column:
    """A text with every email address in it replaced by what ``new`` makes of it."""
    text = F.col(text) if isinstance(text, str) else text

    def replaced(word: Column) -> Column:
        part = lambda group: F.regexp_extract(word, _ADDRESS, group)
        return F.when(word.contains("@") & word.rlike(_ADDRESS), F.concat(part(1), new(part(2)), part(3))).otherwise(word)

    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    return F.when(text.contains("@"), F.array_join(F.transform(pieces, replaced), "")).otherwise(text)


def addresses_in(text: Column | str) -> Column:
    """The distinct email addresses in a text, lower-cased; none for null."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    found = F.transform(F.filter(pieces, lambda word: word.contains("@") & word.rlike(_ADDRESS)),
                        lambda word: fold_case(F.regexp_extract(word, _ADDRESS, 2)))
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def with_pseudonyms(rows: DataFrame, columns: list[str], secret: str) -> DataFrame:
    """Replace every email address in text columns by its pseudonym.

    A pseudonym is ``p`` and 32 hex digits of a keyed hash of the lower-cased
    address: steady for one secret, and not to be computed without it.  The
    keys come from a one-row table, so that plans and event logs don't show them.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    keys = rows.sparkSession.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))],
                                             "inner_key binary, outer_key binary")

    def pseudonym(address: Column) -> Column:
        return F.concat(F.lit("p"), F.substring(_keyed_hash(fold_case(address), F.col("inner_key"), F.col("outer_key")), 1, 32))

    keyed = rows.select("*", keys.select("inner_key").scalar().alias("inner_key"), keys.select("outer_key").scalar().alias("outer_key"))
    return keyed.withColumns({column: replace_addresses(column, pseudonym) for column in columns}).select(*rows.columns)


def public_archive(mails: DataFrame, lists: DataFrame, secret: str) -> DataFrame:
    """The mails of public lists, with pseudonyms for the addresses in sender, subject and body."""
    public = lists.where("is_public").select("list_id").distinct()
    return with_pseudonyms(mails.join(public, "list_id", "left_semi").select(*mails.columns), ["sender", "subject", "body"], secret)
