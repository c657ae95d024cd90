"""Erasing people from the archive: their mails, what others quote of them, their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import fold_case, is_reply
from missive.operators.people import addresses_in, replace_addresses, sender_identities
from missive.operators.store import latest_versions
from missive.operators.threads import thread_roots
from missive.session import written
from missive.sources.tables import MAIL_COLUMNS

ERASED = "[erased]"


def mails_below(mails: DataFrame, erased: DataFrame) -> DataFrame:
    """The message_ids that are erased or reply to an erased one, directly or through other replies.

    Erased mails are cut off from their parents, so they start the threads of what lies below them.
    """
    latest = latest_versions(mails, columns=("reply_to",)).join(erased, "message_id", "left_anti")
    cut = latest.unionByName(erased.withColumn("reply_to", F.lit(None).cast("string")))
    roots = thread_roots(mails, latest=written(cut, "cut-threads"))
    return roots.join(erased.withColumnRenamed("message_id", "root_id"), "root_id", "left_semi").select("message_id")


def erase_people(mails: DataFrame, person_ids: DataFrame) -> DataFrame:
    """The archive without the people whose ``person_id`` (of sender_identities) is given.

    All versions of a mail go if one of them is from such a person.  Mails below
    it in a thread lose their quoted lines (``>`` first) and lines that end with
    ``wrote:``.  In all mails that stay, the addresses that senders of the erased
    people hold become ``[erased]``, whatever their case.  Repeated rows stay, and
    rows without message_id go only if their own sender is erased.

    The lists of erased mails and addresses are tables that joins meet by key, so
    any number of people can be erased at once.
    """
    senders = written(sender_identities(mails).join(person_ids, "person_id", "left_semi").select("sender"), "erased-senders")
    erased = written(mails.join(senders, "sender", "left_semi").where("message_id IS NOT NULL").select("message_id").distinct(), "erased-mails")
    addresses = written(senders.select(F.explode(addresses_in("sender")).alias("address")).distinct(), "erased-addresses")
    below = written(mails_below(mails, erased).select(F.col("message_id").alias("reply_to"), F.lit(True).alias("below")), "mails-below")

    stay = mails.join(erased, "message_id", "left_anti").join(senders, "sender", "left_anti").select(*MAIL_COLUMNS)
    # Thread starts all name the same parent, none, so they stay out of the join.
    stay = (stay.where(is_reply("reply_to")).join(below, "reply_to", "left")
            .unionByName(stay.where(~is_reply("reply_to")).withColumn("below", F.lit(None).cast("boolean"))))
    own_lines = F.filter(F.split("body", "\n", -1), lambda line: ~(line.startswith(">") | line.endswith("wrote:")))
    stay = stay.withColumn("body", F.when(F.col("below"), F.array_join(own_lines, "\n")).otherwise(F.col("body"))).drop("below")

    # Rows have no key of their own.  Rows that share this one can only share erased addresses.
    texts = ("sender", "subject", "body")
    held = stay.select(F.xxhash64(*texts).alias("texts"), F.explode(addresses_in(F.concat_ws("\n", *texts))).alias("address"))
    held = written(held.distinct().join(addresses, "address", "left_semi").groupBy("texts").agg(F.collect_set("address").alias("gone")), "held-addresses")

    def erase(address):
        return F.when(F.array_contains("gone", fold_case(address)), ERASED).otherwise(address)

    return (stay.withColumn("texts", F.xxhash64(*texts)).join(held, "texts", "left")
            .withColumns({name: F.when(F.col("gone").isNull(), F.col(name)).otherwise(replace_addresses(name, erase)) for name in texts})
            .select(*MAIL_COLUMNS))
