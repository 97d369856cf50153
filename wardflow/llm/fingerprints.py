"""Fingerprints of texts that tell how much two of them share.

A fingerprint holds every hash of a text's word shingles that lies below a fixed
fraction of the hash range.  Because the bound is the same for all texts, the
fingerprint of a union is the union of fingerprints, and a short text can be
compared with a very long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# One in so many shingle hashes is kept.
SCALE = 4

# Neighbouring documents are found in blocks of doc_ids that agree above this many bits, neighbouring blocks
# in zones of blocks that agree above some more bits, and so on until all ids are covered.
BLOCK_BITS = 7
ZONE_BITS = 12

_LOWEST_HASH = -(1 << 31)
_LOWEST_ID = -(1 << 63)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the lambdas inside use it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, scale: int = SCALE, words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct 32-bit hashes of a text's shingles that lie below ``1 / scale`` of the range.

    Words are what stands between white space, in lower case.  A text with fewer
    than ``words`` words is one shingle; one without words, or null, has none.
    A short text may have no hash below the bound; it cannot be compared then.
    """
    parts = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D\x20]+"), lambda w: w != "")
    bound = _LOWEST_HASH + (1 << 32) // scale

    def all_hashes(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - F.lit(words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.shiftright(F.xxhash64(F.slice(h, i, words)), 32).cast("int"))

    def kept(every: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(every, lambda x: x < bound)))

    hashes = _let(F.transform(parts, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > 0, _let(all_hashes(h), kept)))
    return F.coalesce(hashes, F.array().cast("array<int>"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits a hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, 0 to 1; null if a fingerprint is empty."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)


def _up_to(groups: DataFrame, bits: int) -> DataFrame:
    """For each ``key`` the ``last`` of the one before it, and for the first key that of the last one.

    Keys have ``bits`` bits.  They are compared within zones, and zones in the
    same way, so no window holds more than ``2 ** ZONE_BITS`` rows.
    """
    if bits <= ZONE_BITS:
        in_order = Window.orderBy("key")
        everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return groups.select("key", F.coalesce(F.lag("last").over(in_order), F.last("last").over(everything)).alias("up_to"))
    zoned = groups.withColumn("zone", F.shiftright("key", ZONE_BITS))
    zones = zoned.groupBy(F.col("zone").alias("key")).agg(F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("zone").orderBy("key"))
    above = _up_to(zones, bits - ZONE_BITS).select(F.col("key").alias("zone"), "up_to")
    return zoned.withColumn("before", before).join(above, "zone").select("key", F.coalesce("before", "up_to").alias("up_to"))


def with_next_text(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``hashes`` of each row, with ``next_text`` and ``next_hashes`` of the next document.

    Documents follow one another in ascending ``doc_id``, after the last comes
    the first.  Null ids come first, and rows that repeat an id follow one
    another in the order of their texts.
    """
    block = F.shiftright(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID)), BLOCK_BITS).alias("block")
    rows = texts.select("doc_id", "text", block)
    blocks = rows.select("block").distinct().select(F.col("block").alias("key"), F.col("block").alias("last"))
    hosts = _up_to(blocks, 64 - BLOCK_BITS).select(F.col("key").alias("block"), F.col("up_to").alias("host"))
    # The first document of a block is also a guest at the end of the block before it.
    firsts = rows.groupBy("block").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    guests = firsts.join(hosts, "block").select("first.*", F.col("host").alias("block"), F.lit(True).alias("guest"))
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests).withColumn("hashes", fingerprint(F.col("text")))
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "hashes")]
    return both.select("*", *following).where(~F.col("guest")).drop("guest", "block")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with how alike they are.

    The edited copy has the last half of its characters replaced by the first
    characters of the next document.  Returns one row per input row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next`` and ``estimated``.  The last is false if one of
    the three fingerprints is empty, because its text is short; a likeness to or
    of such a text is 1 if both texts are equal, else 0.  Null texts count as
    empty, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    followed = with_next_text(texts)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = followed.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "hashes", "next_hashes",
        (F.col("text") == F.col("next_text")).cast("double").alias("same_next"), F.sha2("text", 256).alias("text_sha256"),
        F.concat(
            F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)
        ).alias("edited"),
    )
    marked = edited.withColumn("edited_hashes", fingerprint(F.col("edited")))
    edited_sha256 = F.sha2("edited", 256)
    same_edited = (F.col("text_sha256") == edited_sha256).cast("double")
    return marked.select(
        "doc_id", "n_chars", edited_sha256.alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        F.coalesce(containment(F.col("hashes"), F.col("edited_hashes")), same_edited).alias("near_edited"),
        F.coalesce(containment(F.col("hashes"), F.col("next_hashes")), "same_next").alias("near_next"),
        (F.least(*[F.size(h) for h in ("hashes", "edited_hashes", "next_hashes")]) > 0).alias("estimated"),
    )
