"""Rings of users who click the same ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import measures as M


def _linked_enough(links: DataFrame, member: str, least: int) -> DataFrame:
    """The links of members that have at least ``least`` of them."""
    busy = links.groupBy(member).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(member)
    return links.join(busy, member, "left_semi")


def dense_core(links: DataFrame, least: int) -> DataFrame:
    """The largest set of links in which every user and every ad has at least ``least``.

    Members with too few links go, round by round, until none is left that has too
    few. A round counts links per member and never gathers them, and its result is
    checkpointed, so a very active user or ad is no burden and a lost executor costs one round.
    """
    links = links.checkpoint()
    size = links.count()
    while True:
        links = _linked_enough(_linked_enough(links, "user_id", least), "ad_id", least).checkpoint()
        left = links.count()
        if left == size or not left:
            return links
        size = left


def _connected(core: DataFrame) -> DataFrame:
    """The core's links with ``ring``, the smallest user id that each is connected to.

    The smallest id known to a user passes on to the user's ads, and from an ad to its
    users. In a dense core few rounds reach everyone.
    """
    rings = core.withColumn("ring", F.col("user_id")).checkpoint()
    while True:
        by_ad = rings.groupBy("ad_id").agg(F.min("ring").alias("least"))
        nearer = core.join(by_ad, "ad_id")
        by_user = nearer.groupBy("user_id").agg(F.min("least").alias("ring"))
        new = core.join(by_user, "user_id").checkpoint()
        changed = new.join(rings.select("user_id", F.col("ring").alias("old")).distinct(), "user_id").where("ring <> old")
        if changed.isEmpty():
            return new
        rings = new


def click_rings(events: DataFrame, least: int = 7) -> DataFrame:
    """Users and ads of the dense core of who clicked what, each with its ring and its links inside the core.

    Few honest users click many ads that many others of the same few users click too.
    A ring is named after its smallest user id.
    """
    clicks = events.where(M.is_click() & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
    rings = _connected(dense_core(clicks.select("user_id", "ad_id").distinct(), least))
    members = [rings.groupBy("ring", F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")).agg(F.count(F.lit(1)).alias("links"))
               for kind in ("user", "ad")]
    return members[0].union(members[1])
