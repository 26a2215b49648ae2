"""Checks of what was landed, stored and published against each other.

Two tables are compared by counting equal rows of both in one aggregation.  That treats NULL
as equal to NULL, counts repeated rows, and needs no join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwave import schemas
from hitwave.config import PER_QUERY
from hitwave.plans import ingest
from hitwave.schemas import MESSAGE_FIELDS
from hitwave.sources.tables import materialise
from hitwave.streaming.feed import feed_rows

#: Texts of a market that one round of the query selection weighs against each other.  A round
#: tells finds apart by which of these texts made them, at most 2 ** SHORTLIST kinds a market.
SHORTLIST = 12


def feed_delivery_audit(raw: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day and market: how often each snapshot row reached the topic, and stray messages.

    Covers the calendar days from the first to the last accepted message.
    """
    sent = feed_rows(messages).withColumn("fetch_date", F.col("received_at").cast("date"))
    span = sent.agg(F.min("fetch_date").alias("first"), F.max("fetch_date").alias("last")).first()
    stored = raw.where(F.col("fetch_date").between(F.lit(span["first"]), F.lit(span["last"])))
    keys = ["fetch_date", *MESSAGE_FIELDS]
    both = stored.select(*keys, F.lit(1).alias("stored")).unionByName(sent.select(*keys, F.lit(0).alias("stored")))
    counted = both.groupBy(*keys).agg(F.sum("stored").alias("rows"), F.sum(1 - F.col("stored")).alias("deliveries"))
    present, deliveries = F.col("rows") > 0, F.col("deliveries")
    return counted.groupBy("fetch_date", "country").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(deliveries == 0, F.col("rows")).otherwise(0)).alias("n_undelivered"),
        F.min(F.when(present, deliveries)).alias("min_deliveries"),
        F.max(F.when(present, deliveries)).alias("max_deliveries"),
        F.sum(F.when(present, 0).otherwise(deliveries)).alias("n_unmatched"),
    )


def snapshot_repair_plan(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Every market and calendar day: stored against landed tracks, and what to do about it.

    'refused': a landed row breaks a length limit; 'lost': nothing stored nor landed;
    'backfill': the stored chart is missing or differs; else 'none'.
    """
    landed = ingest.conform(ingest.ingest(responses))
    keys = ["fetch_date", "country", "track_id"]
    rows = raw.select(*keys, F.lit(1).alias("stored"), F.lit(0).alias("landed"), F.lit(False).alias("bad"))
    rows = rows.unionByName(landed.select(*keys, F.lit(0).alias("stored"), F.lit(1).alias("landed"), (~F.col("valid")).alias("bad")))
    tracks = rows.groupBy(*keys).agg(F.sum("stored").alias("stored"), F.sum("landed").alias("landed"), F.max("bad").alias("bad"))
    named = F.col("track_id").isNotNull()
    slices = tracks.groupBy("fetch_date", "country").agg(
        F.sum("stored").alias("n_stored"),
        F.sum("landed").alias("n_landed"),
        F.count_if(named & (F.col("stored") == 0)).alias("missing"),
        F.count_if(named & (F.col("landed") == 0)).alias("extra"),
        F.max("bad").alias("bad"),
    )
    seen = raw.select("country", "fetch_date").unionByName(responses.select("country", "fetch_date"))
    markets = seen.groupBy("country").agg(F.min("fetch_date").alias("first"), F.max("fetch_date").alias("last"))
    last = markets.agg(F.max("last")).first()[0]
    calendar = markets.select("country", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("fetch_date"))
    planned = calendar.join(slices, ["fetch_date", "country"], "left")
    stored, landed = (F.coalesce(c, F.lit(0)) for c in ("n_stored", "n_landed"))
    missing, extra = (F.when(landed > 0, F.col(c)) for c in ("missing", "extra"))
    action = (
        F.when(F.col("bad"), "refused")
        .when((stored == 0) & (landed == 0), "lost")
        .when((stored == 0) | (missing > 0) | (extra > 0), "backfill")
        .otherwise("none")
    )
    return planned.select(
        "fetch_date", "country", stored.alias("n_stored"), landed.alias("n_landed"),
        missing.alias("n_missing"), extra.alias("n_extra"), action.alias("action"),
    )


def search_query_yield(responses: DataFrame) -> DataFrame:
    """Per market and search text: calls, hits, hits that reach the chart, and tracks found by no other text."""
    latest = ingest.latest_runs(responses)
    calls = latest.select("response_id", "country", "fetch_date", "query").dropDuplicates(["response_id"])
    text = calls.select("response_id", "query")
    hits = ingest.flatten_hits(latest, PER_QUERY).dropDuplicates(["response_id", "item_pos"])
    hits = hits.select("response_id", "fetch_date", "country", "track_id").join(text, "response_id")
    # Each track's finders: one text only if the smallest and the greatest are the same.
    finds = hits.where(F.col("track_id").isNotNull()).groupBy("country", "fetch_date", "track_id")
    alone = finds.agg(F.min("query").alias("query"), F.max("query").alias("last")).where(F.col("query") == F.col("last"))
    kept = ingest.ranked_hits(responses).select("response_id", "country").join(text, "response_id")
    key = ["country", "query"]
    counts = {"n_calls": calls, "n_hits": hits, "n_charted": kept, "n_exclusive": alone}
    parts = [rows.select(*key, *(F.lit(int(name == n)).alias(n) for n in counts)) for name, rows in counts.items()]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy(*key).agg(*(F.sum(n).alias(n) for n in counts))


def artist_collaborations(responses: DataFrame) -> DataFrame:
    """Pairs of artists who stand together on an item, with distinct tracks and markets.

    An item's artists are read in full; the snapshot keeps only the first.  Equal lists of
    one track are merged before pairs are made, so repeated responses add no rows.
    """
    usable = ingest.parse_bodies(responses.select("country", "body")).where(F.col("status") == ingest.STATUS_OK)
    items = usable.select("country", F.explode("_body.tracks.items").alias("item")).select("country", F.from_json("item", schemas.ITEM).alias("item"))
    listed = F.from_json(F.try_element_at("item", F.lit("artists")), "array<string>")
    names = F.transform(listed, lambda artist: F.from_json(artist, schemas.NAMED)["name"])
    tracks = items.select("country", F.try_element_at("item", F.lit("id")).alias("track_id"), F.array_sort(F.array_distinct(F.array_compact(names))).alias("artists"))
    tracks = tracks.where(F.col("track_id").isNotNull() & (F.size("artists") > 1)).distinct()
    first = tracks.withColumn("artist_a", F.explode("artists"))
    pairs = first.withColumn("artist_b", F.explode(F.filter("artists", lambda other: other > F.col("artist_a"))))
    return pairs.groupBy("artist_a", "artist_b").agg(F.countDistinct("track_id").alias("n_tracks"), F.countDistinct("country").alias("n_markets"))


def _next_texts(kinds: pd.DataFrame) -> pd.DataFrame:
    """The texts of one market's shortlist that certainly come next, in order, with their new finds.

    ``kinds`` counts the finds by the shortlisted texts that made them (bits of ``mask``).  Texts
    outside the shortlist find at most as much as ``rival``, the best of them, so picking stops
    where the rival could come first.
    """
    texts, rival = list(kinds["texts"].iloc[0]), kinds["rival"].iloc[0]
    mask, n = kinds["mask"].to_numpy(), kinds["n"].to_numpy().copy()
    picked = []
    while True:
        new = [(-int(n[mask >> i & 1 == 1].sum()), text, i) for i, text in enumerate(texts)]
        best = min(new)
        if best[0] == 0 or (rival is not None and (-rival["n"], rival["query"]) < best[:2]):
            break
        picked.append((kinds["country"].iloc[0], len(picked), best[1], -best[0]))
        n[mask >> best[2] & 1 == 1] = 0
    return pd.DataFrame(picked, columns=["country", "step", "query", "n_new"])


def search_query_selection(responses: DataFrame, work_path: str) -> DataFrame:
    """Each market's search texts, ordered so that every next one adds the most tracks of the day.

    A find is a track on a day; texts that add none are left out.  Finds made by the same texts
    are counted together.  Each round shortlists the texts with the most finds left in every
    market and takes as many of them as are certain to come next, at least one.
    """
    spark, latest = responses.sparkSession, ingest.latest_runs(responses)
    text = latest.select("response_id", "query").dropDuplicates(["response_id"])
    hits = ingest.flatten_hits(latest, PER_QUERY).where(F.col("track_id").isNotNull())
    hits = hits.select("response_id", "country", "fetch_date", "track_id").join(text, "response_id")
    finds = hits.groupBy("country", "fetch_date", "track_id").agg(F.sort_array(F.collect_set("query")).alias("queries"))
    left = materialise(spark, finds.groupBy("country", "queries").agg(F.count("*").alias("n")), f"{work_path}/finds")
    order, chosen, rounds = Window.partitionBy("country").orderBy(F.desc("n"), "query"), None, 0
    while not left.isEmpty():
        rounds += 1
        counts = left.select("country", "n", F.explode("queries").alias("query")).groupBy("country", "query").agg(F.sum("n").alias("n"))
        best = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SHORTLIST + 1)
        listed = F.col("place") <= SHORTLIST
        shortlists = best.groupBy("country").agg(
            F.collect_list(F.when(listed, F.col("query"))).alias("texts"), F.first(F.when(~listed, F.struct("n", "query")), ignorenulls=True).alias("rival")
        )
        bits = F.transform("texts", lambda q, i: F.when(F.array_contains("queries", q), F.pow(F.lit(2.0), i)).otherwise(0.0))
        mask = F.aggregate(bits, F.lit(0.0), lambda total, bit: total + bit).cast("long")
        kinds = left.join(shortlists, "country").groupBy("country", "texts", "rival", mask.alias("mask")).agg(F.sum("n").alias("n"))
        picked = kinds.groupBy("country").applyInPandas(_next_texts, "country string, step int, query string, n_new long")
        picked = materialise(spark, picked.withColumn("round", F.lit(rounds)), f"{work_path}/picked-{rounds}")
        chosen = picked if chosen is None else chosen.unionByName(picked)
        done = picked.groupBy("country").agg(F.collect_list("query").alias("done"))
        left = left.join(done, "country").where(~F.arrays_overlap("queries", "done")).drop("done")
        left = materialise(spark, left, f"{work_path}/left-{rounds}")
    if chosen is None:
        chosen = spark.createDataFrame([], "country string, step int, query string, n_new long, round int")
    taken = Window.partitionBy("country").orderBy("round", "step")
    share = F.sum("n_new").over(taken) / F.sum("n_new").over(Window.partitionBy("country"))
    return chosen.select("country", F.row_number().over(taken).cast("long").alias("position"), "query", "n_new", share.alias("covered"))
