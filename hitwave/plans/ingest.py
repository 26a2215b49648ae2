"""Ingestion: landed search responses to scored chart rows per market and day.

A landed response is one search call: a market, a chart day, a run (``run_at``), the
query's order in the run (``query_idx``) and the raw JSON body.  The steps are:

1. classify bodies (``ok``, ``invalid_json``, ``api_error``, ``no_items``) and keep
   the bad ones apart in a quarantine table instead of failing the job;
2. per (market, day) keep only the latest run, chosen by ``run_at``;
3. flatten ``tracks.items`` keeping each hit's position, with the field defaults of
   the search client: a missing name is 'Unknown' but a JSON null stays NULL, the
   first artist or 'Unknown', the album name or 'Unknown', a missing duration is 0;
4. keep the first sighting of each track per market and day across the ordered
   queries (all NULL ids count as one id) and number the kept hits in arrival order;
5. score each hit from its rank plus a repeatable jitter.

Bodies are parsed once with an explicit schema.  Copies of a landed response are
identical, so they collapse in the first-sighting aggregation and need no shuffle of
their own.  Per (market, day) the ranking window sees at most ``per_market`` rows per
map task, so a large market never lands whole on one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwave import schemas
from hitwave.config import COLUMN_LIMITS, PER_MARKET, PER_QUERY
from hitwave.functions.messages import is_json
from hitwave.functions.scoring import jitter, popularity_from_rank
from hitwave.operators.topn import top_n_per_group

STATUS_OK = "ok"
STATUS_INVALID_JSON = "invalid_json"
STATUS_API_ERROR = "api_error"
STATUS_NO_ITEMS = "no_items"

ENVELOPE = ["response_id", "country", "fetch_date", "query_idx", "run_at"]
HIT_FIELDS = ["track_id", "track_name", "artist_name", "album_name", "duration_ms"]
BATCH_COLUMNS = [
    "fetch_date",
    "country",
    "rank",
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "popularity",
]


# --------------------------------------------------------------------- validation


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``_body`` (parsed with the explicit body schema), ``status`` and ``n_items``."""
    out = responses.withColumn("_body", _parse(F.col("body")))
    items = F.col("_body.tracks.items")
    status = (
        F.when(~F.coalesce(is_json(F.col("body")), F.lit(False)), F.lit(STATUS_INVALID_JSON))
        .when(_has_error(F.col("body")), F.lit(STATUS_API_ERROR))
        .when(items.isNull(), F.lit(STATUS_NO_ITEMS))
        .otherwise(F.lit(STATUS_OK))
    )
    out = out.withColumn("status", status)
    return out.withColumn(
        "n_items", F.when(F.col("status") == STATUS_OK, F.size(items)).cast("int")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with its status and item count (ok bodies only)."""
    return (
        parse_bodies(responses)
        .select("response_id", "country", "fetch_date", "status", "n_items")
        .dropDuplicates(["response_id"])
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Landed responses that cannot be ingested, with their status and body.

    Bodies are classified on small projected rows first; only the bad responses'
    bodies are then fetched by joining their ids back (a small, usually broadcast
    side), so good bodies are neither parsed twice nor shuffled.
    """
    bad = validate_responses(responses).where(F.col("status") != STATUS_OK).select(
        "response_id", "status"
    )
    return (
        responses.join(bad, "response_id", "inner")
        .select(
            "response_id", "country", "fetch_date", "query_idx", "run_at", "fetched_at", "status", "body"
        )
        .dropDuplicates(["response_id"])
    )


# ------------------------------------------------------------------- latest runs


def latest_runs(responses: DataFrame) -> DataFrame:
    """The landed rows of the latest run (greatest run_at) of each (country, fetch_date).

    The per-slice maximum is a small aggregate joined back on (country, fetch_date,
    run_at); adaptive execution broadcasts it when its measured size allows.
    """
    latest = responses.groupBy("country", "fetch_date").agg(F.max("run_at").alias("run_at"))
    return responses.join(latest, ["country", "fetch_date", "run_at"], "left_semi")


def latest_response_batch(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id of each (market, day)'s latest run."""
    return latest_runs(responses).select(*ENVELOPE).dropDuplicates(["response_id"])


# ----------------------------------------------------------------------- flatten


def _item_fields(item: Column) -> list[Column]:
    """Chart fields of one item (a map of raw JSON text), with the client's defaults."""
    artists = F.try_element_at(item, F.lit("artists"))
    album = F.try_element_at(item, F.lit("album"))
    first_artist = F.get(F.from_json(artists, "array<string>"), 0)
    return [
        F.try_element_at(item, F.lit("id")).alias("track_id"),
        F.when(F.map_contains_key(item, "name"), F.try_element_at(item, F.lit("name")))
        .otherwise(F.lit("Unknown"))
        .alias("track_name"),
        F.when(F.json_array_length(artists) > 0, F.from_json(first_artist, schemas.NAMED)["name"])
        .otherwise(F.lit("Unknown"))
        .alias("artist_name"),
        F.when(F.size(F.json_object_keys(album)) > 0, F.from_json(album, schemas.NAMED)["name"])
        .otherwise(F.lit("Unknown"))
        .alias("album_name"),
        F.when(
            F.map_contains_key(item, "duration_ms"),
            F.try_element_at(item, F.lit("duration_ms")).try_cast("int"),
        )
        .otherwise(F.lit(0))
        .alias("duration_ms"),
    ]


def _has_error(body: Column) -> Column:
    """Whether a body is an object with the top-level key ``error``, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), "error"), F.lit(False))


def _parse(body: Column) -> Column:
    return F.from_json(
        body,
        schemas.RESPONSE_BODY,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )


def flatten_hits(responses: DataFrame, per_query: int | None = None) -> DataFrame:
    """One row per non-null item of usable bodies: envelope, ``item_pos`` and chart fields.

    ``item_pos`` is the 0-based position in the items array, null items counted.
    With ``per_query`` set, positions from ``per_query`` on are skipped.  A body whose
    JSON is invalid, carries a top-level ``error`` or has no ``tracks.items`` array has
    NULL items and yields no hits.  Each body is parsed once, in its own projection;
    the explode and the filters after it only read the parsed column.
    """
    valid = is_json(F.col("body")) & ~_has_error(F.col("body"))
    parsed = responses.select(*ENVELOPE, F.when(valid, _parse(F.col("body"))).alias("_body"))
    usable = F.col("_body.tracks.items")
    exploded = parsed.select(
        *ENVELOPE, F.posexplode_outer(usable).alias("item_pos", "_item")
    )
    exploded = exploded.where(F.col("_item").isNotNull())
    if per_query is not None:
        exploded = exploded.where(F.col("item_pos") < per_query)
    items = exploded.withColumn("_item", F.from_json("_item", schemas.ITEM))
    return items.select(
        *ENVELOPE, F.col("item_pos").cast("int").alias("item_pos"), *_item_fields(F.col("_item"))
    )


def search_flatten(responses: DataFrame) -> DataFrame:
    """Flattened hits of every valid landed response, each response_id once."""
    hits = flatten_hits(responses)
    return hits.dropDuplicates(["response_id", "item_pos"])


# -------------------------------------------------------------- dedup and ranking


def ranked_hits(
    responses: DataFrame, per_query: int = PER_QUERY, per_market: int = PER_MARKET
) -> DataFrame:
    """First sighting of each track per (country, fetch_date) in the latest run, ranked.

    The first sighting is the smallest (query_idx, item_pos) of a track id; all NULL
    ids form one group.  rank counts kept hits from 0 in that order; hits with rank
    >= per_market are dropped.
    """
    hits = flatten_hits(latest_runs(responses), per_query)
    first = hits.groupBy("fetch_date", "country", "track_id").agg(
        F.min(
            F.struct(
                "query_idx",
                "item_pos",
                "response_id",
                "track_name",
                "artist_name",
                "album_name",
                "duration_ms",
            )
        ).alias("_first")
    )
    kept = first.select("fetch_date", "country", "track_id", "_first.*")
    order = [F.col("query_idx").asc(), F.col("item_pos").asc(), F.col("response_id").asc()]
    ranked = top_n_per_group(kept, ["fetch_date", "country"], order, per_market, rank_col="_rank1")
    return ranked.withColumn("rank", (F.col("_rank1") - 1).cast("int")).drop("_rank1")


def dedup_rank(
    responses: DataFrame, per_query: int = PER_QUERY, per_market: int = PER_MARKET
) -> DataFrame:
    """The ranked hits without the response that each one came from."""
    ranked = ranked_hits(responses, per_query, per_market)
    return ranked.select("country", "fetch_date", "rank", "query_idx", "item_pos", *HIT_FIELDS)


def score(ranked: DataFrame, seed: int = 0, use_jitter: bool = True) -> DataFrame:
    """Add ``popularity`` from the arrival rank and the repeatable jitter."""
    j = (
        jitter(seed, F.col("track_id"), F.col("country"), F.col("fetch_date"))
        if use_jitter
        else None
    )
    return ranked.withColumn("popularity", popularity_from_rank(F.col("rank"), j))


def ingest(
    responses: DataFrame,
    as_of: dt.date | None = None,
    seed: int = 0,
    per_query: int = PER_QUERY,
    per_market: int = PER_MARKET,
    use_jitter: bool = True,
) -> DataFrame:
    """Scored chart rows per market for one day (``as_of``) or for every landed day."""
    if as_of is not None:
        responses = responses.where(F.col("fetch_date") == F.lit(as_of).cast("date"))
    scored = score(dedup_rank(responses, per_query, per_market), seed, use_jitter)
    return scored.select(*BATCH_COLUMNS)


# ------------------------------------------------------------------ conformance


def conform(batch: DataFrame) -> DataFrame:
    """Flag batch rows a raw_tracks write would refuse (column length limits).

    ``problem`` names the first failing column in table order, NULL for a valid row.
    """
    problem = F.lit(None).cast("string")
    for name, limit in reversed(COLUMN_LIMITS):
        problem = F.when(F.coalesce(F.char_length(F.col(name)) > limit, F.lit(False)), F.lit(name)).otherwise(problem)
    return batch.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def refused_slices(conformed: DataFrame) -> DataFrame:
    """(fetch_date, country) slices with any refused row; ingestion leaves them unchanged."""
    return conformed.where(~F.col("valid")).select("fetch_date", "country").distinct()


def requested_slices(responses: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """(fetch_date, country) pairs with any landed response (optionally of one day)."""
    if as_of is not None:
        responses = responses.where(F.col("fetch_date") == F.lit(as_of).cast("date"))
    return responses.select("fetch_date", "country").distinct()


def summary(responses: DataFrame, batch: DataFrame, as_of: dt.date) -> DataFrame:
    """Per requested market of ``as_of``: rows ingested and the top score (0 when none)."""
    requested = requested_slices(responses, as_of)
    counts = batch.groupBy("fetch_date", "country").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.max("popularity").alias("max_popularity")
    )
    return requested.join(counts, ["fetch_date", "country"], "left").select(
        "fetch_date",
        "country",
        F.coalesce(F.col("n_tracks"), F.lit(0)).cast("long").alias("n_tracks"),
        F.coalesce(F.col("max_popularity"), F.lit(0)).cast("int").alias("max_popularity"),
    )
