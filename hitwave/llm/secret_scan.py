"""Secrets in texts, told from widely copied examples by where else they occur.

Strict patterns (assignments to secret-like names, access keys, long hexadecimal strings)
are always reported.  Any other long token that mixes letters and digits is a candidate.
All candidates' hashes are counted over the whole corpus: one that occurs with a single
owner and in few repositories looks like a live credential and is added, one that several
owners or many repositories have is a copied example.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder, column_or_null

#: Pattern, group that holds the secret, and least length of that group, of each kind.
STRICT = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}
#: A whole token that may be a secret if it has both letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Owners and repositories that a live credential has at most.
LIVE_OWNERS = 1
LIVE_REPOSITORIES = 10


def _pieces(text: Column, pattern: str, group: int) -> Column:
    """For each match: length of the text since the last one, of the match, and the secret."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    return F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), F.transform(whole, F.length).alias("length"), secret.alias("secret"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str | None = None) -> DataFrame:
    """Find secrets in whole texts.

    A document is a repository of its own unless `repository_col` names one.  Returns
    `doc_id`, the number of strict matches of each kind (`n_assign`, `n_access`, `n_hex`),
    `base_sha256` (of these spans, written kind:start:end by start and kind, comma-joined)
    and `spans` (the same with the added `live` spans).  Positions are code points.  A NULL
    or empty text has no spans, each repeated row is reported, a missing owner counts as
    one owner, other columns are ignored.
    """
    work = WorkFolder(docs.sparkSession, "secret-scan")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    kinds = [*STRICT, "live"]
    patterns = {**{k: (p, g) for k, (p, g, _) in STRICT.items()}, "live": (CANDIDATE, 0)}
    form = "array<struct<gap:int,length:int,secret:string>>"
    pieces = F.array(*(F.when(text.rlike(p), _pieces(text, p, g).cast(form)).otherwise(F.array().cast(form)) for p, g in patterns.values()))
    rows = work.saved(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(column_or_null(docs, owner_col, "string"), F.lit("")).alias("owner"),
        F.col(f"`{repository_col or id_col}`").cast("string").alias("repository"),
        pieces.alias("pieces"),
    ))
    matches = rows.filter(F.exists("pieces", lambda x: F.size(x) > 0)).select("row", "owner", "repository", F.posexplode("pieces").alias("kind", "found"))
    matches = matches.select("row", "owner", "repository", "kind", F.posexplode("found").alias("at", "match"))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    least = F.element_at(F.array(*(F.lit(n) for _, _, n in STRICT.values()), F.lit(20)), F.col("kind") + 1)
    mixed = F.col("match.secret").rlike("[0-9]") & F.col("match.secret").rlike("[A-Za-z]")
    spans = work.saved(matches.select("row", "owner", "repository", "kind", (end - F.col("match.length")).alias("start"), end.alias("end"), F.xxhash64("match.secret").alias("secret"), ((F.length("match.secret") >= least) & ((F.col("kind") < len(STRICT)) | mixed)).alias("fits")).filter("fits"))

    owners = spans.groupBy("secret").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    judged = spans.join(owners, "secret").filter((F.col("kind") < len(STRICT)) | live)
    # A live span overlaps a strict one that begins no later and ends behind its start, or one
    # that begins before its end.
    strict_span = F.col("kind") < len(STRICT)
    near = Window.partitionBy("row").orderBy("start")
    until = F.max(F.when(strict_span, F.col("end"))).over(near.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(strict_span, F.col("start"))).over(near.rangeBetween(0, Window.unboundedFollowing))
    placed = judged.withColumns({"until": until, "following": following})
    covered = F.coalesce(F.col("until") > F.col("start"), F.lit(False)) | F.coalesce(F.col("following") < F.col("end"), F.lit(False))
    found = placed.filter(strict_span | ~covered).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    strict = F.filter("found", lambda s: s["kind"] < len(STRICT))
    names = F.array(*map(F.lit, kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    by_row = found.withColumn("strict", strict).select("row", "strict", listed(F.col("strict")).alias("base"), listed(F.col("found")).alias("spans"))

    def number(kind: int) -> Column:
        return F.coalesce(F.size(F.filter("strict", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(STRICT)]
    result = rows.select("row", "doc_id").join(by_row, "row", "left")
    return result.select("doc_id", *counts, F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
