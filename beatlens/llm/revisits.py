"""Resolve "not modified" records of a web archive.

A crawler that finds a page unchanged stores a revisit record without content.
Each one is joined, by canonical URL, to the latest full response captured
before it. Validators (entity tag, else modification date) must agree where both
records have them. The resolved record has the headers of the stored response,
updated by those headers of the revisit that may change without the content.

The search for the latest earlier response works on days: the last response of
each day is carried forward over days, and only captures of one URL on one day
are ordered together. So a URL with very many captures is spread over tasks.

Odd input: records with a NULL URL or time are unresolved. Responses at the same
time: the one with the largest record id counts. A response at the very time of a
revisit is not earlier. Repeated revisits are resolved each on its own. NULL
headers count as none. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored content; a revisit doesn't change them.
CONTENT_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "transfer-encoding")
# Headers of a single connection, which aren't stored at all.
CONNECTION_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "upgrade")


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment and final slash, its host in lower case
    and its parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Of a header given twice the last value counts.
    return F.coalesce(F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda m, e: F.map_concat(F.map_filter(m, lambda k, _: k != e["key"]), F.map_from_entries(F.array(e)))), F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, new: Column) -> Column:
    """``stored`` updated with the permitted headers of ``new``; both with names in lower case."""
    update = F.map_filter(new, lambda k, _: ~k.isin(*CONTENT_HEADERS, *CONNECTION_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(update, k) & ~k.isin(*CONNECTION_HEADERS)), update)


def _agreement(stored: Column, new: Column) -> Column:
    """Whether the validators agree: by entity tag, else by modification date; NULL where neither is in both."""
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    tags = weak(F.try_element_at(stored, F.lit("etag"))) == weak(F.try_element_at(new, F.lit("etag")))
    dates = F.try_element_at(stored, F.lit("last-modified")) == F.try_element_at(new, F.lit("last-modified"))
    return F.coalesce(tags, dates)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, url, captured_at, response_id, status, headers`` of each revisit.

    ``records`` has ``record_id, url, captured_at, record_type`` (``response``
    or ``revisit``) and ``headers``, a map. ``status`` is ``resolved``;
    ``unchecked`` where no validator is in both records; ``changed`` where they
    disagree; or ``missing`` without an earlier response. The last two have no
    headers but their own.
    """
    rows = records.select("record_id", "url", "captured_at", "record_type", _lower_names(F.col("headers")).alias("headers"))
    rows = rows.withColumns({"_key": canonical_url(F.col("url")), "_day": F.to_date("captured_at")})
    revisits = rows.where("record_type = 'revisit'")
    place = F.struct("captured_at", "record_id")
    # Only keys and times are ordered; headers are fetched afterwards.
    slim = rows.where("_key is not null and captured_at is not null and record_type in ('response', 'revisit')")
    slim = slim.select("_key", "_day", "captured_at", "record_id", (F.col("record_type") == "response").alias("_full"))
    days = slim.groupBy("_key", "_day").agg(F.max(F.when(F.col("_full"), place)).alias("_last"))
    carried = F.max("_last").over(Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("_key", "_day", carried.alias("_before"))
    # The order is by seconds and fractions; equal times are not earlier.
    within = Window.partitionBy("_key", "_day").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = slim.withColumn("_today", F.max(F.when(F.col("_full"), place)).over(within)).where("not _full")
    found = same_day.join(days, ["_key", "_day"]).select("record_id", "captured_at", "_key", F.coalesce("_today", "_before").alias("_response")).distinct()
    stored = rows.where("record_type = 'response'").select(F.col("record_id").alias("response_id"), F.col("captured_at").alias("_at"), F.col("headers").alias("_stored"))
    stored = stored.dropDuplicates(["response_id", "_at"])
    matched = found.join(stored, (F.col("_response.record_id") == stored["response_id"]) & (F.col("_response.captured_at") == stored["_at"]))
    matched = matched.select(*(F.col(c).alias(f"_{c}") for c in ("record_id", "captured_at")), F.col("_key").alias("_url"), "response_id", "_stored")
    same = (revisits["record_id"] == matched["_record_id"]) & (revisits["captured_at"] == matched["_captured_at"]) & (revisits["_key"] == matched["_url"])
    joined = revisits.join(matched, same, "left")
    agree = _agreement(F.col("_stored"), F.col("headers"))
    status = F.when(F.col("response_id").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    joined = joined.withColumn("status", status)
    usable = F.col("status").isin("resolved", "unchecked")
    headers = F.when(usable, merged_headers(F.col("_stored"), F.col("headers"))).otherwise(F.col("headers"))
    return joined.select("record_id", "url", "captured_at", F.when(usable, F.col("response_id")).alias("response_id"), "status", headers.alias("headers"))
