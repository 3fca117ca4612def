"""Find personal data, and terms that give it away, with built-in functions only.

Email and IP addresses, card and phone numbers are found by pattern. A term that
occurs in the same documents as such a value may reveal it even when the value is
removed. How strongly is estimated from the corpus: of the information in the
value (the rarer it is, the more), the share that a reader of the term gains.
Terms above a threshold are reported as spans too.

Rare words meet rare values by chance, so the estimate is bounded: given that a
document of the value has the term, hardly any word as rare may be expected in as
many of the value's other documents. Two documents are usually enough. A single
one has many words of its own and can't show which of them belong to the value.
Copies of a document, or of the passage around a value, are one document here.

Spans are offsets in characters, with the end exclusive.

Odd input: NULL texts count as empty. Rows with a NULL id get the spans of the
patterns only. Repeated rows are treated alike. An empty table gives no rows. Other
columns may have any names; ``sanitised`` returns them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.spans import computed_once, with_labels
from beatlens.sources.tables import broadcast_if_bounded, fresh_dir, read_table

# Each pattern starts where a longer match can't have begun, so long runs of one kind of character take one attempt.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Only runs of 12 to 19 digits, so that texts full of other numbers have no matches.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "phone": "+"}
KINDS = (*PATTERNS, "term")
LETTERS = r"(?<!\p{L})\p{L}{3,}+"
CONTEXT_CHARS = 60
THRESHOLD = 0.9
# How many terms may be expected with a value by chance where one is taken to reveal it.
CHANCE = 0.05
SKETCH_HASHES = 8
# Matches of a text whose places are added up together.
BLOCK_SPANS = 64
SPAN = "struct<start: int, rank: int, end: int, value: string, near: bigint>"


def _near(pairs: Column, x: Column, i: Column) -> Column:
    """Hash of the words around a match, up to the next match on either side. Words that the context cuts are left out."""
    before = F.concat(F.coalesce(F.get(pairs, i - 1)["value"], F.lit("")), x["between"])
    after = F.concat_ws("", F.get(pairs, i + 1)["between"], F.get(pairs, i + 1)["value"])
    cut_before, cut_after = F.regexp_replace(F.right(before, F.lit(CONTEXT_CHARS)), r"^\p{L}+", ""), F.regexp_replace(F.left(after, F.lit(CONTEXT_CHARS)), r"\p{L}+$", "")
    left = F.when(F.length(before) > CONTEXT_CHARS, cut_before).otherwise(before)
    right = F.when(F.length(after) > CONTEXT_CHARS, cut_after).otherwise(after)
    return F.xxhash64(F.lower(F.concat_ws(" ", left, right)))


def _found(text: Column, pattern: Column, rank: int) -> Column:
    """All matches in order; what lies between them gives their places.

    Adding to an array copies it, so places are added up in blocks: first over the blocks, then within each.
    """
    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda b, v: F.struct(b.alias("between"), v.alias("value")))

    def measured(x: Column, i: Column, pairs: Column) -> Column:
        size = F.coalesce(F.length(x["value"]), F.lit(0))
        return F.struct(F.length(x["between"]).alias("skip"), size.alias("size"), x["value"].alias("value"), F.when(x["value"].isNotNull(), _near(pairs, x, i)).alias("near"))

    def blocks_of(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(BLOCK_SPANS)), lambda b: F.slice(pairs, b + 1, BLOCK_SPANS))

    def begins(blocks: Column) -> Column:
        end = lambda at, block: F.aggregate(block, F.element_at(at, -1), lambda n, x: n + x["skip"] + x["size"])
        return F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.array_append(at, end(at, block)))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["skip"]
        end = begin + x["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), x["value"].alias("value"), x["near"].alias("near"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    def within(block: Column, begin: Column) -> Column:
        return F.coalesce(F.aggregate(block, F.struct(begin.alias("at"), none.alias("spans")), add, lambda acc: acc["spans"]), none)

    sized = computed_once(pairs, lambda p: F.transform(p, lambda x, i: measured(x, i, p)))
    located = computed_once(computed_once(sized, blocks_of), lambda b: F.flatten(F.zip_with(b, begins(b), within)))
    # The last entry is the text behind the last match.
    return F.filter(located, lambda s: s["value"].isNotNull())


def _checked(kind: str, spans: Column) -> Column:
    """The matches that hold what ``kind`` asks for; the others are dropped."""
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _of_kind(spans: Column, rank: int) -> Column:
    return F.filter(spans, lambda s: s["rank"] == rank)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_patterns(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base``, the valid pattern matches of ``text``, by start and kind."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast(f"array<{SPAN}>")
    found = {}
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
        found[f"_{kind}"] = F.when(possible, _found(text, F.lit(pattern), rank)).otherwise(none)
    docs = docs.withColumns(found)
    valid = [_checked(kind, F.col(f"_{kind}")) for kind in PATTERNS]
    return docs.withColumn("_base", F.array_sort(F.concat(*valid))).drop(*found)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _sketch(words: Column) -> Column:
    """The smallest hashes of all runs of three words; near copies have some in common."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, 3)))
    return F.transform(F.sequence(F.lit(1), F.lit(SKETCH_HASHES)), lambda seed: F.array_min(F.transform(runs, lambda r: F.xxhash64(r, seed))))


def _values(holders: DataFrame) -> DataFrame:
    """``doc_id, value, keys``: each value of a document, with hashes of which copies share some."""
    spans = holders.select("doc_id", "sketch", F.explode("_base").alias("s"))
    values = spans.select("doc_id", F.lower("s.value").alias("value"), F.array_append("sketch", F.col("s.near")).alias("keys"))
    return values.groupBy("doc_id", "value").agg(F.min("keys").alias("keys"))


def _by_chance(k: Column, n: Column, share: Column, alike: Column) -> Column:
    """How many of ``alike`` words in ``n`` documents are expected, by chance, in ``k`` of those that
    hold ``share`` of the corpus, if one document that has them is given (Chernoff's bound)."""
    given = F.greatest(F.lit(1.0), alike * n * share)
    k, n = k - 1, n - 1
    missed = F.when(n > k, (n - k) * F.log((1 - k / n) / (1 - share))).otherwise(0.0)
    return F.when((k > 0) & (k > share * n), given * F.exp(-k * F.log(k / n / share) - missed)).otherwise(given)


def revealing_terms(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, terms``: the terms in each document that reveal a protected value."""
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    words = rows.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0)))).alias("term"))
    n_term = _stored(words.groupBy("term").agg(F.count("*").alias("n_term")), "term-counts")
    alike = n_term.groupBy(F.col("n_term").alias("n")).agg(F.count("*").alias("alike"))
    total = rows.agg(F.count("*").alias("n_docs")).crossJoin(n_term.agg(F.sum("n_term").alias("n_words")))

    # The letters of a value are no terms beside it.
    beside = F.regexp_extract_all(F.regexp_replace(F.lower("text"), PATTERNS["email"], " "), F.lit(LETTERS), F.lit(0))
    holders = with_patterns(rows).where(F.size("_base") > 0).withColumn("words", beside)
    holders = _stored(holders.select("doc_id", "_base", F.array_distinct("words").alias("terms"), _sketch(F.col("words")).alias("sketch")), "holders")
    values = _stored(_values(holders), "values")

    # Of documents that share a key only the first is evidence; it stands for the others.
    keys = values.select("doc_id", "value", F.posexplode("keys").alias("which", "key"))
    first = keys.groupBy("value", "which", "key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    apart = first.groupBy("value", "doc_id").agg(F.count("*").alias("firsts"), (F.sum("n") / (SKETCH_HASHES + 1)).alias("stands_for"))
    apart = apart.where(F.col("firsts") == SKETCH_HASHES + 1).drop("firsts")
    sizes = holders.select("doc_id", F.size("terms").alias("size")).dropDuplicates(["doc_id"])
    holder = F.bit_xor(F.xxhash64("doc_id", "stands_for"))
    held = apart.join(sizes, "doc_id").groupBy("value").agg(F.sum("size").alias("size"), F.count("*").alias("n_apart"), holder.alias("holders"))
    # One document is no evidence. Values of the same documents have the same terms beside them, so one stands for all.
    held = held.where("n_apart > 1")
    n_value = values.groupBy("value").agg(F.count("*").alias("n_value")).join(held, "value")
    n_value = n_value.groupBy("holders", "n_apart", "n_value", "size").agg(F.min("value").alias("value"))
    n_value = n_value.select("value", "n_value", "size").crossJoin(F.broadcast(total))
    # A term in more documents than this can't reveal the value.
    most = F.col("n_value") * F.pow(F.col("n_docs") / F.col("n_value"), F.lit(1 - threshold)) + 1e-6
    apart = _stored(apart.join(n_value.where("n_docs > n_value").withColumn("most", most), "value"), "evidence")

    rarest = apart.groupBy("doc_id").agg(F.max("most").alias("limit"))
    terms = holders.join(rarest, "doc_id").select("doc_id", "limit", F.explode("terms").alias("term")).distinct()
    terms = terms.join(n_term, "term").where(F.col("n_term") <= F.col("limit")).drop("limit")
    met = terms.join(apart, "doc_id").where(F.col("n_term") <= F.col("most"))
    pairs = met.groupBy("value", "term", "n_term", "n_value", "size", "n_docs", "n_words").agg(F.count("*").alias("k"), F.sum("stands_for").alias("n_both"))
    pairs = pairs.withColumn("n_both", F.least("n_both", "n_term")).withColumn("n", F.col("k") + F.round(F.col("n_term") - F.col("n_both")).cast("bigint"))
    known = pairs.join(F.broadcast(alike), "n", "left")
    information = F.log2(F.col("n_docs") / F.col("n_value"))
    gained = information + F.log2(F.col("n_both") / F.col("n_term"))
    chance = _by_chance(F.col("k"), F.col("n"), F.least(F.col("size") / F.col("n_words"), F.lit(0.999)), F.coalesce("alike", F.lit(1)))
    revealing = known.where((gained >= threshold * information) & (chance <= CHANCE)).select("term").distinct()
    revealing = broadcast_if_bounded(_stored(revealing, "revealing-terms"))
    return words.join(revealing, "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def with_private_spans(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``row, text, _base, _spans``: each row of ``docs`` whole, its pattern matches, and these with revealing terms."""
    terms = revealing_terms(docs, threshold).select(F.col("doc_id").alias("_doc"), "terms")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    rows = with_patterns(rows.join(broadcast_if_bounded(_stored(terms, "terms")), F.col("doc_id") == F.col("_doc"), "left"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    none = F.array().cast(f"array<{SPAN}>")
    rows = rows.withColumn("_terms", F.when(F.col("terms").isNull(), none).otherwise(_found(F.coalesce("text", F.lit("")), pattern, len(PATTERNS))))
    free = F.filter("_terms", lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return rows.select("row", "text", "_base", F.array_sort(F.concat("_base", free)).alias("_spans"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_spans(docs: DataFrame) -> DataFrame:
    """Per document the number of matches of each pattern, their digest, and all spans as ``kind:start:end``."""
    rows = with_private_spans(docs.select("doc_id", "text"))
    counts = [F.size(_of_kind(F.col("_base"), rank)).cast("bigint").alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)]
    return rows.select("row.doc_id", *counts, F.sha2(_listed(F.col("_base")), 256).alias("base_sha256"), _listed(F.col("_spans")).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with each private span of ``text`` generalised to its kind, such as ``<email>``."""
    rows = with_private_spans(docs)
    kinds = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    part = "struct<start: int, end: int, label: string>"

    def join(acc: Column, s: Column) -> Column:
        """Overlapping spans become one."""
        last = F.try_element_at(acc, F.lit(-1))
        new = F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("label"))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["label"].alias("label"))
        return F.when(last["end"] > s["start"], F.array_append(F.slice(acc, 1, F.size(acc) - 1), longer)).otherwise(F.array_append(acc, new))

    rows = rows.withColumn("_cuts", F.aggregate("_spans", F.array().cast(f"array<{part}>"), join))
    return rows.select(*(with_labels(F.col("text"), F.col("_cuts")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def run_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return private_spans(read_table(spark, tables_dir, "documents"))
