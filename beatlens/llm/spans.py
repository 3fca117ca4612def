"""Replace character spans of texts, with built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Spans that are cut out of one part of the text.
BLOCK_SPANS = 64


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. Inside the functions of array operators a plain column expression is computed for every entry; this one isn't."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_labels(text: Column, spans: Column) -> Column:
    """``text`` with each span (``start, end, label``; sorted, not overlapping) replaced by its label.

    Finding a character counts from the start of a string, so a long text is first cut into parts with some spans each.
    """

    def part(spans: Column, first: Column) -> Column:
        block = F.slice(spans, first + 1, BLOCK_SPANS)
        begin = F.when(first == 0, 0).otherwise(F.get(spans, first - 1)["end"]).cast("int")
        length = (F.element_at(block, -1)["end"] - begin).cast("int")
        return F.struct(block.alias("spans"), begin.alias("begin"), F.substring(text, begin + 1, length).alias("text"))

    def labelled(p: Column) -> Column:
        last = lambda i: F.when(i == 0, p["begin"]).otherwise(F.get(p["spans"], i - 1)["end"]).cast("int")
        return F.array_join(F.transform(p["spans"], lambda s, i: F.concat(F.substring(p["text"], last(i) - p["begin"] + 1, (s["start"] - last(i)).cast("int")), s["label"])), "")

    firsts = F.sequence(F.lit(0), F.size(spans) - 1, F.lit(BLOCK_SPANS))
    parts = F.transform(firsts, lambda first: computed_once(part(spans, first), labelled))
    rest = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)


def replaced(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans of ``spans`` (``_doc, _cuts``; one row per document) replaced in ``text``."""
    joined = docs.join(spans, docs["doc_id"] == spans["_doc"], "left")
    text = F.when(F.col("_cuts").isNull(), docs["text"]).otherwise(with_labels(docs["text"], F.col("_cuts")))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
