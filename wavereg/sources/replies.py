"""Raw HTTP replies of the paged register: validation, page plans and items.

A reply is *valid* when its status is 200 and its body is JSON other than
``null`` or ``false``; it is *accepted* when it is also an object holding an
``items`` array (possibly empty).  A (run, feed) plans pages ``1..n`` where
``n`` comes from page 1's ``totalPages``: a whole positive number or a text
of digits; missing, null or false means one page; anything else is invalid.

Each body is parsed once into a variant.  Selections that pick one reply per
page (the latest accepted one) shuffle only light columns; the chosen
bodies are then joined back by ``fetch_id`` against a counted key table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.extra import json_kind
from ..functions.text import number_text
from ..session import DUPLICATE_KEYS, bounded_broadcast, kept

PAGE_KEY = ["run_id", "feed_id", "page"]
PAIR_KEY = ["run_id", "feed_id"]


def whole_json(text: Column) -> Column:
    """The text as a variant if all of it is one JSON value, else null.

    The parser stops behind the first value and ignores what follows.  Inside
    an array with a mark at its end, anything behind the value shows.  To leave
    out a text, make it null: under a condition each look at it parses it anew.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"@end"]')))
    second, third = (F.try_variant_get(marked, f"$[{i}]", "string") for i in (1, 2))
    return F.when((second == "@end") & third.isNull(), F.try_variant_get(marked, "$[0]", "variant"))


def parse_replies(page_fetches: DataFrame) -> DataFrame:
    """Add ``doc`` (the body as a variant, only for status 200), ``is_valid``,
    ``is_object`` and ``has_items``."""
    page_fetches.sparkSession.conf.set(DUPLICATE_KEYS, "true")
    kind = json_kind("body")
    ok = F.col("http_status") == 200
    parsed = page_fetches.withColumn("kind", F.when(ok, kind)) \
        .withColumn("doc", whole_json(F.when(ok, F.col("body"))))
    valid = (F.coalesce(ok, F.lit(False)) & F.col("doc").isNotNull()
             & ~F.col("kind").isin("n", "f"))
    is_object = valid & (F.col("kind") == "{")
    has_items = is_object & F.try_variant_get("doc", "$.items", "array<variant>").isNotNull()
    return parsed.withColumn("is_valid", valid).withColumn("is_object", is_object) \
        .withColumn("has_items", has_items)


def reply_flags(page_fetches: DataFrame) -> DataFrame:
    """What plans and selections need of each reply, without its body: the flags
    of ``parse_replies``, the number of items and, for page 1, ``planned`` (count,
    valid).  Cached, so the bodies are parsed once."""
    return kept(parse_replies(page_fetches).select(
        "fetch_id", *PAGE_KEY, "requested_at", "http_status", "is_valid", "is_object", "has_items",
        F.size(F.try_variant_get("doc", "$.items", "array<variant>")).alias("n_items"),
        F.when(F.col("page") == 1, page_count(F.col("doc"))).alias("planned")))


def reply_reason(http_status: Column, body: Column, doc: Column, kind: Column,
                 has_items: Column) -> Column:
    """Why a reply cannot be used, checked in order; null for a usable one."""
    return (F.when(http_status.isNull(), "transport")
            .when(http_status == 429, "rate_limited")
            .when(http_status != 200, "http_error")
            .when(body.isNull() | (body == "") | doc.isNull(), "not_json")
            .when(kind.isin("n", "f"), "null_body")
            .when(~has_items, "no_items"))


def page_count(doc: Column) -> Column:
    """``totalPages`` of a page-1 document as a struct (count, valid).

    Missing, null or false gives 1; a whole positive number or digit text
    gives its value; 0, negatives, fractions, other text and true are invalid.
    """
    tp = F.try_variant_get(doc, "$.totalPages", "variant")
    t = F.schema_of_variant(tp)
    as_text = F.try_variant_get(tp, "$", "string")
    as_num = F.try_variant_get(tp, "$", "double")
    digits = F.when(as_text.rlike("^[0-9]+$"), as_text.try_cast("int"))
    whole = F.when((as_num == F.floor(as_num)) & (as_num <= 2147483647), as_num.cast("int"))
    count = (F.when(tp.isNull() | (t == "VOID"), F.lit(1))
             .when(t == "BOOLEAN", F.when(~F.try_variant_get(tp, "$", "boolean"), F.lit(1)))
             .when(t == "STRING", digits)
             .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(None).cast("int"))
             .otherwise(whole))
    good = F.coalesce(count > 0, F.lit(False))
    return F.struct(F.when(good, count).alias("count"), good.alias("valid"))


def total_pages_value(doc: Column) -> Column:
    """``totalPages`` read as an integer when it is a number or digit text."""
    tp = F.try_variant_get(doc, "$.totalPages", "variant")
    t = F.schema_of_variant(tp)
    as_text = F.try_variant_get(tp, "$", "string")
    return (F.when(t == "STRING", F.when(as_text.rlike("^[0-9]+$"), as_text.try_cast("int")))
            .when(t.isin("VOID", "BOOLEAN") | t.startswith("OBJECT") | t.startswith("ARRAY"),
                  F.lit(None).cast("int"))
            .otherwise(F.try_variant_get(tp, "$", "int")))


def latest_per_page(replies: DataFrame, condition: Column) -> DataFrame:
    """Per (run, feed, page), the ``fetch_id`` of the latest reply meeting
    ``condition`` by ``requested_at``, ties by larger ``fetch_id``.

    A max over a (requested_at, fetch_id) struct is a combinable aggregate,
    so only one small row per page reaches the shuffle.
    """
    chosen = replies.filter(condition).groupBy(*PAGE_KEY).agg(
        F.max(F.struct("requested_at", "fetch_id")).alias("m"))
    return chosen.select(*PAGE_KEY, F.col("m.fetch_id").alias("fetch_id"))


def pick(replies: DataFrame, chosen: DataFrame) -> DataFrame:
    """The replies whose ``fetch_id`` is in ``chosen`` (a counted key table)."""
    return replies.join(bounded_broadcast(chosen.select("fetch_id")), "fetch_id", "left_semi")


def page_one_counts(flags: DataFrame, condition: Column) -> DataFrame:
    """(run, feed, count, valid) from the latest page-1 reply meeting
    ``condition``."""
    return flags.filter((F.col("page") == 1) & condition).groupBy(*PAIR_KEY) \
        .agg(F.max_by("planned", F.struct("requested_at", "fetch_id")).alias("planned")) \
        .select(*PAIR_KEY, "planned.count", "planned.valid")


def planned_pages(counts: DataFrame) -> DataFrame:
    """Pages 1..count of every valid (run, feed)."""
    return counts.filter(F.col("valid")).select(
        *PAIR_KEY, F.explode(F.sequence(F.lit(1), F.col("count"))).alias("page"))


def item_rows(replies: DataFrame) -> DataFrame:
    """One row per element of each reply's ``items`` array with its 0-based
    position; empty arrays and unusable replies give no row.

    Unusable replies get no array instead of being filtered out: a filter moves
    below the parsing and parses each body again for every mention.
    """
    items = F.when(F.col("is_object"), F.try_variant_get("doc", "$.items", "array<variant>"))
    return replies.select("*", F.posexplode(items).alias("pos", "item")).drop("doc", "body")


def integral_id(item: Column, key: str = "licenceID") -> Column:
    """A numeric item field as a 64-bit integer; null if absent, text, or not
    a whole number."""
    v = F.try_variant_get(item, f"$.{key}", "variant")
    t = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_num = F.try_variant_get(v, "$", "double")
    numeric = ~(t.isin("STRING", "BOOLEAN", "VOID") | t.startswith("OBJECT") | t.startswith("ARRAY"))
    return F.when(numeric & (as_num == as_long.cast("double")), as_long)


def item_text(item: Column, key: str) -> Column:
    """An item field as text: strings as served, numbers in shortest form."""
    return value_text(F.try_variant_get(item, f"$.{key}", "variant"))


def item_texts(item: Column, keys: list[str]) -> Column:
    """Several fields as an array of texts.  One expression serves all of them:
    written out for each field, it makes too much code for one method."""
    return F.transform(F.array(*[F.try_variant_get(item, f"$.{key}", "variant") for key in keys]), value_text)


def value_text(v: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    return F.when(F.schema_of_variant(v).isin("DOUBLE", "FLOAT"), number_text(F.try_variant_get(v, "$", "double"))).otherwise(text)


def accepted_selection(flags: DataFrame) -> DataFrame:
    """Latest accepted reply per page: (run_id, feed_id, page, fetch_id)."""
    return latest_per_page(flags, F.col("has_items"))


def pair_status(flags: DataFrame, selection: DataFrame) -> DataFrame:
    """Per (run, feed) with an accepted page 1: its count, validity, and
    whether every page 1..count has an accepted reply (``complete``).

    Page counts come from the latest accepted page-1 reply.
    """
    counts = page_one_counts(flags, F.col("has_items"))
    plan = planned_pages(counts)
    have = plan.join(selection.select(*PAGE_KEY), PAGE_KEY, "left_semi") \
        .groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("have"))
    out = counts.join(have, PAIR_KEY, "left")
    complete = F.col("valid") & (F.coalesce("have", F.lit(0)) == F.col("count"))
    return out.select(*PAIR_KEY, "count", "valid", complete.alias("complete"))
