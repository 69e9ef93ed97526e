"""Saved responses of the knowledge-graph lookup.

A page is good when its HTTP status is 200 and its body is a JSON object whose results.bindings is
an array. Bodies are parsed into Spark's VARIANT type (try_parse_json), which tells malformed text
from well-formed JSON of the wrong shape; from_json could not, since it folds both into NULL. The
parser stops after the first JSON value, so a body is parsed as the first element of an array that
ends with the body's own digest: text after the value then breaks the array or hides the digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lexiscope import schemas

_BINDINGS = "try_variant_get(v, '$[0].results.bindings', 'array<variant>')"


def _with_parsed_body(pages: DataFrame) -> DataFrame:
    """pages with v, an array of the parsed body and its digest. Of repeated member names the last counts."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return pages.withColumn("v", F.expr("try_parse_json(concat('[', body, ',\"', md5(body), '\"]'))"))


def _is_json() -> Column:
    return F.coalesce(F.expr("try_variant_get(v, '$[1]', 'string') = md5(body)"), F.lit(False))


def judged_pages(pages: DataFrame) -> DataFrame:
    """pages with reason, why a page is unusable ('http_status', 'malformed_json', 'wrong_shape'; NULL for
    a good page), and n_bindings, the array length of a good page."""
    arr = F.expr(_BINDINGS)
    reason = (F.when(F.col("http_status") != 200, "http_status").when(~_is_json(), "malformed_json")
              .when(arr.isNull(), "wrong_shape"))
    return (_with_parsed_body(pages).withColumn("reason", reason)
            .withColumn("n_bindings", F.when(F.col("reason").isNull(), F.size(arr))).drop("v"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """The judged pages without their bodies."""
    return judged_pages(pages).select("page_id", "batch_no", "attempt", "fetched_at", "http_status", "reason",
                                      "n_bindings")


def chosen_pages(classified: DataFrame) -> DataFrame:
    """Per batch, the good page with the latest fetched_at, ties to the greatest page_id."""
    good = classified.where(F.col("reason").isNull())
    best = good.groupBy("batch_no").agg(F.max(F.struct("fetched_at", "page_id", "n_bindings")).alias("b"))
    return best.select("batch_no", F.col("b.page_id").alias("page_id"), F.col("b.n_bindings").alias("n_bindings"))


def page_bindings(pages: DataFrame) -> DataFrame:
    """One row per element of each page's bindings array: (page_id, batch_no, position, variables...)."""
    parsed = _with_parsed_body(pages).select("page_id", "batch_no", "v")
    exploded = parsed.select("page_id", "batch_no", F.posexplode(F.expr(_BINDINGS)).alias("position", "b"))
    values = [F.coalesce(F.expr(f"try_variant_get(b, '$.{var}.value', 'string')"), F.lit("")).alias(var)
              for var in schemas.BINDING_VARIABLES]
    return exploded.select("page_id", "batch_no", F.col("position").cast("int"), *values)


def sparql_bindings(pages: DataFrame) -> DataFrame:
    """Bindings of the chosen good page of every batch, with seq = (batch_no, position)."""
    chosen = chosen_pages(classify_pages(pages)).select("page_id")
    kept = pages.join(chosen, "page_id", "left_semi")
    return page_bindings(kept).drop("page_id")


def page_rejects(pages: DataFrame) -> DataFrame:
    """Unusable pages with their reason, plus one 'batch_missing' row per batch without a good page."""
    classified = classify_pages(pages)
    bad = classified.where(F.col("reason").isNotNull()).select("page_id", "batch_no", "reason")
    usable = classified.groupBy("batch_no").agg(F.max(F.col("reason").isNull()).alias("usable"))
    missing = usable.where(~F.col("usable")).select(F.lit(None).cast("bigint").alias("page_id"), "batch_no",
                                                     F.lit("batch_missing").alias("reason"))
    return bad.unionByName(missing)


def lookup_batch_status(pages: DataFrame) -> DataFrame:
    """Per batch: tries, failed tries, status of the latest try, usable, and bindings of the chosen page."""
    classified = classify_pages(pages)
    good = F.col("reason").isNull()
    best = F.max(F.when(good, F.struct("fetched_at", "page_id", "n_bindings")))
    agg = classified.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(~good, 1)).alias("failed"),
        F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
        F.max(good).alias("usable"),
        best.alias("best"))
    return agg.select("batch_no", "tries", "failed", F.col("last.http_status").alias("last_status"), "usable",
                      F.coalesce(F.col("best.n_bindings").cast("bigint"), F.lit(0).cast("bigint")).alias("bindings"))


# Fields the people-group pager asks for, in request order.
PEOPLE_PAGE_FIELDS = ["ROL3", "PrimaryLanguageName", "PopulationPGAC"]


def people_group_pages(pages: DataFrame, fields: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Saved people-group pages (page_no, fetched_at, body) to records, and unusable pages.

    A page body must be a JSON array of objects; each element becomes one record (page_no, pos,
    fetched_at, fields as text, NULL when absent), and an empty page adds none. Pages that are not
    JSON, or JSON of another shape, are returned separately with reason 'malformed_json' or
    'wrong_shape' instead of being read as empty.
    """
    fields = fields or PEOPLE_PAGE_FIELDS
    arr = F.expr("try_variant_get(v, '$[0]', 'array<variant>')")
    reason = F.when(~_is_json(), "malformed_json").when(arr.isNull(), "wrong_shape")
    classified = _with_parsed_body(pages).withColumn("reason", reason)
    rejects = classified.where(F.col("reason").isNotNull()).select("page_no", "fetched_at", "reason")
    good = classified.where(F.col("reason").isNull())
    exploded = good.select("page_no", "fetched_at", F.posexplode(arr).alias("pos", "e"))
    values = [F.expr(f"try_variant_get(e, '$.{f}', 'string')").alias(f) for f in fields]
    records = exploded.select("page_no", F.col("pos").cast("int"), "fetched_at", *values)
    return records, rejects
