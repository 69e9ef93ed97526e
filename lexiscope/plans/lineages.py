"""Branches of the language tree: which are about to vanish, and which languages carry a branch alone.

A language sits at the folder of its current file, and every folder above it is a branch that holds it.
Branch totals are partial aggregates over (language, folder above it), so a family with a large share of all
languages is summed up in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.operators.graph import materialize
from lexiscope.operators.ranks import ranked_by
from lexiscope.plans import catalogue as C
from lexiscope.sources.tables import languoid_files

TREE = "languoids/tree/"


def placed_languages(files: DataFrame) -> DataFrame:
    """Catalogue rows below the tree's root: glottocode, name, status, and folders, the names from the top family down."""
    documents = materialize(C.languoid_documents(files))
    entries, _ = C.shred_documents(documents)
    rows = C.passing_candidates(C.catalogue_candidates(entries))
    inside = F.split(F.substring(F.col("path"), len(TREE) + 1, 1 << 30), "/")
    folders = documents.where(F.col("path").startswith(TREE)).select("glottocode", F.slice(inside, 1, F.size(inside) - 1).alias("folders"))
    return rows.select("glottocode", "name", "status").join(folders.where(F.size("folders") > 0), "glottocode")


def _endangered(status):
    """Status known and not 'not endangered'."""
    return F.coalesce(status != "not endangered", F.lit(False))


def _branch(folders, depth):
    return F.concat(F.lit(TREE), F.array_join(F.slice(folders, 1, depth), "/"))


def _folders_above(languages: DataFrame, *columns: str) -> DataFrame:
    """One row per language and folder at or above it, with the folder's depth."""
    return languages.select(*columns, "folders", F.explode(F.sequence(F.lit(1), F.size("folders"))).alias("depth"))


def lineages_at_risk(languages: DataFrame) -> DataFrame:
    """(branch, languages, living): the largest branches in which every language still spoken is endangered.

    languages: placed_languages(). At least one language of such a branch isn't extinct yet. A branch inside
    another one at risk is left out; the folder between them would be at risk as well, so only the enclosing
    folder needs to be looked at.
    """
    above = _folders_above(languages, "status")
    enclosing = F.when(F.col("depth") > 1, _branch(F.col("folders"), F.col("depth") - 1))
    totals = (above.groupBy(_branch(F.col("folders"), F.col("depth")).alias("branch"), enclosing.alias("enclosing"))
              .agg(F.count("*").alias("languages"), F.count(F.when(F.coalesce(F.col("status") != "extinct", F.lit(True)), 1)).alias("living"),
                   F.min(_endangered(F.col("status"))).alias("all_endangered")))
    at_risk = materialize(totals.where("all_endangered and living > 0"))
    inner = at_risk.select(F.col("branch").alias("enclosing"))
    return at_risk.join(inner, "enclosing", "left_anti").select("branch", "languages", "living")


def irreplaceable_languages(languages: DataFrame) -> DataFrame:
    """The endangered languages still spoken, ranked by how much of their family each carries alone.

    languages: placed_languages(). A family is shared out evenly among its branches with a living language, and each
    branch among its own, down to the single language: its share is one in one_in. So an isolate has 1, and the
    shares of a family's living languages add up to its whole. A language whose own folder holds further ones is one
    branch beside them. Columns: rank (equal shares share one), glottocode, name, status, family and one_in, which
    stays at the greatest BIGINT where it would pass it.
    """
    living = materialize(languages.where(F.coalesce(F.col("status") != "extinct", F.lit(True))))
    above = _folders_above(living, "glottocode").withColumn("branch", _branch(F.col("folders"), F.col("depth")))
    # no folder's name holds a '/', so it can stand for the language placed at the folder itself
    part = F.coalesce(F.get("folders", F.col("depth")), F.lit("/"))
    parts = above.groupBy("branch").agg(F.count_distinct(part).alias("parts"))
    most = F.lit((1 << 63) - 1)
    shares = (above.join(parts, "branch").groupBy("glottocode")
              .agg(F.reduce(F.collect_list("parts"), F.lit(1).cast("long"), lambda a, b: F.coalesce(F.try_multiply(a, b), most)).alias("one_in")))
    wanted = living.where(_endangered(F.col("status"))).select("glottocode", "name", "status", F.col("folders")[0].alias("family"))
    return ranked_by(materialize(wanted.join(shares, "glottocode")), "one_in").select("rank", "glottocode", "name", "status", "family", "one_in")


def irreplaceable_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which endangered languages would take the largest part of their family with them."""
    return irreplaceable_languages(placed_languages(languoid_files(spark, data_dir)))


def lineages_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest branches of the language tree that are about to vanish."""
    return lineages_at_risk(placed_languages(languoid_files(spark, data_dir)))
