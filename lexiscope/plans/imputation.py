"""Learned and estimated values for languages the sources leave incomplete.

status_imputation learns how endangerment statuses are spread in each macroarea and predicts one of the six for every
catalogue row. A prediction for a language with a known status never uses that status: the languages are dealt into
folds by the last character of their glottocode, and a fold is predicted from the others. The model consists of
counts, so a fold's own counts are simply taken off again, and all folds together cost one pass.

speaker_count_imputation estimates a speaker count for catalogue languages without one, from the
median count of languages with the same macroarea and status (falling back to status, then to all
languages); the medians are mergeable sketches, so hot groups cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope import schemas
from lexiscope.operators.graph import materialize

#: How many languages of the whole world count as much as those of a language's own macroarea.
PRIOR_ROWS = 5.0


def status_imputation(profile: DataFrame, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """(glottocode, predicted_status, labelled) for every catalogue row.

    profile(glottocode, macroareas, status, ...). labelled: the status is one of the six. The prediction is the status
    most frequent among labelled languages of the same macroareas, where prior_rows further languages stand
    for the spread over the whole world. Languages in the row's own fold don't count if it is labelled itself.
    """
    rows = materialize(profile.select("glottocode", F.coalesce("macroareas", F.lit("")).alias("area"), "status",
                                      F.coalesce(F.col("status").isin(*schemas.STATUSES), F.lit(False)).alias("labelled"))
                       .withColumn("fold", F.when(F.col("labelled"), F.coalesce(F.substring("glottocode", -1, 1), F.lit("")))))
    counts = materialize(rows.where("labelled").groupBy("area", "status", "fold").agg(F.count("*").alias("n")))
    in_area = counts.groupBy("area", "status").agg(F.sum("n").alias("area_rows"))
    in_world = counts.groupBy("status").agg(F.sum("n").alias("world_rows"))
    world_fold = counts.groupBy("status", "fold").agg(F.sum("n").alias("world_fold_rows"))
    # one row for each macroarea, fold and status, however many languages there are
    asked = rows.select("area", "fold").distinct().withColumn("status", F.explode(F.array(*map(F.lit, schemas.STATUSES))))
    known = (asked.join(in_area, ["area", "status"], "left").join(in_world, "status", "left")
             .join(counts.withColumnRenamed("n", "area_fold_rows"), ["area", "status", "fold"], "left").join(world_fold, ["status", "fold"], "left")
             .na.fill(0, ["area_rows", "world_rows", "area_fold_rows", "world_fold_rows"]))
    others = F.col("world_rows") - F.col("world_fold_rows")
    total = F.greatest(F.sum(others).over(Window.partitionBy("area", "fold")), F.lit(1))
    score = F.col("area_rows") - F.col("area_fold_rows") + prior_rows * others / total
    best = known.withColumn("score", score).groupBy("area", "fold").agg(F.min_by("status", F.struct(-F.col("score"), F.col("status"))).alias("predicted_status"))
    best = best.select(F.col("area").alias("of_area"), F.col("fold").alias("of_fold"), "predicted_status")
    return rows.join(best, (F.col("area") == F.col("of_area")) & F.col("fold").eqNullSafe(F.col("of_fold"))).select(
        "glottocode", "predicted_status", "labelled")


def status_model_quality(profile: DataFrame) -> DataFrame:
    """How well statuses are predicted, over all labelled languages and for each fold of them.

    Columns: split ('all', or 'ending_<character>' for the languages whose glottocode ends in it), scored_rows,
    accuracy, and majority_share, the accuracy of always predicting the status that is most frequent of all.
    """
    scored = materialize(status_imputation(profile).where("labelled").join(profile.select("glottocode", "status"), "glottocode"))
    most = scored.groupBy("status").count().agg(F.min_by("status", F.struct(-F.col("count"), F.col("status")))).scalar()
    hits = scored.select(F.explode(F.array(F.lit("all"), F.concat(F.lit("ending_"), F.substring("glottocode", -1, 1)))).alias("split"),
                         (F.col("status") == F.col("predicted_status")).cast("double").alias("hit"), (F.col("status") == most).cast("double").alias("most"))
    return hits.groupBy("split").agg(F.count("*").alias("scored_rows"), F.avg("hit").alias("accuracy"), F.avg("most").alias("majority_share"))


def speaker_count_imputation(profile: DataFrame) -> DataFrame:
    """Observed speaker counts, and estimates where none is observed.

    Columns: glottocode, iso639_3, speaker_count (observed or NULL), estimated_speakers, basis
    ('observed', 'macroarea_status', 'status', 'all' or 'none' when no language has a count).
    """
    known = profile.where(F.col("speaker_count").isNotNull())
    med = lambda: F.percentile_approx(F.col("speaker_count").cast("double"), 0.5, 10000)
    by_area_status = known.groupBy(F.col("macroareas").alias("a1"), F.col("status").alias("s1")).agg(med().alias("m1"))
    by_status = known.groupBy(F.col("status").alias("s2")).agg(med().alias("m2"))
    overall = known.select(med()).scalar()
    joined = profile.join(by_area_status, (F.col("macroareas") == F.col("a1")) & F.col("status").eqNullSafe(F.col("s1")),
                          "left")
    joined = joined.join(by_status, F.col("status").eqNullSafe(F.col("s2")), "left").withColumn("m3", overall)
    observed = F.col("speaker_count").isNotNull()
    estimate = F.coalesce(F.col("speaker_count").cast("double"), F.col("m1"), F.col("m2"), F.col("m3"))
    basis = (F.when(observed, "observed").when(F.col("m1").isNotNull(), "macroarea_status")
             .when(F.col("m2").isNotNull(), "status").when(F.col("m3").isNotNull(), "all").otherwise("none"))
    return joined.select("glottocode", "iso639_3", "speaker_count",
                         F.round(estimate).cast("bigint").alias("estimated_speakers"), basis.alias("basis"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def status_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.profile import profile_job
    return status_imputation(profile_job(spark, data_dir))


def status_model_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.profile import profile_job
    return status_model_quality(materialize(profile_job(spark, data_dir)))


def speaker_count_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.profile import profile_job
    return speaker_count_imputation(profile_job(spark, data_dir))
