"""People-group records to one speaker count and modal language name per catalogue ISO code.

The records are heavily skewed: one language code may hold a large share of all rows. Every
aggregate here (sum, mode, counts, sketches) is partially pre-aggregated in each task before the
shuffle, so a hot code costs one small buffer per task, never one huge group in one task. The key
table is bounded (at most 26^3 codes) and is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiscope.functions import is_decimal_text, is_iso_code, number_or_zero, strip_ws, truncate_to_long
from lexiscope.operators.keys import coverage, drop_keys, restrict_to_keys
from lexiscope.sources.tables import people_groups

PEOPLE_COLUMNS = ["PeopleID3", "ROG3", "PeopNameInCountry", "ROL3", "PrimaryLanguageName", "PopulationPGAC",
                  "page_no", "pos", "fetched_at"]


def normalize_code(c):
    """A people-group language code: Unicode white space stripped, then lower-cased."""
    return F.lower(strip_ws(c))


def people_group_records(pg: DataFrame) -> DataFrame:
    """Typed records: normalised code and population as DECIMAL(38,6), bad or missing as 0."""
    return pg.select("PeopleID3", "page_no", "pos", "fetched_at",
                     normalize_code(F.col("ROL3")).alias("code"),
                     F.col("PrimaryLanguageName").alias("language_name"),
                     number_or_zero(F.col("PopulationPGAC")).alias("population"))


def bad_population(c):
    """Population text that is neither NULL, empty after trimming, nor a number."""
    t = strip_ws(c)
    return t.isNotNull() & (t != "") & ~F.coalesce(is_decimal_text(t), F.lit(False))


def people_group_quarantine(pg: DataFrame) -> DataFrame:
    """One row per fault of a record: 'bad_code' or 'bad_population', with the raw text."""
    code = normalize_code(F.col("ROL3"))
    faults = F.filter(F.array(
        F.when(~is_iso_code(code), F.struct(F.lit("bad_code").alias("reason"), F.col("ROL3").alias("raw"))),
        F.when(bad_population(F.col("PopulationPGAC")),
               F.struct(F.lit("bad_population").alias("reason"), F.col("PopulationPGAC").alias("raw"))),
    ), lambda x: x.isNotNull())
    return pg.select("PeopleID3", "page_no", "pos", "fetched_at", F.inline(faults))


def people_uncastable(pg: DataFrame) -> DataFrame:
    """Populations that are not numbers: (source, record_id, column_name, value)."""
    return pg.where(bad_population(F.col("PopulationPGAC"))).select(
        F.lit("people_groups").alias("source"), F.col("PeopleID3").cast("string").alias("record_id"),
        F.lit("PopulationPGAC").alias("column_name"), F.col("PopulationPGAC").alias("value"))


def speaker_counts(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key code: the most frequent language name (ties to the smallest) and the summed population."""
    kept = restrict_to_keys(records, keys, "code")
    agg = kept.groupBy("code").agg(F.mode("language_name", True).alias("language_name"),
                                   F.sum("population").alias("total"))
    return agg.select(F.col("code").alias("iso639_3"), "language_name",
                      truncate_to_long(F.col("total")).alias("speaker_count"))


def well_formed_speaker_counts(records: DataFrame) -> DataFrame:
    """Speaker counts for every well-formed code, without restricting to the catalogue's keys."""
    kept = records.where(is_iso_code(F.col("code")))
    agg = kept.groupBy("code").agg(F.mode("language_name", True).alias("language_name"),
                                   F.sum("population").alias("total"))
    return agg.select(F.col("code").alias("iso639_3"), "language_name",
                      truncate_to_long(F.col("total")).alias("speaker_count"))


def people_group_latest(pg: DataFrame) -> DataFrame:
    """Latest record per PeopleID3: greatest fetched_at, then page_no, then pos, then whole row."""
    order = F.struct(F.col("fetched_at").alias("_t"), F.col("page_no").alias("_p"), F.col("pos").alias("_o"),
                     *[F.col(c) for c in PEOPLE_COLUMNS])
    picked = pg.groupBy("PeopleID3").agg(F.max(order).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in PEOPLE_COLUMNS])


def population_refetch_changes(pg: DataFrame) -> DataFrame:
    """People groups fetched at two or more times whose population took more than one value.

    A page fetched again later repeats its records with a later fetched_at; when the population
    differs between fetches the group's speaker count is unstable. Populations are parsed as the
    speaker counts parse them (not a number counts as 0). Records without a PeopleID3 or a fetch
    time cannot be placed and are left out.

    Columns: PeopleID3, country_code and iso639_3 (of the latest record), fetches (records),
    first_fetched_at, first_population, last_fetched_at, last_population (earliest and latest
    record by fetched_at, page_no, pos, then population), low_population, high_population, change
    (last minus first; 0 when the value moved and came back).

    One aggregate per group: first and last are min and max over a struct, and low and high are
    min and max, all mergeable, so a group with very many fetches is pre-aggregated in each task.
    """
    rows = (pg.where(F.col("PeopleID3").isNotNull() & F.col("fetched_at").isNotNull())
            .select("PeopleID3", "fetched_at", "page_no", "pos",
                    number_or_zero(F.col("PopulationPGAC")).alias("population"),
                    normalize_code(F.col("ROL3")).alias("code"), F.col("ROG3").alias("country")))
    fetch = F.struct("fetched_at", "page_no", "pos", "population", "code", "country")
    agg = rows.groupBy("PeopleID3").agg(
        F.count(F.lit(1)).alias("fetches"), F.min(fetch).alias("first"), F.max(fetch).alias("last"),
        F.min("population").alias("low_population"), F.max("population").alias("high_population"))
    changed = agg.where((F.col("first.fetched_at") < F.col("last.fetched_at"))
                        & (F.col("low_population") < F.col("high_population")))
    return changed.select(
        "PeopleID3", F.col("last.country").alias("country_code"), F.col("last.code").alias("iso639_3"), "fetches",
        F.col("first.fetched_at").alias("first_fetched_at"), F.col("first.population").alias("first_population"),
        F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.population").alias("last_population"),
        "low_population", "high_population",
        (F.col("last.population") - F.col("first.population")).alias("change"))


def unmatched_people_codes(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Codes matching no key (NULL codes as one row): records, population, well_formed."""
    rest = drop_keys(records, keys, "code")
    agg = rest.groupBy("code").agg(F.count(F.lit(1)).alias("records"), F.sum("population").alias("total"))
    return agg.select("code", "records", truncate_to_long(F.col("total")).alias("population"),
                      is_iso_code(F.col("code")).alias("well_formed"))


def country_speaker_totals(pg: DataFrame) -> DataFrame:
    """Per ROG3 country: distinct people groups, distinct language codes and total population."""
    rows = pg.select(F.col("ROG3").alias("country_code"), "PeopleID3",
                     normalize_code(F.col("ROL3")).alias("code"),
                     number_or_zero(F.col("PopulationPGAC")).alias("population"))
    agg = rows.groupBy("country_code").agg(F.count_distinct("PeopleID3").alias("groups"),
                                           F.count_distinct("code").alias("languages"),
                                           F.sum("population").alias("total"))
    return agg.select("country_code", "groups", "languages", truncate_to_long(F.col("total")).alias("population"))


def distinct_codes_approx(pg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct codes overall and per ROG3 in one pass (HyperLogLog++ sketches, mergeable)."""
    rows = pg.select(F.col("ROG3").alias("country_code"), normalize_code(F.col("ROL3")).alias("code"))
    agg = rows.rollup("country_code").agg(F.approx_count_distinct("code", rsd).alias("approx_codes"),
                                          F.grouping_id().alias("gid"))
    return agg.select(F.when(F.col("gid") == 1, "all").otherwise("country").alias("scope"),
                      F.when(F.col("gid") == 0, F.col("country_code")).alias("country_code"),
                      F.col("approx_codes").cast("bigint"))


def population_quantiles_approx(records: DataFrame, keys: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per key code: record count and approximate median and 90th percentile of population."""
    kept = restrict_to_keys(records, keys, "code")
    agg = kept.groupBy("code").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(F.col("population").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return agg.select(F.col("code").alias("iso639_3"), "records", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def top_codes(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding at least `share` of all records, with their record counts.

    One scan: counts per code are pre-aggregated in each task; the total is a scalar subquery over
    the same small aggregate, so nothing is collected and no key is gathered into one task.
    """
    counts = records.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("code").isNotNull() & (F.col("n") >= total * F.lit(share)))
            .select("code", F.col("n").alias("approx_records")))


def linguistic_diversity_index(latest: DataFrame) -> DataFrame:
    """Per country: the chance that two random inhabitants have different first languages.

    latest: people_group_latest(). Columns: country_code, languages (well-formed codes with a population above 0),
    diversity_index (1 minus the sum of their squared shares), largest_code and largest_share; ties go to the
    smallest code. Both figures are rounded half up to 6 decimals. Squared populations outgrow Spark's decimals, so
    they are added up in parts of nine digits.
    """
    rows = latest.select(F.col("ROG3").alias("country_code"), normalize_code(F.col("ROL3")).alias("code"),
                         number_or_zero(F.col("PopulationPGAC")).alias("population")).where(is_iso_code(F.col("code")))
    per_code = rows.groupBy("country_code", "code").agg(F.sum("population").alias("people")).where("people > 0")

    parts = _nine_digits(F.col("people"))
    sums = per_code.groupBy("country_code").agg(
        F.count("*").alias("languages"), F.min(F.struct((-F.col("people")).alias("people"), "code")).alias("largest"),
        F.array(*[F.sum(x) for x in parts]).alias("total"), F.array(*[F.sum(x) for x in _squared(parts)]).alias("squares"))
    whole = sums.select("*", F.array(*_nine_digits(-F.col("largest.people"))).alias("most"),
                        F.array(*_squared([F.col("total")[i] for i in range(5)])).alias("pairs"))
    unlike = F.zip_with("pairs", "squares", lambda a, b: a - b)
    return whole.select("country_code", "languages", _share_half_up(unlike, F.col("pairs")).alias("diversity_index"),
                        F.col("largest.code").alias("largest_code"),
                        _share_half_up(F.col("most"), F.col("total")).alias("largest_share"))


def _nine_digits(people: Column) -> list[Column]:
    """A population above 0, in millionths, as parts of nine digits, lowest first."""
    digits = F.lpad(F.replace(people.cast("string"), F.lit("."), F.lit("")), 45, "0")
    return [F.substring(digits, 37 - 9 * i, 9).cast("decimal(38,0)") for i in range(5)]


def _squared(parts: list[Column]) -> list[Column]:
    """The parts of a number's square."""
    places = range(len(parts))
    return [reduce(Column.__add__, [parts[i] * parts[k - i] for i in places if k - i in places]).cast("decimal(38,0)")
            for k in range(2 * len(parts) - 1)]


def _share_half_up(part: Column, whole: Column) -> Column:
    """part / whole, both arrays of parts, rounded half up to 6 decimals as if in whole numbers."""
    def about(parts: Column) -> Column:
        return F.aggregate(F.reverse(parts), F.lit(0.0), lambda high, x: high * 1e9 + x.cast("double"))

    def reached(k: Column) -> Column:  # 2 * 10^6 * part >= (2 * k - 1) * whole
        def carried(low: Column, x: Column) -> Column:
            return ((low + x - F.pmod(low + x, F.lit(10 ** 9))) / F.lit(10 ** 9)).cast("decimal(38,0)")

        ahead = F.zip_with(part, whole, lambda a, b: (a * F.lit(2 * 10 ** 6) - b * (2 * k - 1)).cast("decimal(38,0)"))
        return F.aggregate(ahead, F.lit(0).cast("decimal(38,0)"), carried) >= 0

    near = F.round(about(part) / about(whole) * 1e6).cast("bigint")
    return F.when(reached(near + 1), near + 1).when(reached(near), near).otherwise(near - 1) / F.lit(1e6)


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def linguistic_diversity_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linguistic_diversity_index(people_group_latest(people_groups(spark, data_dir)))


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import iso_keys_job
    return iso_keys_job(spark, data_dir)


def people_group_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_group_records(people_groups(spark, data_dir))


def people_group_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_group_quarantine(people_groups(spark, data_dir))


def people_group_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_group_latest(people_groups(spark, data_dir))


def population_refetch_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_refetch_changes(people_groups(spark, data_dir))


def speaker_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speaker counts computed without writing anything."""
    return speaker_counts(people_group_records_job(spark, data_dir), _keys(spark, data_dir))


def speaker_counts_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = people_group_latest(people_groups(spark, data_dir))
    return speaker_counts(people_group_records(latest), _keys(spark, data_dir))


def speaker_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    return coverage(keys, speaker_counts(people_group_records_job(spark, data_dir), keys))


def unmatched_people_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_people_codes(people_group_records_job(spark, data_dir), _keys(spark, data_dir))


def country_speaker_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_speaker_totals(people_groups(spark, data_dir))


def distinct_codes_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_codes_approx(people_groups(spark, data_dir))


def population_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_quantiles_approx(people_group_records_job(spark, data_dir), _keys(spark, data_dir))


def top_codes_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_codes(people_group_records_job(spark, data_dir))


def uncastable_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of catalogue candidates and people-group populations that are not numbers."""
    from lexiscope.plans.catalogue import candidates_job, catalogue_uncastable
    return catalogue_uncastable(candidates_job(spark, data_dir)).unionByName(
        people_uncastable(people_groups(spark, data_dir)))
