"""Languages by name: an index of all known names, and ISO codes for languages that lack one.

Names are compared as keys: white space made even and letters in lower case. Counts per name are aggregated before
they are joined, and a frequent name only meets as many rows as it has languages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiscope import schemas
from lexiscope.functions import is_iso_code, strip_ws
from lexiscope.operators import graph
from lexiscope.operators.graph import materialize
from lexiscope.operators.keys import iso_keys
from lexiscope.plans import catalogue as C
from lexiscope.plans.speakers import people_group_records
from lexiscope.sources.tables import kg_labels, kg_triples, languoid_files, people_groups


def name_key(name: Column) -> Column:
    """The name in lower case, with single spaces and none at its ends."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def language_name_index(catalogue: DataFrame, altnames: DataFrame, graph_names: DataFrame, people_names: DataFrame) -> DataFrame:
    """(name_key, glottocode, sources, languages): which languages a name may mean, and which sources say so.

    catalogue(glottocode, name, iso639_3), altnames(glottocode, name), graph_names and people_names(iso639_3, name).
    languages counts the glottocodes with the name; above 1 it is ambiguous. Rows that share a code each get its names.
    """
    codes = materialize(catalogue.select("glottocode", "name", "iso639_3"))

    def named(names: DataFrame, source: str) -> DataFrame:
        # one row per name before any join: a code's many records repeat few names
        keys = names.select(names.columns[0], name_key(F.col("name")).alias("name_key")).where("name_key != ''").distinct()
        by_code = keys if "glottocode" in keys.columns else keys.join(codes.select("glottocode", "iso639_3"), "iso639_3")
        return by_code.select("name_key", "glottocode", F.lit(source).alias("source"))

    known = altnames.join(codes.select("glottocode"), "glottocode", "left_semi")
    parts = [named(codes.select("glottocode", "name"), "catalogue"), named(known.select("glottocode", "name"), "altnames"),
             named(graph_names.select("iso639_3", "name"), "graph"), named(people_names.select("iso639_3", "name"), "people")]
    index = materialize(reduce(DataFrame.unionByName, parts).groupBy("name_key", "glottocode")
                        .agg(F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources")))
    return index.join(index.groupBy("name_key").agg(F.count("*").alias("languages")), "name_key").select("name_key", "glottocode", "sources", "languages")


def language_name_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known name of the catalogue's languages, from all sources."""
    entries, _ = C.shred_documents(C.languoid_documents(languoid_files(spark, data_dir)))
    entries = materialize(entries)
    rows = materialize(C.passing_candidates(C.catalogue_candidates(entries)))
    altnames = entries.where("section = 'altnames'").select("glottocode", F.explode(F.split("value", "\n")).alias("name"))
    triples = kg_triples(spark, data_dir)
    entities = graph.language_entities(triples, iso_keys(rows), graph.subclass_closure(spark, triples))
    labels = entities.join(kg_labels(spark, data_dir), "entity").select("iso639_3", F.col("label").alias("name"))
    people = people_group_records(people_groups(spark, data_dir)).select(F.col("code").alias("iso639_3"), F.col("language_name").alias("name"))
    return language_name_index(rows, altnames, labels, people)


def uncoded_languages(entries: DataFrame) -> DataFrame:
    """(glottocode, name) of the documents of languages that have a name but no ISO code, which the load drops."""
    core = entries.where("section = 'core'")
    fields = [F.max(F.when(F.col("key") == key, F.col("value"))).alias(column) for key, column in [("level", "level"), ("name", "name"), ("iso639-3", "code")]]
    return core.groupBy("glottocode").agg(*fields).where("level = 'language' and name != '' and coalesce(code, '') = ''").select("glottocode", "name")


def missing_code_proposals(languages: DataFrame, catalogue: DataFrame, triples: DataFrame, labels: DataFrame, closure: DataFrame) -> DataFrame:
    """(glottocode, name, iso639_3, proposals, claimants): free codes of graph entities that have a language's name in English.

    languages(glottocode, name); codes of the catalogue aren't free, in any letter case. proposals counts the codes
    proposed for the language, claimants the languages that the code is proposed for: 1 and 1 is unambiguous.
    """
    def key(name: Column) -> Column:
        return F.lower(strip_ws(name))

    kinds = triples.where(F.col("p") == schemas.P_INSTANCE_OF).select(F.col("s").alias("entity"), F.col("o").alias("class_id"))
    entities = kinds.join(closure, "class_id", "left_semi").select("entity").distinct()
    taken = catalogue.select(F.lower("iso639_3").alias("iso639_3")).distinct()
    codes = (triples.where(F.col("p") == schemas.P_ISO).select(F.col("s").alias("entity"), F.col("o").alias("iso639_3")).where(is_iso_code(F.col("iso639_3")))
             .join(entities, "entity", "left_semi").join(taken, "iso639_3", "left_anti"))
    named = codes.join(labels.where("lang = 'en'"), "entity").select(key(F.col("label")).alias("name_key"), "iso639_3").distinct()
    proposed = materialize(languages.withColumn("name_key", key(F.col("name"))).join(named, "name_key").select("glottocode", "name", "iso639_3").distinct())
    per_language = proposed.groupBy("glottocode").agg(F.count("*").alias("proposals"))
    per_code = proposed.groupBy("iso639_3").agg(F.count("*").alias("claimants"))
    return (proposed.join(per_language, "glottocode").join(per_code, "iso639_3")
            .select("glottocode", "name", "iso639_3", "proposals", "claimants"))


def missing_code_proposals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO codes for languages that the catalogue load drops for want of one."""
    entries, _ = C.shred_documents(C.languoid_documents(languoid_files(spark, data_dir)))
    entries = materialize(entries)
    rows = C.passing_candidates(C.catalogue_candidates(entries))
    triples = kg_triples(spark, data_dir)
    return missing_code_proposals(uncoded_languages(entries), rows, triples, kg_labels(spark, data_dir), graph.subclass_closure(spark, triples))
