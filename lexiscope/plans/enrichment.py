"""One enrichment row per catalogue ISO code: graph entity, label, EGIDS status, scripts and family.

Two inputs give the same columns: the saved responses of the lookup (enrichment_from_pages), and
the graph itself (enrichment_from_graph). The saved responses fold bindings in arrival order, the
(batch_no, position) sequence; the graph has no arrival order, so its bindings are ordered by entity
ids instead, which makes the result deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope import schemas
from lexiscope.functions import is_iso_code, is_resolved_label, qid_number
from lexiscope.operators import graph
from lexiscope.operators.cycles import cycle_members
from lexiscope.operators.folds import enrichment_folds, last_valid, non_empty, sorted_set_string
from lexiscope.operators.keys import coverage, restrict_to_keys
from lexiscope.sources import pages as P
from lexiscope.sources.tables import kg_labels, kg_triples, sparql_pages


def fold_bindings(bindings: DataFrame, order) -> DataFrame:
    """Enrichment rows from bindings (one group per iso; the folds are partial aggregates)."""
    folds = enrichment_folds(order, F.col("wd"), F.col("wdLabel"), F.col("egidsLabel"),
                             F.col("writingSystemLabel"), F.col("familyLabel"))
    return bindings.groupBy(F.col("iso").alias("iso639_3")).agg(*folds)


def enrichment_from_bindings(bindings: DataFrame, keys: DataFrame) -> DataFrame:
    """Saved-response bindings whose iso is a key, folded in (batch_no, position) order."""
    kept = restrict_to_keys(bindings, keys, "iso")
    return fold_bindings(kept, F.struct("batch_no", "position"))


def enrichment_all_codes(bindings: DataFrame) -> DataFrame:
    """The same fold for every well-formed code, without the key restriction."""
    return fold_bindings(bindings.where(is_iso_code(F.col("iso"))), F.struct("batch_no", "position"))


def enrichment_from_graph(triples: DataFrame, labels: DataFrame, entities: DataFrame) -> DataFrame:
    """Enrichment from the graph, folding a code's bindings ordered by (wd, egids, writingSystem, family).

    Each column depends on one property only, so the folds run per property and the bindings'
    product is never built: one tagged union of the property rows and one aggregate per code.
    The entity with the largest number wins wd_qid; for status and family the winner is the greatest
    (entity, value) pair among valid values, for a label the greatest entity with a non-empty one.
    """
    en = graph.english_labels(labels)
    base = graph.label_of(entities, en, "entity", "wdLabel")
    no_id = graph.id_order(F.lit(None).cast("string"))

    def ord_of(second=None):
        return F.struct(graph.id_order(F.col("entity")).alias("a"),
                        (second if second is not None else no_id).alias("b")).alias("ord")

    def prop_rows(prop: str, col: str) -> DataFrame:
        rows = entities.join(graph.labelled_property(triples, en, entities, prop, col, "lab"), "entity")
        return rows.select("iso639_3", "entity", F.col(col).alias("val"), "lab")

    tagged = (
        base.select("iso639_3", F.lit("wd").alias("kind"), ord_of(),
                    F.col("entity").alias("value"), F.lit(True).alias("valid"))
        .unionByName(base.select("iso639_3", F.lit("wdLabel").alias("kind"), ord_of(),
                                 F.col("wdLabel").alias("value"), non_empty(F.col("wdLabel")).alias("valid")))
        .unionByName(prop_rows(schemas.P_EGIDS, "egids").select(
            "iso639_3", F.lit("egids").alias("kind"), ord_of(graph.id_order(F.col("val"))),
            F.col("lab").alias("value"), is_resolved_label(F.col("lab")).alias("valid")))
        .unionByName(prop_rows(schemas.P_SUBCLASS_OF, "family").select(
            "iso639_3", F.lit("family").alias("kind"), ord_of(graph.id_order(F.col("val"))),
            F.col("lab").alias("value"), is_resolved_label(F.col("lab")).alias("valid")))
        .unionByName(prop_rows(schemas.P_WRITING_SYSTEM, "ws").select(
            "iso639_3", F.lit("ws").alias("kind"), ord_of(),
            F.col("lab").alias("value"), is_resolved_label(F.col("lab")).alias("valid")))
    )
    kind, value, valid, order = F.col("kind"), F.col("value"), F.col("valid"), F.col("ord")
    return tagged.groupBy("iso639_3").agg(
        last_valid(value, (kind == "wd") & valid, order).alias("wd_qid"),
        last_valid(value, (kind == "wdLabel") & valid, order).alias("wd_label"),
        last_valid(value, (kind == "egids") & valid, order).alias("egids_status"),
        sorted_set_string(value, (kind == "ws") & valid).alias("writing_systems"),
        last_valid(value, (kind == "family") & valid, order).alias("language_family"),
    )


def enrichment_from_graph_bindings(bindings: DataFrame) -> DataFrame:
    """The same result by folding graph_bindings rows directly (used to cross-check the fast path)."""
    order = F.struct(graph.id_order(F.col("wd")), graph.id_order(F.col("egids")),
                     graph.id_order(F.col("writingSystem")), graph.id_order(F.col("family")))
    b = bindings.select("iso", "wd", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in
                                       ("wdLabel", "egidsLabel", "writingSystemLabel", "familyLabel")],
                        order.alias("ord"))
    return fold_bindings(b, F.col("ord"))


def shared_code_entities(entities: DataFrame, labels: DataFrame) -> DataFrame:
    """Codes carried by two or more language entities, with the entities and their labels."""
    en = graph.english_labels(labels)
    labelled = graph.label_of(entities, en, "entity", "label")
    per_code = labelled.groupBy("iso639_3").agg(
        F.count_distinct("entity").alias("entities"),
        F.array_sort(F.collect_set(F.struct(qid_number(F.col("entity")).alias("n"), F.col("entity").alias("e"),
                                            F.col("label").alias("l")))).alias("items"))
    shared = per_code.where(F.col("entities") >= 2)
    return shared.select("iso639_3", "entities",
                         F.array_join(F.transform("items", lambda x: x["e"]), ",").alias("entity_ids"),
                         F.array_join(F.transform("items", lambda x: x["l"]), " | ").alias("labels"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import iso_keys_job
    return iso_keys_job(spark, data_dir)


def sparql_bindings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sparql_bindings(sparql_pages(spark, data_dir))


def sparql_page_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_rejects(sparql_pages(spark, data_dir))


def lookup_batch_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lookup_batch_status(sparql_pages(spark, data_dir))


def enrichment_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment from saved responses, computed without writing anything."""
    return enrichment_from_bindings(sparql_bindings_job(spark, data_dir), _keys(spark, data_dir))


def enrichment_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    return coverage(keys, enrichment_from_bindings(sparql_bindings_job(spark, data_dir), keys))


def subclass_cycles(triples: DataFrame, closure: DataFrame) -> DataFrame:
    """(child, parent, cycle_id, entities, language_class): the subclass statements that are part of a cycle.

    Without them the graph has no cycle. cycle_id is the smallest id among the entities that reach each other with
    child, entities their number; language_class tells whether child is in closure, the classes of languages.
    """
    links = graph.materialize(graph.property_edges(triples, schemas.P_SUBCLASS_OF, "node", "next"))
    members = graph.materialize(cycle_members(links))
    named = members.groupBy("cycle").agg(F.min("node").alias("cycle_id"), F.count("*").alias("entities"))
    circular = links.join(members, "node").join(members.withColumnRenamed("node", "next"), ["next", "cycle"]).join(named, "cycle")
    known = closure.select(F.col("class_id").alias("node"), F.lit(True).alias("known"))
    return circular.join(known, "node", "left").select(F.col("node").alias("child"), F.col("next").alias("parent"), "cycle_id", "entities",
                                                       F.coalesce("known", F.lit(False)).alias("language_class"))


def subclass_cycles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The circular statements that curators of the graph should remove."""
    triples = kg_triples(spark, data_dir)
    return subclass_cycles(triples, graph.subclass_closure(spark, triples))


def subclass_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.subclass_closure(spark, kg_triples(spark, data_dir))


def language_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    triples = kg_triples(spark, data_dir)
    closure = graph.subclass_closure(spark, triples)
    return graph.language_entities(triples, _keys(spark, data_dir), closure)


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language entities of the catalogue's keys, checkpointed: several branches of a plan read them."""
    triples = kg_triples(spark, data_dir)
    return graph.materialize(graph.language_entities(triples, _keys(spark, data_dir),
                                                     graph.subclass_closure(spark, triples)))


def graph_bindings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_bindings(kg_triples(spark, data_dir), kg_labels(spark, data_dir), _entities(spark, data_dir))


def enrichment_from_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment_from_graph(kg_triples(spark, data_dir), kg_labels(spark, data_dir), _entities(spark, data_dir))


def family_roots_of(spark: SparkSession, data_dir: str, catalogue: DataFrame | None = None) -> DataFrame:
    """(iso639_3, entity, root, depth) for the language entities of the catalogue's keys."""
    from lexiscope.operators.keys import iso_keys
    triples = kg_triples(spark, data_dir)
    closure = graph.subclass_closure(spark, triples)
    keys = iso_keys(catalogue) if catalogue is not None else _keys(spark, data_dir)
    entities = graph.materialize(graph.language_entities(triples, keys, closure))
    roots = graph.family_roots(spark, triples, entities, closure)
    return entities.join(roots, "entity").select("iso639_3", "entity", "root", "depth")


def family_root_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_roots_of(spark, data_dir)


def shared_code_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_code_entities(language_entities_job(spark, data_dir), kg_labels(spark, data_dir))
