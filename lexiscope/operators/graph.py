"""Graph operators over a triples(s, p, o) table and a labels(entity, lang, label) table.

The lookup pattern the project sends to a remote endpoint (entities with a given code that are an
instance of a subclass of the class of all languages, plus optional status, script and parent with
English labels) is evaluated here with joins. Transitive steps run as frontier loops: every round
is a join of the frontier with the links and an anti join with what has been seen, the round's
result is checkpointed to the session's checkpoint folder (cutting lineage and surviving lost
executors), and the loop ends when the frontier is empty. Every round must reach something new, so
cycles end the loop and any depth is followed to its end. Stretches without forks are passed in one
round, whatever their length, and the results of earlier rounds are merged now and then, so that deep
graphs need few rounds and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope import schemas
from lexiscope.functions import qid_number
from lexiscope.session import checkpoint_dir

#: Saved tables that a loop reads side by side before it merges them.
MAX_LAYERS = 8


def property_edges(triples: DataFrame, prop: str, src: str = "s", dst: str = "o") -> DataFrame:
    """Distinct (s, o) pairs of one property (repeated statements count once)."""
    return triples.where(F.col("p") == prop).select(F.col("s").alias(src), F.col("o").alias(dst)).distinct()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint df to the shared checkpoint folder (eagerly), cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _merged(layers: list[DataFrame]) -> list[DataFrame]:
    """The layers, as one saved table once they are many."""
    return [materialize(_union_all(layers))] if len(layers) > MAX_LAYERS else layers


def skip_unbranched(steps: DataFrame) -> DataFrame:
    """(node, next, steps): every link of steps(node, next), followed on to the next fork or end.

    A node with one link only leads where that link leads. The stretch that such nodes have passed
    doubles every round, so a chain of a thousand takes ten rounds. Links into a cycle without a way out
    never end and are left out. Of several ways to the same place the shortest counts.
    """
    one = F.lit(1).cast("long")
    hops = (steps.groupBy("node").agg(F.max("next").alias("next"), F.count(F.lit(1)).alias("links")).where("links = 1")
            .select("node", "next", one.alias("steps"), F.lit(True).alias("open")))
    unfinished = None
    while unfinished != 0:
        hops = materialize(_follow(hops, hops))
        left = hops.where("open").count()
        if left == unfinished:  # what a round doesn't shorten goes round in circles
            break
        unfinished = left
    links = _follow(steps.select("node", "next", one.alias("steps")), hops).where("not open")
    return links.groupBy("node", "next").agg(F.min("steps").alias("steps"))


def _follow(links: DataFrame, hops: DataFrame) -> DataFrame:
    """links, each prolonged by the hop from its end; open tells whether it may go on from there."""
    ahead = hops.select(F.col("node").alias("next"), F.col("next").alias("far"), F.col("steps").alias("more"), F.col("open").alias("on"))
    return links.select("node", "next", "steps").join(ahead, "next", "left").select(
        "node", F.coalesce("far", "next").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
        F.coalesce("on", F.lit(False)).alias("open"))


def subclass_closure(spark: SparkSession, triples: DataFrame, root: str = schemas.LANGUAGE_CLASS,
                     prop: str = schemas.P_SUBCLASS_OF) -> DataFrame:
    """Every class that reaches root through zero or more subclass links: (class_id).

    Each round checkpoints only its new frontier; the closure is the union of the frontiers, so
    every round costs one join, one anti join and one write of the new classes.
    """
    # no class needs the root's own links to reach it
    upward = materialize(property_edges(triples, prop, "node", "next").where(F.col("node") != root))
    links = materialize(skip_unbranched(upward))
    frontier = materialize(spark.createDataFrame([(root,)], "class_id string"))
    layers = [frontier]
    while True:
        reached = links.join(frontier.withColumnRenamed("class_id", "next"), "next", "left_semi")
        frontier = materialize(reached.select(F.col("node").alias("class_id")).distinct()
                               .join(_union_all(layers), "class_id", "left_anti"))
        if frontier.isEmpty():
            return _union_all(layers)
        layers = _merged([*layers, frontier])


def language_entities(triples: DataFrame, keys: DataFrame, closure: DataFrame) -> DataFrame:
    """(iso639_3, entity): entities with a code among the keys that are an instance of a closure class."""
    coded = (triples.where(F.col("p") == schemas.P_ISO)
             .select(F.col("o").alias("iso639_3"), F.col("s").alias("entity"))
             .join(F.broadcast(keys.select("iso639_3")), "iso639_3", "left_semi"))
    instances = (triples.where(F.col("p") == schemas.P_INSTANCE_OF)
                 .select(F.col("s").alias("entity"), F.col("o").alias("class_id"))
                 .join(closure, "class_id", "left_semi").select("entity"))
    return coded.join(instances, "entity", "left_semi").select("iso639_3", "entity").distinct()


def english_labels(labels: DataFrame, lang: str = "en") -> DataFrame:
    """(entity, label) in one language; one label per entity."""
    return (labels.where(F.col("lang") == lang).groupBy("entity").agg(F.max("label").alias("label")))


def label_of(df: DataFrame, labels_en: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Add out_col = the English label of id_col, else the id itself; NULL where the id is NULL."""
    lab = labels_en.select(F.col("entity").alias(id_col), F.col("label").alias(out_col + "_l"))
    joined = df.join(lab, id_col, "left")
    return joined.withColumn(out_col, F.when(F.col(id_col).isNotNull(),
                                             F.coalesce(F.col(out_col + "_l"), F.col(id_col)))).drop(out_col + "_l")


def labelled_property(triples: DataFrame, labels_en: DataFrame, entities: DataFrame, prop: str, id_col: str,
                      label_col: str) -> DataFrame:
    """(entity, id_col, label_col): the values of one property of the entities, with their labels.

    Many entities share a script or status. Only the labels of the distinct values enter the join, which
    are few enough for Spark to broadcast in most graphs, so that a common value needs no shuffle.
    """
    edges = property_edges(triples, prop, "entity", id_col).join(entities.select("entity"), "entity", "left_semi")
    used = edges.select(F.col(id_col).alias("entity")).distinct()
    return label_of(edges, labels_en.join(used, "entity", "left_semi"), id_col, label_col)


def graph_bindings(triples: DataFrame, labels: DataFrame, entities: DataFrame) -> DataFrame:
    """The lookup pattern's rows: one per (status, script, parent) combination of each entity.

    Each optional property is a left join on the entity, so an entity without that property keeps
    one row with NULL; several values multiply rows, as the pattern's OPTIONAL clauses do. Labels are
    added before that, where there is one row per value and none without.
    """
    en = english_labels(labels)
    labelled = label_of(entities.select("entity").distinct(), en, "entity", "wdLabel")
    for prop, col in ((schemas.P_EGIDS, "egids"), (schemas.P_WRITING_SYSTEM, "writingSystem"), (schemas.P_SUBCLASS_OF, "family")):
        labelled = labelled.join(labelled_property(triples, en, entities, prop, col, f"{col}Label"), "entity", "left")
    rows = entities.join(labelled, "entity")
    return rows.select(F.col("iso639_3").alias("iso"), F.col("entity").alias("wd"), "wdLabel", "egids",
                       "egidsLabel", "writingSystem", "writingSystemLabel", "family", "familyLabel")


def id_order(c) -> F.Column:
    """Sort key of an entity id: the number after 'Q', then the id; NULL sorts first."""
    return F.when(c.isNotNull(), F.struct(qid_number(c).alias("n"), c.alias("id")))


def family_roots(spark: SparkSession, triples: DataFrame, entities: DataFrame, closure: DataFrame) -> DataFrame:
    """(entity, root, depth): top-level families reached by family steps, with the fewest steps.

    A family step goes from x to y along a subclass link whose target is not a language class. All
    entities walk upward together, from fork to fork. A way with fewer steps may take more rounds than a
    longer one, so a pair of entity and node is followed again whenever a shorter way to it turns up.
    """
    steps = materialize(property_edges(triples, schemas.P_SUBCLASS_OF, "node", "next")
                        .join(closure.withColumnRenamed("class_id", "next"), "next", "left_anti"))
    links = materialize(skip_unbranched(steps))
    starts = entities.select(F.col("entity").alias("node")).distinct()
    frontier = materialize(links.join(starts, "node", "left_semi")
                           .select(F.col("node").alias("entity"), F.col("next").alias("node"), F.col("steps").alias("depth")))
    layers = [frontier]
    while not frontier.isEmpty():
        known = _union_all(layers).groupBy("entity", "node").agg(F.min("depth").alias("known"))
        reached = (frontier.join(links, "node").groupBy("entity", F.col("next").alias("node"))
                   .agg(F.min(F.col("depth") + F.col("steps")).alias("depth")))
        frontier = materialize(reached.join(known, ["entity", "node"], "left").where("known is null or depth < known")
                               .select("entity", "node", "depth"))
        layers = _merged([*layers, frontier])
    roots = _union_all(layers).join(steps.select("node").distinct(), "node", "left_anti")
    return roots.groupBy("entity", F.col("node").alias("root")).agg(F.min("depth").cast("int").alias("depth"))
