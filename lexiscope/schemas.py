"""Declared schemas of every input and stored table, and the load limits of the stored tables.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANGUOID_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PEOPLE_GROUPS = T.StructType([
    T.StructField("PeopleID3", T.LongType()),
    T.StructField("ROG3", T.StringType()),
    T.StructField("PeopNameInCountry", T.StringType()),
    T.StructField("ROL3", T.StringType()),
    T.StructField("PrimaryLanguageName", T.StringType()),
    T.StructField("PopulationPGAC", T.StringType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SPARQL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

KG_TRIPLES = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
])

KG_LABELS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("label", T.StringType()),
])

INPUTS = {
    "languoid_files": LANGUOID_FILES,
    "people_groups": PEOPLE_GROUPS,
    "sparql_pages": SPARQL_PAGES,
    "kg_triples": KG_TRIPLES,
    "kg_labels": KG_LABELS,
}

# The language catalogue, in its column order.
CATALOGUE = T.StructType([
    T.StructField("glottocode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("countries", T.StringType()),
    T.StructField("macroareas", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("iso639_3", T.StringType()),
    T.StructField("status", T.StringType()),
])
CATALOGUE_COLUMNS = [f.name for f in CATALOGUE.fields]

ENRICHMENT = T.StructType([
    T.StructField("iso639_3", T.StringType()),
    T.StructField("wd_qid", T.StringType()),
    T.StructField("wd_label", T.StringType()),
    T.StructField("egids_status", T.StringType()),
    T.StructField("writing_systems", T.StringType()),
    T.StructField("language_family", T.StringType()),
])
ENRICHMENT_COLUMNS = [f.name for f in ENRICHMENT.fields]

SPEAKERS = T.StructType([
    T.StructField("iso639_3", T.StringType()),
    T.StructField("language_name", T.StringType()),
    T.StructField("speaker_count", T.LongType()),
])
SPEAKERS_COLUMNS = [f.name for f in SPEAKERS.fields]

# Character limits of the stored tables (VARCHAR widths of the relational schema).
CATALOGUE_LIMITS = {
    "glottocode": 8,
    "name": 100,
    "level": 10,
    "countries": 150,
    "macroareas": 50,
    "iso639_3": 3,
    "status": 20,
}
CATALOGUE_REQUIRED = ["glottocode", "name", "level", "iso639_3"]

ENRICHMENT_LIMITS = {
    "iso639_3": 3,
    "wd_qid": 20,
    "wd_label": 200,
    "egids_status": 100,
    "writing_systems": 500,
    "language_family": 200,
}

SPEAKERS_LIMITS = {"iso639_3": 3}

# The six endangerment statuses of the catalogue, from least to most endangered.
STATUSES = ["not endangered", "threatened", "shifting", "moribund", "nearly extinct", "extinct"]

# Variables of one saved knowledge-graph binding, in the order of the lookup's SELECT clause.
BINDING_VARIABLES = ["iso", "wd", "wdLabel", "egids", "egidsLabel", "writingSystem", "writingSystemLabel",
                     "familyLabel"]

# Graph vocabulary: ISO 639-3 code, instance of, subclass of, EGIDS status, writing system;
# and the class of all languages.
P_ISO = "P220"
P_INSTANCE_OF = "P31"
P_SUBCLASS_OF = "P279"
P_EGIDS = "P3823"
P_WRITING_SYSTEM = "P282"
LANGUAGE_CLASS = "Q34770"
