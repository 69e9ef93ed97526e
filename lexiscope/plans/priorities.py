"""Which endangered languages to turn to first: the least documented ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.functions import strip_ws
from lexiscope.operators.graph import materialize
from lexiscope.operators.keys import iso_keys
from lexiscope.operators.ranks import ranked_by
from lexiscope.plans import catalogue as C
from lexiscope.plans import speakers as S
from lexiscope.sources.tables import languoid_files, people_groups


def cited_works(entries: DataFrame) -> DataFrame:
    """(glottocode, works): distinct works cited in a document's section 'sources'.

    Every line is a citation; its work is the text between its first two '**', or the whole line without them. So
    one work cited with different pages counts once.
    """
    line = strip_ws(F.col("line"))
    parts = F.split("line", r"\*\*", 3)
    lines = entries.where("section = 'sources'").select("glottocode", F.explode(F.split("value", "\n")).alias("line")).where(line != "")
    work = F.when(F.size(parts) == 3, strip_ws(parts[1])).otherwise(line)
    return lines.select("glottocode", work.alias("work")).distinct().groupBy("glottocode").agg(F.count("*").alias("works"))


def documentation_priorities(catalogue: DataFrame, works: DataFrame, speakers: DataFrame) -> DataFrame:
    """The endangered languages still spoken, ranked by how few works are cited on them; equal numbers share a rank.

    Columns: rank, glottocode, name, status, works (0 if none) and speaker_count (NULL if unknown).
    """
    wanted = catalogue.where("status not in ('not endangered', 'extinct')").select("glottocode", "name", "status", "iso639_3")
    rows = wanted.join(works, "glottocode", "left").join(speakers.select("iso639_3", "speaker_count"), "iso639_3", "left")
    counted = materialize(rows.withColumn("works", F.coalesce("works", F.lit(0))))
    return ranked_by(counted, "works").select("rank", "glottocode", "name", "status", "works", "speaker_count")


def documentation_priorities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which endangered languages to document first."""
    entries, _ = C.shred_documents(C.languoid_documents(languoid_files(spark, data_dir)))
    entries = materialize(entries)
    rows = materialize(C.passing_candidates(C.catalogue_candidates(entries)))
    latest = S.people_group_records(S.people_group_latest(people_groups(spark, data_dir)))
    return documentation_priorities(rows, cited_works(entries), S.speaker_counts(latest, iso_keys(rows)))
