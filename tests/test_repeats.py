"""Jobs that keep state give the same result when a stop makes them repeat work, and see input that arrives later."""

import os

from lexiscope.plans import catalogue, refresh, speakers
from lexiscope.sources.tables import languoid_files
from tests.conftest import data_dir, rows


def test_merge_sees_files_that_arrive_between_calls(spark, out_dir):
    files = languoid_files(spark, data_dir("sf0.001")).checkpoint()
    root = os.path.join(out_dir, "m")
    for part in (files.where("crc32(cast(path as binary)) % 3 = 0"), files, files):  # early and late times alike
        merged = refresh.incremental_merge(spark, part, refresh.default_cuts(part, 2), root)
        entries, _ = catalogue.shred_documents(catalogue.languoid_documents(part))
        assert rows(merged) == rows(catalogue.passing_candidates(catalogue.catalogue_candidates(entries)))


def test_child_loads_follow_their_own_catalogue(spark, out_dir):
    source = data_dir("sf0.001")
    counts = []
    for parent in ("one", "two"):  # two folders of the same name
        folder = os.path.join(out_dir, parent, "data")
        share = 1 if parent == "one" else 4
        languoid_files(spark, source).where(f"crc32(cast(path as binary)) % {share} = 0").write.parquet(f"{folder}/languoid_files.parquet")
        spark.read.parquet(f"{source}/people_groups.parquet").write.parquet(f"{folder}/people_groups.parquet")
        for _ in range(2):
            loaded = refresh.speaker_counts_load_job(spark, folder)
            assert rows(loaded) == rows(speakers.speaker_counts_job(spark, folder).select(*loaded.columns))
            counts.append(loaded.count())
            # the input changes before the second load
            languoid_files(spark, source).limit(5).write.mode("append").parquet(f"{folder}/languoid_files.parquet")
    assert counts[0] > counts[2] > 0


def test_values_keep_unusual_line_separators(spark):
    body = "[core]\nname = a\u0085b c\nlevel = language\n"
    docs = spark.createDataFrame([("abcd1234", "languoids/tree/abcd1234/md.ini", body)], "glottocode string, path string, body string")
    entries, rejects = catalogue.shred_documents(docs)
    assert ("a\u0085b c",) in rows(entries, ["value"]) and rejects.count() == 0
