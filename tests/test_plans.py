import contextlib
import io

import pytest

from lexiscope.plans import catalogue, enrichment, history, imputation, matching, profile, reports, speakers
from tests.conftest import data_dir

MODULES = [catalogue, speakers, enrichment, reports, profile, imputation, matching]
JOBS = sorted((m.__name__.rsplit(".", 1)[-1], name, getattr(m, name))
              for m in MODULES for name in dir(m) if name.endswith("_job") and callable(getattr(m, name)))
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_cross_join_or_python_udf(spark, module, name, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not [node for node in FORBIDDEN if node in text]


def test_scans_read_only_needed_columns(spark):
    text = plan_text(speakers.speaker_counts_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ROL3:string,PrimaryLanguageName:string,PopulationPGAC:string>" in text
    text = plan_text(catalogue.moved_languoids_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<path:string,modified_at:timestamp>" in text


def test_key_side_is_broadcast(spark):
    text = plan_text(speakers.speaker_counts_job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin LeftSemi" in text


@pytest.mark.parametrize("job", [catalogue.ini_entries_job, catalogue.status_transitions_job, reports.best_preserved_countries_job, history.catalogue_history_job])
def test_metadata_files_are_not_sorted_where_they_are_read(spark, job):
    # a task may read a large part of a file, and would hold all of its bodies to sort them
    tree = plan_text(job(spark, data_dir("sf0.001"))).split("\n\n")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in tree]
    scans = [i for i, line in enumerate(tree) if "Scan parquet" in line]
    assert scans
    for at in scans:
        while "Exchange" not in tree[at]:
            assert "Sort" not in tree[at]
            at = max(i for i in range(at) if depth[i] < depth[at])
