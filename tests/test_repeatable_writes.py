"""Test the two crash recovery mechanisms of incremental jobs: idempotent labelled appends and the job state store."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netlens.jobs.index_maintenance import maintain_index
from netlens.schemas import FLOWS, LONG, make_struct
from netlens.sources import files
from netlens.sources.index import Index
from netlens.sources.memory import JobStateStore
from tests.support import ago, to_multiset, list_data_files, table

IDS_SCHEMA = make_struct(id=LONG)


def test_append_once_is_atomic_and_idempotent_and_all_unused_files_are_listed(
    spark, tmp_path
):
    def interrupt(*_):
        raise KeyboardInterrupt

    index = Index.create(spark, str(tmp_path), FLOWS, "ts")
    df = table(
        spark,
        FLOWS,
        [{"flow_id": 1, "ts": ago(days=1)}, {"flow_id": 2, "ts": ago()}] * 2,
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", interrupt)
        index.append_once(df, "job-1")
    assert index.is_empty() and [
        index.append_once(df, label) for label in ("job-1", "job-1", "job")
    ] == [4, 0, 4]
    maintain_index(index, ago())
    assert [index.append_once(df, label) for label in ("job-1", "job-2")] == [0, 4]
    maintain_index(index, ago())
    assert index.append_once(df, "job-2") == 0 and to_multiset(
        index.read().select("flow_id")
    ) == {(1,): 6, (2,): 6}

    (tmp_path / "backup" / "period_start=2025-03-09").mkdir(parents=True)
    active_files, unused_files = (
        {file for folder in folders for file in list_data_files(tmp_path / folder)}
        for folders in (index.folders(), index.dispensable_folders())
    )
    assert (
        unused_files == list_data_files(tmp_path) - active_files
        and len(index.dispensable_folders()) == 6
    )
    with pytest.raises(ValueError, match="label"):
        index.append_once(df, "*")


def test_state_store_commits_atomically_and_cleans_up_only_files_from_current_run(
    spark, tmp_path
):
    previous_store = JobStateStore(spark, str(tmp_path), IDS_SCHEMA)
    previous_store.commit(0, spark.range(1), mark=10, other=1)
    with pytest.raises(PySparkException, match="disk full"):
        previous_store.commit(
            1, spark.range(1).filter(F.raise_error("disk full").isNull()), mark=20
        )
    existing_paths = set(tmp_path.iterdir())

    store = JobStateStore(spark, str(tmp_path), IDS_SCHEMA)
    assert (store.batch, store.facts["mark"], store.label(1)) == (
        0,
        10,
        previous_store.label(1),
    )
    for batch_id in range(1, 6):
        store.commit(
            batch_id,
            spark.range(batch_id, batch_id + 1),
            replace=batch_id < 5,
            mark=batch_id,
        )
    assert to_multiset(store.rows()) == {(4,): 1, (5,): 1} and store.facts == {
        "mark": 5,
        "other": 1,
    }
    assert (
        existing_paths < set(tmp_path.iterdir())
        and len(set(tmp_path.glob("rows-*")) - existing_paths) == 2
    )
