from types import SimpleNamespace

import pytest
from starweave.sources import storage
from starweave.sources.releases import (
    get_latest_release,
    compute_fingerprint,
    publish,
    run_stage,
)


def test_rerun_replaces_output_unless_interrupted(spark, tmp_path):
    out_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, out_dir)
    for n_rows in (3, 5):
        with publish(spark, out_dir) as release:
            release.report(rows=release.save("numbers", spark.range(n_rows)).count())
    with pytest.raises(InterruptedError), publish(spark, out_dir) as release:
        release.save("numbers", spark.range(9))
        raise InterruptedError
    assert get_latest_release(spark, out_dir).figures == {"rows": 5}
    assert get_latest_release(spark, out_dir).load("numbers").count() == 5


def test_latest_release_lookup_avoids_listing_unless_hint_is_corrupt(
    spark, tmp_path, monkeypatch
):
    for run in range(4):
        with publish(spark, str(tmp_path)) as release:
            release.report(run=run)
        monkeypatch.setattr(storage, "list_names", None)
    storage.write_hint(spark, f"{tmp_path}/_NEWEST", 2)
    assert get_latest_release(spark, str(tmp_path)).figures == {"run": 3}

    monkeypatch.undo()
    (tmp_path / "_NEWEST").write_text("torn")
    assert get_latest_release(spark, str(tmp_path)).figures == {"run": 3}


def test_stage_reruns_only_when_inputs_change(spark, tmp_path):
    built_releases = []
    for inputs in ("a", "a", "b"):
        run_stage(spark, str(tmp_path), inputs, built_releases.append)
    assert [release.figures["inputs"] for release in built_releases] == ["a", "b"]


def test_fingerprint_depends_on_content_not_row_order(odd_ratings):
    assert compute_fingerprint(odd_ratings) == compute_fingerprint(
        odd_ratings.repartition(3)
    )
    assert compute_fingerprint(odd_ratings) != compute_fingerprint(
        odd_ratings.fillna(1, "day_no")
    )


def test_scratch_deletes_only_its_own_paths(spark, tmp_path):
    with pytest.raises(KeyError):
        storage.ScratchDir(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
