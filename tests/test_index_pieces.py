"""Tests for the disk and memory overhead of the part files written while publishing an index."""

import json

import numpy as np
import pyarrow as pa

from pagekin.sources import index_files
from tests.support import measure_peak_bytes


def make_neighbor_lists(n_documents: int) -> dict[str, str]:
    rng = np.random.default_rng(0)
    return {
        f"d{i}": ",".join(
            f"page{neighbor_id:08d}:0.{9999 - rank}"
            for rank, neighbor_id in enumerate(rng.permutation(n_documents))
        )
        for i in range(n_documents)
    }


def make_members_table(neighbor_lists: dict[str, str]) -> pa.Table:
    members = [
        json.dumps({doc_id: neighbors}) for doc_id, neighbors in neighbor_lists.items()
    ]
    return pa.table({"workspace": ["w"] * len(members), "member": members})


def test_part_files_are_much_smaller_than_merged_file(tmp_path):
    neighbor_lists = make_neighbor_lists(300)
    dir_uri = f"file:{tmp_path}"
    part_names = index_files._write_part_files(
        make_members_table(neighbor_lists), dir_uri
    )["piece"]
    index_files._merge_part_files(
        pa.table({"workspace": ["w"], "pieces": [part_names]}), dir_uri, dir_uri
    )

    published_json = (tmp_path / "w.json").read_text()
    assert json.loads(published_json) == neighbor_lists
    assert (
        sum((tmp_path / part_name).stat().st_size for part_name in part_names)
        < len(published_json) / 2
    )


def test_writing_part_files_does_not_copy_batch(tmp_path):
    batch = make_members_table(make_neighbor_lists(500))
    peak_bytes = measure_peak_bytes(
        lambda: index_files._write_part_files(batch, f"file:{tmp_path}")
    )
    assert peak_bytes < batch.nbytes / 4


def test_part_files_stay_small_for_long_neighbor_lists(tmp_path):
    rng = np.random.default_rng(0)
    n_documents = 36_000
    ids = np.array([rng.bytes(6).hex() for _ in range(n_documents)])
    scores = [f":{score:.4f}" for score in np.linspace(1, 0.5, n_documents)]
    neighbor_lists = {
        f"d{i}": ",".join(rng.permutation(ids) + scores) for i in range(11)
    }
    batch = make_members_table(neighbor_lists)
    (part_name,) = index_files._write_part_files(batch, f"file:{tmp_path}")["piece"]
    assert (tmp_path / part_name).stat().st_size < 0.3 * batch.nbytes


def test_interleaved_workspaces_are_written_to_separate_files(tmp_path):
    dir_uri = f"file:{tmp_path}"
    members = make_members_table({"d3": "d1:0.5000", "d2": "", "d1": "d3:0.5000"})[
        "member"
    ]
    batch = pa.table({"workspace": ["a", "b", "a"], "member": members})
    part_files = index_files._write_part_files(batch, dir_uri)
    manifest = {
        "workspace": part_files["workspace"],
        "pieces": [[part_name] for part_name in part_files["piece"]],
    }
    index_files._merge_part_files(pa.table(manifest), dir_uri, dir_uri)
    assert (
        tmp_path / "a.json"
    ).read_text() == '{\n"d1": "d3:0.5000",\n"d3": "d1:0.5000"\n}'
    assert json.loads((tmp_path / "b.json").read_text()) == {"d2": ""}
