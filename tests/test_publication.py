"""Tests for atomic publication, with a failure or crash injected at every step."""

from itertools import count
from pathlib import Path

import pytest

from crivo.cli import main
from crivo.errors import SetupError
from crivo.publication import Publication, resolve_committed_location
from tests.support.files import write_file
from tests.support.stops import SimulatedCrash, stop_at

OUTPUTS = ["zone/trusted", "zone/quarantine", "elsewhere/year=2024"]


def publish(spark, root: Path, version: str, outputs: list[str] = OUTPUTS) -> None:
    with Publication(spark) as publication:
        for output in outputs:
            staged = publication.draft(str(root / output))
            write_file(Path(staged.folder.url_path) / "part-0", version)


def read_committed_versions(spark, root: Path) -> list[str | None]:
    parts = (
        resolve_committed_location(spark, str(root / output)) / "part-0"
        for output in OUTPUTS
    )
    return [part.read_bytes().decode() if part.exists() else None for part in parts]


def read_target_versions(root: Path) -> list[str | None]:
    parts = (root / output / "part-0" for output in OUTPUTS)
    return [part.read_text() if part.exists() else None for part in parts]


def interrupted_publications(
    spark, root: Path, error: type[BaseException], for_good: bool
):
    """Yield a directory per failure point when replacing two outputs and adding a third."""
    for step in count():
        publish(spark, root / str(step), "old", OUTPUTS[:2])
        try:
            with stop_at(step, error, for_good):
                publish(spark, root / str(step), "new")
        except error:
            yield root / str(step)
        else:
            assert step > 10
            return


OLD, NEW = ["old", "old", None], ["new"] * 3


@pytest.mark.parametrize("error", [SimulatedCrash, OSError])
def test_interrupted_publication_is_atomic_and_recoverable(spark, tmp_path, error):
    states = []
    for root in interrupted_publications(spark, tmp_path, error, for_good=True):
        states.append(read_committed_versions(spark, root))
        assert main(["settle", str(root / OUTPUTS[1])]) == 0
        assert (
            read_target_versions(root)
            == read_committed_versions(spark, root)
            == states[-1]
        )
    assert states == [OLD] * 3 + [NEW] * (len(states) - 3)


def test_transient_move_failure_rolls_back_in_place(spark, tmp_path):
    roots = list(interrupted_publications(spark, tmp_path, OSError, for_good=False))
    assert all(
        read_target_versions(root) == read_committed_versions(spark, root)
        for root in roots
    )
    assert [read_target_versions(root) for root in roots] == [OLD] * 8 + [NEW] * (
        len(roots) - 8
    )


def test_next_publication_recovers_crashed_publication_first(spark, tmp_path):
    for root in interrupted_publications(
        spark, tmp_path, SimulatedCrash, for_good=True
    ):
        first, _, third = read_committed_versions(spark, root)
        publish(spark, root, "newest", OUTPUTS[1:2])
        assert (
            read_target_versions(root)
            == read_committed_versions(spark, root)
            == [first, "newest", third]
        )
        publish(spark, root, "last", OUTPUTS[:1])
        assert read_committed_versions(spark, root) == ["last", "newest", third]


def test_completed_publication_leaves_only_outputs_and_backups(spark, tmp_path):
    for version in ("old", "new"):
        publish(spark, tmp_path, version)
    names = {path.name for path in (tmp_path / "zone").iterdir()}
    assert names == {"trusted", "quarantine", "_replaced"}
    assert [part.read_text() for part in tmp_path.glob("*/_replaced/*/part-0")] == [
        "old"
    ] * 3


def test_rejects_overlapping_and_unwritten_outputs(spark, tmp_path):
    with pytest.raises(SetupError, match="overlap"):
        publish(spark, tmp_path, "new", ["trusted", "trusted/quarantine"])
    with pytest.raises(SetupError, match="nothing"), Publication(spark) as publication:
        publication.draft(str(tmp_path / "trusted"))
    assert not list(tmp_path.iterdir())
