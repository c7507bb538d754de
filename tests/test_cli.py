"""Tests for the command-line interface."""

import pytest

from pagekin import cli
from pagekin.operators.word2vec import SkipGramConfig

DIR_ARGS = ["--data-dir", "in", "--output-dir", "out"]


def parse_job_arguments(*argv: str) -> dict:
    return cli.get_job_kwargs(cli.build_parser().parse_args(argv))


@pytest.mark.parametrize(
    "argv",
    [
        [],
    ],
)
def test_missing_or_invalid_argument_exits_before_spark_starts(monkeypatch, argv):
    monkeypatch.setattr(cli, "create_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)


def test_token_is_read_from_environment(monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "made-up-token")
    assert (
        parse_job_arguments("linked_record_fetch", "--data-dir", "in")["token"]
        == "made-up-token"
    )
