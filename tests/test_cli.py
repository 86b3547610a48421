import pandas as pd
import pytest

from halfstar import cli
from tests.support import write_raw_input_files


def run(*arguments):
    cli.main([str(argument) for argument in arguments])


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["user_stats", "data", "--output", "out"],
        ["movie_effects", "data", "--set", "lam=five"],
        ["movie_effects", "data", "--set", "spark=1"],
    ],
)
def test_rejects_invalid_arguments_before_running_job(arguments):
    with pytest.raises(SystemExit, match="2"):
        run("run", *arguments)


def test_study_requires_output_dir():
    with pytest.raises(SystemExit, match="2"):
        run("study", "ratings.txt", "movies.txt")


def test_study_runs_from_raw_text_files(spark, odd_dir, tmp_path, capsys):
    run(
        "study",
        *write_raw_input_files(odd_dir, tmp_path),
        "--explore",
        "--grid",
        0.125,
        "--output",
        tmp_path / "study"
    )
    assert "mu+Movie+User+Genre+Time+Reg| 0.125" in capsys.readouterr().out
    completed_steps = {
        marker.parent.parent.name
        for marker in (tmp_path / "study").glob("*/*/_COMPLETE")
    }
    assert completed_steps == {
        "delivery",
        "sets",
        "report",
        "figures",
        "tuning",
        "validation",
    }
