"""The command-line entry points."""

from __future__ import annotations

import os

import pytest

from filmtally.__main__ import main
from filmtally.plans.command import run_options
from tests import fixtures


def test_show_prints_a_query(spark, data_dir, capsys):
    assert main(["show", "genre_catalog", "--data", os.path.join(data_dir, "sf0.001"), "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "numMovies" in out


def test_report_stores_results(spark, data_dir, scratch, capsys):
    out_root = os.path.join(scratch, "results")
    assert main(["report", "--data", os.path.join(data_dir, "sf0.001"), "--out", out_root]) == 0
    printed = capsys.readouterr().out
    assert "request_id" in printed
    assert any(d.startswith("2025") for d in os.listdir(out_root))


def csv_tables(t, folder):
    """The tables as CSV with their columns in another order."""
    from filmtally.sources.sinks import write_csv

    for name in ("movies", "ratings", "tags"):
        df = getattr(t, name)
        write_csv(df.select(*sorted(df.columns)), os.path.join(folder, f"{name}.csv"))


def test_options_run_on_csv_tables(spark, scratch):
    csv_tables(fixtures.catalogue(spark), scratch)
    options = [("-search-genre", "Comedy,war"), ("-search-year", "95"), ("-list-watches", "0"), ("-compare-movie-tastes", "2,9"), ("-search-movie-title", "ring")]
    rows = {r.option: tuple(r)[2:] for r in run_options(spark, scratch, options, os.path.join(scratch, "out")).collect()}
    assert rows == {
        "-search-genre": (True, 3, "movieId,title"),
        "-search-year": (False, None, None),
        "-list-watches": (True, 0, "title,count"),
        "-compare-movie-tastes": (True, 0, None),
        "-search-movie-title": (True, 3, "movieId,title,avgRating,numWatched"),
    }
    (genres,) = (d for d in os.listdir(os.path.join(scratch, "out")) if "search-genre" in d)
    assert {d for d in os.listdir(os.path.join(scratch, "out", genres)) if d.startswith("genre=")} == {"genre=Comedy", "genre=comedy"}


@pytest.mark.parametrize("options", [["-search-rating", "5"], ["-list-watches", "3", "-list-watches", "4"], []])
def test_wrong_options_run_nothing(spark, scratch, options):
    with pytest.raises(SystemExit):
        main(["run", "--data", scratch, "--out", os.path.join(scratch, "out"), *options])
    with pytest.raises(ValueError):
        run_options(spark, scratch, [("-search-rating", "5"), ("-list-watches", "3")], os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_run_prints_the_rows_of_each_option(spark, scratch, capsys):
    csv_tables(fixtures.catalogue(spark), scratch)
    assert main(["run", "--data", scratch, "--out", os.path.join(scratch, "out"), "-search-movie-id", "12", "-list-rating", "-1"]) == 0
    out = capsys.readouterr().out
    assert "movieId,title,avgRating,numWatched" in out and "false" in out
