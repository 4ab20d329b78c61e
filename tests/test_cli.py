"""Tests for the command-line interface."""

from collections import Counter

import pytest

from forecourt import Store
from forecourt.cli import main
from forecourt.jobs import JOBS
from forecourt.sources.store import Table
from tests.builders import bag

pytestmark = pytest.mark.usefixtures("spark")


def test_job_result_is_saved_or_printed(spark, small_dir, tmp_path, capsys):
    main(
        [
            "top_parts_by_dealer",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--places",
            "1",
        ]
    )
    stored_df = Store(spark, tmp_path).read(
        Table("top_parts_by_dealer", "sales_rank int")
    )
    # Five dealers in 2017, plus the two with positive sales in 2016.
    assert bag(stored_df) == Counter({(1,): 7})
    main(["stream_dealer_totals", "--input", small_dir, "--files-per-batch", "1"])
    assert "total_units_sold" in capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_description(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out
