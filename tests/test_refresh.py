"""Tests for the full refresh, failure recovery and reissued files."""

import pytest
from curbflow.months import FileMonth, file_months, month_batches
from curbflow.sources.landing import read_files
from curbflow.sources.warehouse import Table
from tests.rows import at, source, values


def test_file_months_are_sorted_deduplicated_and_validated():
    assert file_months([2024, 2023], [2, 2]) == [FileMonth(2023, 2), FileMonth(2024, 2)]
    with pytest.raises(ValueError):
        file_months([2023], [13])


def test_month_batches_combine_small_months_and_isolate_oversized_months():
    sizes = dict(zip(file_months([2023]), [4, 6, 1, 25, 3, 3]))
    assert [[month for _, month in batch] for batch in month_batches(sizes, 10)] == [
        [1, 2],
        [3],
        [4],
        [5, 6],
    ]


def fail(*_):
    raise OSError("made-up failure")
