"""The result type returned by jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain

from pyspark.sql import DataFrame

Reports = Mapping[str, Callable[[], DataFrame]]

PAGE_ROWS = 1_000


@dataclass(frozen=True)
class JobResult:
    """A job's output `rows`, its summary `reports` and full `listings` keyed by title, and the `files` it wrote.

    Reports and listings are callables, so they are only computed when requested.
    """

    rows: DataFrame
    reports: Reports = field(default_factory=dict)
    files: Mapping[str, str] = field(default_factory=dict)
    listings: Reports = field(default_factory=dict)

    def show(self) -> None:
        """Print the reports, listings and output paths. Rows are fetched one partition at a time."""
        for title, report in self.reports.items():
            print(title)
            _print_aligned(report())
        for title, listing in self.listings.items():
            df = listing()
            print(title, "\t".join(df.columns), sep="\n")
            for row in df.toLocalIterator():
                print(*row, sep="\t")
        for name, path in self.files.items():
            print(f"{name}: {path}")


def _print_aligned(df: DataFrame) -> None:
    """Print the header and all rows of `df`, aligning the columns within each page."""
    for page in batched(chain([df.columns], df.toLocalIterator()), PAGE_ROWS):
        cells = [["" if value is None else str(value) for value in row] for row in page]
        widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
        for row in cells:
            print("  ".join(map(str.ljust, row, widths)).rstrip())
    print()
