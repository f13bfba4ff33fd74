"""Job reports: small summary tables that are logged when added and saved together as JSON."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_in_parallel
from riskloom.sources import files

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 60


class Report:
    """A report of titled tables. Floats are logged to ``decimals`` places and saved at full precision."""

    def __init__(self, spark: SparkSession, decimals: int = 4) -> None:
        self.sections: dict[str, list[Mapping[str, Any]]] = {}
        self._spark = spark
        self._as_text = f"{{:.{decimals}f}}".format

    def add(self, title: str, rows: Sequence[Mapping[str, Any]]) -> None:
        """Log the rows and add them as a section."""
        self.sections[title] = list(rows)
        table = pd.DataFrame(rows).to_string(
            index=False, max_rows=_MAX_LOGGED_ROWS, float_format=self._as_text
        )
        log.info("%s\n%s", title, table if rows else "(no rows)")

    def add_summaries(
        self, summaries: Mapping[str, DataFrame], max_rows: int = 100
    ) -> None:
        """Collect DataFrames in parallel and add each as a section. Raise rather than truncate beyond ``max_rows``."""
        results = run_in_parallel(
            self._spark, *[partial(df.take, max_rows + 1) for df in summaries.values()]
        )
        for title, rows in zip(summaries, results):
            if len(rows) > max_rows:
                raise ValueError(f"the section '{title}' has more than {max_rows} rows")
            self.add(title, [row.asDict() for row in rows])

    def save(self, folder: str) -> None:
        """Write all sections to ``report.json`` in the folder."""
        files.write_json(self._spark, f"{folder}/report.json", self.sections)
