"""Test helper for running library jobs and DuckDB reference queries against the same input tables."""

from functools import cached_property

import duckdb
import pandas as pd

from loantide import Settings
from loantide.operators.forest import ForestSettings
from loantide.plans.sql import build_standalone_sql
from loantide.sources.schemas import SCHEMAS
from tests import dense_apc

_PORTFOLIO_CELLS_SQL = """
    SELECT portfolio_id, month, cohort, mob, count(*) FILTER (ppd >= 2) AS events, count(*) AS exposure
    FROM loans WHERE mob >= 3 AND balance > 0 GROUP BY ALL
"""


class SampleBook:
    def __init__(self, spark, folder, output_dir):
        self.spark = spark
        self.folder = folder
        self.output_dir = output_dir
        self.settings = Settings(
            output_dir=str(output_dir), forest=ForestSettings(trees=100)
        )

    def run(self, job, **options):
        return job(self.spark, str(self.folder), self.settings, **options)

    def stated(self, name):
        """Return the result of the reference SQL query ``name`` as a DuckDB relation."""
        query = build_standalone_sql(name)
        return (self._with_effects if "apc_effects" in query else self.database).sql(
            query
        )

    def altered(self, folder, **selections):
        """Copy this book into ``folder``, replacing each named table with the result of ``SELECT <selection>``."""
        (folder / "input").mkdir()
        for table in SCHEMAS:
            relation = self.database.sql(
                f"SELECT {selections.get(table, f'* FROM {table}')}"
            )
            relation.write_parquet(str(folder / "input" / f"{table}.parquet"))
        return SampleBook(self.spark, folder / "input", folder / "output")

    @cached_property
    def database(self):
        connection = duckdb.connect()
        for table in SCHEMAS:
            connection.read_parquet(str(self.folder / f"{table}.parquet")).create_view(
                table
            )
        return connection

    @cached_property
    def cells(self):
        return self.stated("apc_cells").df()

    @cached_property
    def dense_effects(self):
        return dense_apc.estimate_effects(self.cells)

    @cached_property
    def portfolio_cells(self):
        return self.stated("cube_loans").query("loans", _PORTFOLIO_CELLS_SQL).df()

    @cached_property
    def dense_portfolio_effects(self):
        fits = {
            portfolio: dense_apc.estimate_effects(cells)
            for portfolio, cells in self.portfolio_cells.groupby("portfolio_id")
        }
        return pd.concat(fits, names=["portfolio_id"]).reset_index(level=0)

    @cached_property
    def _with_effects(self):
        self.database.register("apc_effects", self.dense_effects)
        self.database.register("portfolio_apc_effects", self.dense_portfolio_effects)
        return self.database
