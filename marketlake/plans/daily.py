"""The daily run: build the eight warehouse tables from landed data.

``RunParams`` carries every run setting as a parameter: the run instant, the
as-of date of the lookback, the universe size, and whether inputs that landed
after the run are ignored (the warehouse refresh does; single reports do not).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.clock import add_audit_columns, utc
from marketlake.operators import bars as B
from marketlake.operators import company, indices
from marketlake.operators.universe import UNIVERSE_SIZE, active_quotes, restrict_to_universe
from marketlake.sources.landed import landed_by, read_landed


@dataclass(frozen=True)
class RunParams:
    """Settings of one daily run: instant, as-of date, universe size, landing cutoff, lookback."""

    run_ts: dt.datetime = utc(2025, 7, 1, 2, 30)
    as_of: dt.date = dt.date(2025, 7, 1)
    k: int = UNIVERSE_SIZE
    landed_cutoff: bool = False
    lookback_days: int = B.LOOKBACK_DAYS

    def at(self, as_of: dt.date, run_ts: dt.datetime | None = None) -> "RunParams":
        return replace(self, as_of=as_of, run_ts=run_ts or utc(as_of.year, as_of.month, as_of.day, 2, 30))


DEFAULT_RUN = RunParams()


class Inputs:
    """The landed tables of one run, scoped to what was available at the run."""

    def __init__(self, spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params

    def _read(self, name: str, *time_cols: str) -> DataFrame:
        df = read_landed(self.spark, self.data_dir, name)
        if self.params.landed_cutoff and time_cols:
            df = landed_by(df, self.params.run_ts, *time_cols)
        return df

    @property
    def price_bars(self) -> DataFrame:
        return self._read("price_bars", "landed_at")

    @property
    def quote_screens(self) -> DataFrame:
        return self._read("quote_screens", "landed_at")

    @property
    def company_docs(self) -> DataFrame:
        return self._read("company_docs", "landed_at", "fetched_at")

    @property
    def index_bars(self) -> DataFrame:
        return self._read("index_bars", "landed_at")

    @property
    def index_catalogue(self) -> DataFrame:
        return self._read("index_catalogue")


def build_active_quotes(inputs: Inputs) -> DataFrame:
    """The run's universe table from its screener responses."""
    p = inputs.params
    return active_quotes(inputs.quote_screens, p.run_ts, p.k)


def monthly_returns(
    price_bars: DataFrame,
    universe: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    lag_scope: str = "window",
    lookback_days: int = B.LOOKBACK_DAYS,
) -> DataFrame:
    """Monthly bars and returns of the universe over the lookback, stamped for the run.

    ``lag_scope='window'`` applies the whole lookback before resampling, so the
    first month of the window has no previous close. ``'history'`` applies only
    the upper bound first and drops earlier months after the lag, so the first
    kept month is whole and has its real previous close.
    """
    bars = restrict_to_universe(price_bars, universe)
    start, end = B.lookback_range(as_of, lookback_days)
    if lag_scope == "window":
        rows = B.period_returns(bars, "month", start, end)
    elif lag_scope == "history":
        rows = B.period_returns(bars, "month", None, end, keep_from=start.replace(day=1))
    else:
        raise ValueError(f"lag_scope must be 'window' or 'history', not {lag_scope!r}")
    return add_audit_columns(rows, run_ts)


def build_monthly_returns(inputs: Inputs, universe: DataFrame, lag_scope: str = "window") -> DataFrame:
    """The run's monthly returns for ``universe`` (see ``monthly_returns``)."""
    p = inputs.params
    return monthly_returns(inputs.price_bars, universe, p.as_of, p.run_ts, lag_scope, p.lookback_days)


def build_index_returns(inputs: Inputs) -> DataFrame:
    """The run's index returns over its lookback."""
    p = inputs.params
    start, end = B.lookback_range(p.as_of, p.lookback_days)
    return indices.index_returns(inputs.index_bars, inputs.index_catalogue, start, end, p.run_ts)


def build_company_tables(inputs: Inputs, universe: DataFrame, persist: bool = False) -> dict:
    """The five company tables from each universe symbol's latest document (see company_tables)."""
    p = inputs.params
    return company.company_tables(inputs.company_docs, p.run_ts, universe=universe, persist=persist)
