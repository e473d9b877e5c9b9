"""Plan checks: filters reach the scan, no Python runs on rows, the universe is broadcast."""

from __future__ import annotations

from marketlake.operators import company as C
from marketlake.plans import jobs
from marketlake.plans.daily import Inputs, build_active_quotes, build_index_returns, build_monthly_returns


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_reaches_the_scan(spark, check_dir):
    plan = _plan(jobs.lookback_bars(spark, check_dir))
    assert "PushedFilters" in plan and "bar_time" in plan.split("PushedFilters")[1][:400]


def _flagship(spark, check_dir):
    inputs = Inputs(spark, check_dir)
    return build_monthly_returns(inputs, build_active_quotes(inputs))


def test_no_python_on_the_row_path(spark, check_dir):
    inputs = Inputs(spark, check_dir)
    frames = {
        "monthly_returns": _flagship(spark, check_dir),
        "company_profile": C.company_table(inputs.company_docs, "company_profile", inputs.params.run_ts),
        "index_returns": build_index_returns(inputs),
        "screen_quotes": jobs.screen_quotes(spark, check_dir),
        "rolling_volatility": jobs.rolling_volatility(spark, check_dir),
    }
    for name, df in frames.items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_universe_is_broadcast_and_columns_pruned(spark, check_dir):
    plan = _plan(_flagship(spark, check_dir))
    assert "BroadcastExchange" in plan
    assert "ReadSchema: struct<symbol:string,bar_time:timestamp_ntz,bar_interval:string" in plan


def test_current_versions_take_one_shuffle(spark, check_dir):
    plan = _plan(jobs.latest_bars(spark, check_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "symbol" in exchanges[0] and "bar_time" in exchanges[0]


def test_documents_are_parsed_once_per_schema(spark, check_dir):
    inputs = Inputs(spark, check_dir)
    frames = {
        "company_quarantine": jobs.company_quarantine(spark, check_dir),
        "company_doc_fields": jobs.company_doc_fields(spark, check_dir),
        "company_profile": C.company_table(inputs.company_docs, "company_profile", inputs.params.run_ts),
    }
    for name, df in frames.items():
        plan = _plan(df)
        # Text, numbers and booleans; objects and lists where brackets occur; one object in all.
        assert 0 < plan.count("from_json(") <= 6, name


def test_whole_history_reads_the_bars_once(spark, check_dir):
    assert _plan(jobs.all_monthly_returns(spark, check_dir)).count("FileScan parquet") == 1


def test_company_reports_parse_each_document_once(spark, check_dir):
    for job in (jobs.company_overview, jobs.sector_summary, jobs.valuation_ranking):
        plan = _plan(job(spark, check_dir))
        scans = [line for line in plan.splitlines() if "FileScan" in line and "company_docs" in line]
        assert sum("payload" in line.split("Batched")[0] for line in scans) == 1, job.__name__
    for job in (jobs.company_change_log, jobs.company_state_replay):
        assert "from_json(" not in _plan(job(spark, check_dir)), job.__name__
