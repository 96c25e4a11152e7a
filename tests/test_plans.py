"""Physical plan shapes the jobs rely on for scale."""

import os
import re

from tickloom.operators import quotes
from tickloom.plans import feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_folds_raw_ticks_with_hash_aggregates(spark, data_dir):
    t = feeds.ticks(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(quotes.quote_snapshot(t))
    lines = plan.splitlines()
    # The aggregate reading the decoded ticks is a partial hash aggregate.
    arrow = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    above = [line for line in lines[:arrow] if "Aggregate" in line]
    assert "HashAggregate" in above[-1] and "partial_" in above[-1]
    # Sort-based aggregation only ever sees the per-(key, topic, partition) rows.
    first_sort_agg = next((i for i, line in enumerate(lines) if "SortAggregate" in line), None)
    if first_sort_agg is not None:
        assert any("HashAggregate" in line for line in lines[first_sort_agg:arrow])


def test_inner_join_needs_no_join(spark, data_dir):
    t = feeds.ticks(spark, os.path.join(data_dir, "sf0.001"))
    assert not re.search(r"Join", _plan(quotes.quote_inner_join(t)))
