"""Property checks on generated small archives and order sources (rows are
generated for the tests, with NULLs and repeated keys on purpose)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from millrace.plans.archive_dedup import remove_duplicates

KEYS = st.sampled_from(["a", "A", "a ", None])
DATES = st.sampled_from([dt.date(2024, 1, 3), dt.date(2024, 2, 9), dt.date(2024, 4, 1), None])
ROWS = st.lists(st.tuples(DATES, KEYS, st.sampled_from([1, 2, None])), min_size=1, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_dedup_conserves_rows_and_converges(spark, rows):
    data = [(i + 1, d, k, n) for i, (d, k, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "id BIGINT, report_date DATE, k STRING, n INT")
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 2, 29)
    res = remove_duplicates(df, "report_date", lo, hi, "month", dt.datetime(2025, 7, 1))
    kept = {r.id for r in res.survivors.collect()}
    gone = {r.id for r in res.removed.collect()}
    assert kept | gone == {r[0] for r in data} and not kept & gone
    in_range = [r for r in data if r[1] is not None and lo <= r[1] <= hi]
    keys = {(r[1], r[2], r[3]) for r in in_range}
    assert len(gone) == len(in_range) - len(keys)
    for key in keys:
        ids = [r[0] for r in in_range if (r[1], r[2], r[3]) == key]
        assert max(ids) in kept
    again = remove_duplicates(res.survivors, "report_date", lo, hi, "month",
                              dt.datetime(2025, 7, 1))
    assert again.removed.count() == 0
