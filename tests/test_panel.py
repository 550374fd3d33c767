from datetime import date, timedelta
from itertools import pairwise
from statistics import fmean

import pytest

from holdfast import Windows
from holdfast.columns import LABELS, PANEL_KEY
from holdfast.operators.calendar import Calendar
from holdfast.operators.panel import customer_features, customer_labels, labelled_panel
from holdfast.operators.transactions import (
    TradingSpan,
    clean,
    with_invoice_day,
    get_transaction_date_range,
)
from holdfast.plans.ingest import merge_deliveries
from holdfast.queries.panel_sql import ROLLING_DATASET
from holdfast.sources.panel_table import PanelTable
from holdfast.sources.tables import read_clean_lines
from tests.support import assert_rows, make_invoice_lines, collect_rows

JUNE, JULY = date(2011, 6, 30), date(2011, 7, 30)

# Invoice lines on and adjacent to each window boundary for the June cutoff.
EDGE_CASE_LINES = [
    ("1001", 1, "2011-01-01 00:00", 2, 10),
    ("1001", 1, "2011-01-01 00:00", 2, 10),
    ("1002", 1, "2011-04-01 00:00", 1, 30),
    ("1003", 1, "2011-05-31 00:00", 5, 6),
    ("C1004", 1, "2011-06-29 23:59", -1, 25),
    ("1005", 1, "2011-07-14 00:00", 4, 12.5),
    ("2001", 2, "2011-03-31 23:59", 1, 8),
    ("2002", 2, "2011-06-30 00:00", 1, 9),
    ("2003", 2, "2011-10-12 00:00", 1, 7),
    ("C3001", 3, "2011-02-10 10:00", -2, 5),
    ("C3002", 3, "2011-08-20 10:00", -1, 5),
    ("4001", 4, "2011-06-10 09:00", 1, 4),
    ("4002", 4, "2011-06-10 23:50", 1, 6),
    ("4002", 4, "2011-06-11 00:10", 1, 2),
    ("5001", 5, "2011-11-11 12:00", 1, 3),
    ("6001", None, "2010-03-01 10:00", 1, 5),
    ("6002", 6, "2011-03-01 10:00", 0, 5),
    ("6003", 6, "2011-03-01 10:00", 1, 0),
    ("6004", 6, "2011-12-30 10:00", 1, -1),
]


@pytest.fixture
def lines(spark):
    return clean(make_invoice_lines(spark, EDGE_CASE_LINES))


def build_rolling_panel(lines_df, windows=Windows()):
    return labelled_panel(
        lines_df, Calendar.rolling(get_transaction_date_range(lines_df), windows)
    )


@pytest.mark.parametrize(
    "windows",
    [Windows(21, 0, 14, 45), Windows(64, 3, 1, 7), Windows(129, 40, 100, 50)],
    ids=str,
)
def test_panel_matches_brute_force_for_custom_windows(spark, odd_dir, windows):
    lines_df = read_clean_lines(spark, odd_dir)
    calendar = Calendar.rolling(get_transaction_date_range(lines_df), windows)
    history = collect_rows(
        with_invoice_day(lines_df).select("customer_id", "invoice_no", "day")
    )
    expected = []
    for cutoff in calendar.cutoffs:
        for customer in {customer for customer, *_ in history}:
            ages = [
                (invoice, (cutoff - day).days)
                for row_customer, invoice, day in history
                if row_customer == customer
            ]
            observed = [
                (invoice, age)
                for invoice, age in ages
                if 0 < age <= windows.observation_days
            ]
            if observed:
                invoice_ages = sorted(
                    dict(sorted(observed, key=lambda line: line[1])).values()
                )
                gaps = [older - newer for newer, older in pairwise(invoice_ages)]
                invoice_counts = [
                    len({i for i, age in observed if age <= days} - {None})
                    for days in (999, 30, 90)
                ]
                is_retained = any(
                    i is not None and windows.gap_days <= -age < windows.horizon_days
                    for i, age in ages
                )
                active_days = len({age for _, age in observed})
                expected.append(
                    (
                        cutoff,
                        customer,
                        *invoice_counts,
                        active_days,
                        fmean(gaps) if gaps else None,
                        int(not is_retained),
                    )
                )
    panel_df = labelled_panel(lines_df, calendar)
    count_columns = (
        "invoice_count_obs",
        "invoice_count_30d",
        "invoice_count_90d",
        "active_days_obs",
    )
    assert_rows(
        panel_df.select(
            *PANEL_KEY, *count_columns, "avg_days_between_invoices", "churn_label"
        ),
        expected,
    )
    assert_rows(
        customer_labels(lines_df, calendar),
        collect_rows(panel_df.select(*PANEL_KEY, *LABELS)),
    )


def test_features_exclude_lines_on_or_after_cutoff(spark, lines):
    calendar = Calendar(Windows(), (JUNE,))
    pre_cutoff_df = clean(
        make_invoice_lines(
            spark, [line for line in EDGE_CASE_LINES if line[2] < str(JUNE)]
        )
    )
    assert_rows(
        labelled_panel(lines, calendar).drop(*LABELS),
        collect_rows(customer_features(pre_cutoff_df, calendar)),
    )


def test_rolling_cutoff_upper_bound_is_inclusive():
    start_date = date(2011, 1, 1)
    spans = [
        TradingSpan(start_date, start_date + timedelta(days))
        for days in (283, 284, 313, 314)
    ]
    assert [len(Calendar.rolling(span, Windows()).cutoffs) for span in spans] == [
        0,
        1,
        1,
        2,
    ]


class FailingOnSecondWrite(PanelTable):
    def store(self, df, cutoffs, state):
        if not state.finished:
            return super().store(df, cutoffs, state)
        partial_df = df.filter("churn_label = 1").selectExpr(
            "*", f"{state.attempt} AS written_in"
        )
        partial_df.write.parquet(
            self.path, mode="append", partitionBy=["cutoff_date", "written_in"]
        )
        raise OSError("storage went away")
