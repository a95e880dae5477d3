"""The quality report's count of repeated rows."""

from fixtures import frames
from visitlens.operators.diagnostics import action_quality_report


def test_repeated_rows_are_equal_in_every_column(spark):
    def row(keyword, orders, products, click=None):
        return ("2024-01-01", 1, "s", 1, "2024-01-01 00:00:00", keyword, click, None, orders, products, None, None)

    rows = [row("a", "1", "23"), row("a", "12", "3"), row("a", None, "3"), row("a", "", "3"), row(None, None, None, 5)]
    actions, users = frames(spark, actions=[*rows, rows[1], rows[1], rows[4]])[:2]
    report = action_quality_report(actions, users)
    assert {r["check_name"]: r["failing_rows"] for r in report.collect()}["repeated_row"] == 3
    # A group keeps the row's hash, not its texts.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2(" in plan and "Aggregate [date" not in plan
