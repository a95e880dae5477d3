"""End-to-end plans: the session report for one task, for all tasks in one pass, per day and
per segment, plus materialised and incrementally maintained tables."""
