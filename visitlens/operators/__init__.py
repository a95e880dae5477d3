"""Relational operators: filters, session roll-ups, the profile join, counters and
diagnostics, each a DataFrame-to-DataFrame function."""
