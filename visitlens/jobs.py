"""Runnable jobs over a warehouse folder.

Every job takes `(spark, base)` where `base` is a folder holding the project's tables as
`<base>/<table>.parquet` (`user_visit_action`, `user_info`, `task`, `action_feed`), reads
whole tables and returns a DataFrame. Jobs that write (sinks, materialised tables,
resumable runs) write under a fresh folder inside the shared `spark.checkpoint.dir` and
return what they wrote, read back. Parameters have defaults so that every job can run
unattended; each default is stated in the job's docstring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.timeparse import date_or_null
from visitlens.operators import actions as act
from visitlens.operators import activity, approx, page_flow, sampling, visitors
from visitlens.operators import counters as cnt
from visitlens.operators import diagnostics as diag
from visitlens.operators import filters as flt
from visitlens.operators import linked_accounts as links
from visitlens.operators import sessions as ses
from visitlens.operators.criteria import criteria_for_task, decode_task_params
from visitlens.operators.enrich import enrich_sessions as _enrich
from visitlens.operators.enrich import session_profile_as_of as _profile_as_of
from visitlens.operators.enrich import unmatched_sessions as unmatched
from visitlens.plans import erasure, ledger, warehouse
from visitlens.plans import report as rep
from visitlens.plans import tables as tbl
from visitlens.runtime import work_dir
from visitlens.sources import feed, sinks
from visitlens.sources.tables import scan_actions as _scan_actions
from visitlens.sources.tables import scan_feed, scan_profile_changes, scan_tasks
from visitlens.sources.tables import scan_users as _scan_users

# Default parameters of the runnable jobs.
DEFAULT_TASK_ID = 1001
DEFAULT_PAGE_TASK_ID = 1190
DEFAULT_DATE_RANGE = (dt.date(2026, 3, 1), dt.date(2026, 3, 7))
DEFAULT_TIME_WINDOW = (dt.datetime(2026, 3, 10, 8, 0, 0), dt.datetime(2026, 3, 12, 20, 0, 0))
DEFAULT_AGE_RANGE = (18, 29)
DEFAULT_PROFESSIONALS = ("nurse", "dentist", "pharmacist")
DEFAULT_CITIES = ("Daxjendax", "Lopimlys Crossing", "Kureno", "Quahox", "Faevelcor Falls")
DEFAULT_SEX = "female"
DEFAULT_KEYWORDS = ("lamp", "charger")
DEFAULT_CATEGORIES = (1, 2, 3)
DEFAULT_TOP_K = 10
#: The crawler's account, three customers, and an id that no row has.
DEFAULT_ERASED = (1, 7, 42, 99, 10**12)


def table(base: str, name: str) -> str:
    """Path of a project table inside a warehouse folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def actions_of(spark: SparkSession, base: str) -> DataFrame:
    return _scan_actions(spark, table(base, "user_visit_action"))


def users_of(spark: SparkSession, base: str) -> DataFrame:
    return _scan_users(spark, table(base, "user_info"))


def tasks_of(spark: SparkSession, base: str) -> DataFrame:
    return scan_tasks(spark, table(base, "task"))


def sessions_of(spark: SparkSession, base: str) -> DataFrame:
    return ses.session_rollup(actions_of(spark, base))


def enriched_of(spark: SparkSession, base: str) -> DataFrame:
    return _enrich(sessions_of(spark, base), users_of(spark, base))


# --- scans and row-level operators ---------------------------------------------------------


def scan_actions(spark: SparkSession, base: str) -> DataFrame:
    """The whole action log, twelve columns bound by name."""
    return actions_of(spark, base)


def scan_users(spark: SparkSession, base: str) -> DataFrame:
    """The whole profile table, seven columns bound by name."""
    return users_of(spark, base)


def normalize_actions(spark: SparkSession, base: str) -> DataFrame:
    """The typed action log; fails on any null or unreadable action time."""
    return act.normalize_actions(actions_of(spark, base))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Actions landing from 2026-03-01 to 2026-03-07 inclusive."""
    lo, hi = DEFAULT_DATE_RANGE
    return act.filter_date_range(actions_of(spark, base), lo, hi)


def filter_time_window(spark: SparkSession, base: str) -> DataFrame:
    """Actions strictly after 2026-03-10 08:00:00 and strictly before 2026-03-12 20:00:00."""
    lo, hi = DEFAULT_TIME_WINDOW
    return act.filter_time_window(actions_of(spark, base), lo, hi)


def filter_relative_day(spark: SparkSession, base: str) -> DataFrame:
    """Actions that landed the day before the log's latest landing day.

    The as-of day is the latest landing date in the log, so the job is meaningful on historical
    data; the operator's own default is the current date. That one value is fetched first: as a
    literal, the day then reaches the scan.
    """
    actions = actions_of(spark, base)
    latest = actions.agg(F.max(date_or_null("date"))).first()[0]
    return act.filter_relative_day(actions, days_before=1, as_of=latest)


# --- sessions -------------------------------------------------------------------------------


def session_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per session over the whole log."""
    return sessions_of(spark, base)


def session_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty search keywords of every session."""
    return ses.session_keywords(actions_of(spark, base))


def session_categories(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clicked category ids of every session."""
    return ses.session_categories(actions_of(spark, base))


def session_duration(spark: SparkSession, base: str) -> DataFrame:
    """Start time and length in seconds of every session."""
    return ses.session_duration(actions_of(spark, base))


def enrich_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Whole-log sessions joined to every matching profile."""
    return enriched_of(spark, base)


def filter_age(spark: SparkSession, base: str) -> DataFrame:
    """Profiled sessions of users aged 18 to 29."""
    lo, hi = DEFAULT_AGE_RANGE
    return flt.filter_age(enriched_of(spark, base), lo, hi)


def filter_professionals(spark: SparkSession, base: str) -> DataFrame:
    """Profiled sessions of nurses, dentists and pharmacists."""
    return flt.filter_professionals(enriched_of(spark, base), DEFAULT_PROFESSIONALS)


def filter_cities(spark: SparkSession, base: str) -> DataFrame:
    """Profiled sessions of users in five listed cities."""
    return flt.filter_cities(enriched_of(spark, base), DEFAULT_CITIES)


def filter_sex(spark: SparkSession, base: str) -> DataFrame:
    """Profiled sessions of users whose sex is exactly `female`."""
    return flt.filter_sex(enriched_of(spark, base), DEFAULT_SEX)


def filter_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Whole profiled sessions that searched `lamp` or `charger`."""
    return flt.filter_keywords(enriched_of(spark, base), DEFAULT_KEYWORDS)


def filter_categories(spark: SparkSession, base: str) -> DataFrame:
    """Whole profiled sessions that clicked category 1, 2 or 3."""
    return flt.filter_categories(enriched_of(spark, base), DEFAULT_CATEGORIES)


def filter_sessions(spark: SparkSession, base: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Profiled sessions meeting all criteria of task 1001 (by default), as its report
    counts them."""
    c = criteria_for_task(tasks_of(spark, base), task_id)
    dated = act.filter_date_range(actions_of(spark, base), c.start_date, c.end_date)
    sessions = _enrich(ses.session_rollup(dated), users_of(spark, base))
    return flt.filter_sessions(sessions, c)


# --- counters and the report ------------------------------------------------------------------


def visit_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per duration bucket over the whole log (no profile join)."""
    return cnt.visit_length_histogram(sessions_of(spark, base))


def step_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per action-count bucket over the whole log (no profile join)."""
    return cnt.step_length_histogram(sessions_of(spark, base))


def session_counters(spark: SparkSession, base: str) -> DataFrame:
    """The 16 counters over all profiled sessions."""
    return cnt.session_counters(enriched_of(spark, base))


def session_ratios(spark: SparkSession, base: str) -> DataFrame:
    """The report row of all profiled sessions, labelled task 1001."""
    return cnt.session_ratios(cnt.session_counters(enriched_of(spark, base)), DEFAULT_TASK_ID)


def task_params(spark: SparkSession, base: str) -> DataFrame:
    """Every task's decoded criteria with a validity flag."""
    return decode_task_params(tasks_of(spark, base))


def session_report_row(spark: SparkSession, base: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The report row for a task (not persisted)."""
    return rep.session_report_for(
        actions_of(spark, base), users_of(spark, base), tasks_of(spark, base), task_id
    )


def session_report_all_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Report rows for every valid session task, in one pass over the log.

    The rows are appended to a fresh report table and the invalid session tasks are listed
    in a side table of rejected tasks, both in the shared work folder; the appended report
    rows are returned, read back.
    """
    root = work_dir(spark, "all-tasks")
    tasks = tasks_of(spark, base)
    rep.rejected_session_tasks(tasks).write.mode("append").parquet(f"{root}/rejected_tasks")
    reports = rep.session_reports_all_tasks(spark, actions_of(spark, base), users_of(spark, base), tasks)
    sinks.append_report(reports, f"{root}/reports")
    return sinks.read_report(spark, f"{root}/reports")


def session_report_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per-landing-day reports from 2026-03-01 to 2026-03-31."""
    return rep.session_report_by_day(
        actions_of(spark, base), users_of(spark, base), dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    )


def session_report_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Report ratios per exact sex value over all profiled sessions."""
    return rep.session_report_by(enriched_of(spark, base), "sex")


# --- audits and activity --------------------------------------------------------------------


def action_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the log failing each of the seven data-quality checks."""
    return diag.action_quality_report(actions_of(spark, base), users_of(spark, base))


def unmatched_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions the profile join drops, with the reason."""
    return unmatched(sessions_of(spark, base), users_of(spark, base))


def multi_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose rows carry two or more user ids."""
    return diag.multi_user_sessions(actions_of(spark, base))


def duplicate_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """User ids stored in two or more profile rows."""
    return diag.duplicate_user_profiles(users_of(spark, base))


def cross_day_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose rows land on two or more dates."""
    return diag.cross_day_sessions(actions_of(spark, base))


def user_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: sessions, actions, total duration, first and last start."""
    return diag.user_session_summary(sessions_of(spark, base))


def city_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per city: profiled sessions, total duration and actions, 0-second sessions."""
    return diag.city_session_stats(enriched_of(spark, base))


def hourly_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Actions, distinct sessions and distinct users per clock hour."""
    return activity.hourly_action_counts(actions_of(spark, base))


def category_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, orders and payments per product category."""
    return activity.category_action_counts(actions_of(spark, base))


def category_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten categories with the most clicks, then orders, then payments."""
    return activity.category_top10(activity.category_action_counts(actions_of(spark, base)))


def category_purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions that clicked, then ordered, then paid for each category: where buyers are lost."""
    return activity.category_purchase_funnel(actions_of(spark, base))


def products_ordered_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share orders, for cross-selling."""
    return activity.products_ordered_together(actions_of(spark, base))


def session_profile_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each session with the profile its user had then, from the history in `profile_change`."""
    return _profile_as_of(sessions_of(spark, base), scan_profile_changes(spark, table(base, "profile_change")))


def inactivity_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's actions cut into sessions by pauses of over 30 minutes, whatever their labels say."""
    return visitors.inactivity_sessions(actions_of(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen on a day, how many were active again each number of days later."""
    return visitors.user_retention(actions_of(spark, base))


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that share sessions, directly or through others, in groups."""
    return links.linked_accounts(actions_of(spark, base), work_dir(spark, "linked-accounts"))


def category_top_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The ten sessions with the most clicks in each of the ten top-ranked categories."""
    actions = actions_of(spark, base)
    top = activity.category_top10(activity.category_action_counts(actions))
    return activity.top_sessions_per_category(actions, top, 10)


def session_sample(spark: SparkSession, base: str) -> DataFrame:
    """A 100-session sample of the whole log, spread over start hours by their share."""
    return sampling.hourly_session_sample(actions_of(spark, base), 100, seed=0)


def sessions_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Number of sessions that clicked each category."""
    return activity.sessions_per_category(actions_of(spark, base))


def top_search_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten keywords searched in the most sessions."""
    return activity.top_search_keywords(actions_of(spark, base), DEFAULT_TOP_K)


def approx_daily_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per landing day (HyperLogLog++)."""
    return approx.approx_daily_users(actions_of(spark, base))


def approx_visit_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, p90 and p99 session length per start day."""
    return approx.approx_visit_length_quantiles(actions_of(spark, base))


def approx_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords in at least 1% of all searches, with estimated counts."""
    return approx.approx_top_keywords(actions_of(spark, base))


def page_flow_report(spark: SparkSession, base: str, task_id: int = DEFAULT_PAGE_TASK_ID) -> DataFrame:
    """Conversion of each consecutive page pair of page task 1190's target flow."""
    c = criteria_for_task(tasks_of(spark, base), task_id)
    return page_flow.page_flow_report(actions_of(spark, base), c, task_id)


# --- writers and maintained tables ------------------------------------------------------------


def session_report(spark: SparkSession, base: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Compute task 1001's report (by default), append it to a fresh report table in the
    shared work folder, and return the appended row read back."""
    path = work_dir(spark, "session-report")
    sinks.append_report(session_report_row(spark, base, task_id), path)
    return sinks.read_report(spark, path)


def report_sink(spark: SparkSession, base: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Append task 1001's report twice to a fresh report table; return the table (two rows)."""
    path = work_dir(spark, "report-sink")
    report = session_report_row(spark, base, task_id)
    sinks.append_report(report, path)
    sinks.append_report(report, path)
    return sinks.read_report(spark, path)


def materialize_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole log's session table partitioned by start day; return it read back."""
    path = work_dir(spark, "sessions")
    tbl.materialize_sessions(actions_of(spark, base), path)
    return tbl.read_sessions(spark, path)


def daily_action_load(spark: SparkSession, base: str) -> DataFrame:
    """Load days 2026-03-01, 03-02, 03-01 (a reload) and 03-15 into a date-partitioned table;
    return the table read back."""
    path = work_dir(spark, "daily-actions")
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 1), dt.date(2026, 3, 15)]
    tbl.load_action_days(actions_of(spark, base), path, days)
    return tbl.read_action_days(spark, path)


def session_table_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge landing days 2026-03-01, 03-02, 03-02 (again) and 03-03 into a session table;
    return the table read back."""
    path = work_dir(spark, "session-table")
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    tbl.upsert_session_days(spark, actions_of(spark, base), path, days)
    return tbl.read_session_table(spark, path)


def session_report_resume(spark: SparkSession, base: str) -> DataFrame:
    """Report all valid session tasks into a fresh table, stopping after the first batch and
    resuming; return the table read back (one row per task)."""
    path = work_dir(spark, "report-resume")
    actions, users, tasks = actions_of(spark, base), users_of(spark, base), tasks_of(spark, base)
    tbl.report_tasks_resumable(spark, actions, users, tasks, path, batch_size=8, max_batches=1)
    tbl.report_tasks_resumable(spark, actions, users, tasks, path, batch_size=8)
    return tbl.read_resumable_reports(spark, path)


def user_profile_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the profile table into an empty one-row-per-user table, then merge the profiles
    of users whose age is known again as a newer version; return the table read back."""
    path = work_dir(spark, "profiles")
    users = users_of(spark, base)
    tbl.upsert_profiles(spark, users, path, version=1)
    tbl.upsert_profiles(spark, users.where(F.col("age").isNotNull()), path, version=2)
    return tbl.read_profiles(spark, path)


def warehouse_report_run(spark: SparkSession, base: str) -> DataFrame:
    """Load the log and the feed into one log by landing date, report every open session task from it,
    and return each task's outcome."""
    root = work_dir(spark, "warehouse")
    warehouse.load_log(actions_of(spark, base), scan_feed(spark, table(base, "action_feed")), root)
    warehouse.start_tasks(tasks_of(spark, base), root)
    now = dt.datetime.now().isoformat(" ", "seconds")
    return warehouse.report_open_tasks(spark, users_of(spark, base), root, now)


def order_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Write the ledger of ordered products from the log, the feed and the profiles' history; return it
    read back."""
    root = work_dir(spark, "ledger")
    messages = scan_feed(spark, table(base, "action_feed"))
    ledger.write_ledger(actions_of(spark, base), messages, scan_profile_changes(spark, table(base, "profile_change")), root)
    return ledger.read_ledger(spark, root)


def user_erasure(spark: SparkSession, base: str, user_ids: tuple[int, ...] = DEFAULT_ERASED) -> DataFrame:
    """Store the log and both profile tables, erase users 1, 7, 42 and 99 from them (by default), and
    return the log read back."""
    root = work_dir(spark, "erasure")
    erasure.store_log(actions_of(spark, base), f"{root}/log")
    users_of(spark, base).write.parquet(f"{root}/user_info")
    scan_profile_changes(spark, table(base, "profile_change")).write.parquet(f"{root}/profile_change")
    profiles = {name: f"{root}/{name}" for name in ("user_info", "profile_change")}
    erasure.erase_users(spark, user_ids, f"{root}/log", profiles, f"{root}/request")
    return erasure.read_log(spark, f"{root}/log")


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed messages with their first failing reason."""
    return feed.feed_rejects(scan_feed(spark, table(base, "action_feed")))


def action_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the whole feed: quarantine rejects, drop resent copies, append the actions to
    a fresh action table; return the table read back."""
    root = work_dir(spark, "feed-ingest")
    messages = scan_feed(spark, table(base, "action_feed"))
    feed.feed_rejects(messages).write.mode("append").parquet(f"{root}/quarantine")
    feed.accepted_actions(messages).write.mode("append").parquet(f"{root}/actions")
    return spark.read.parquet(f"{root}/actions")
