"""Small hand-built tables for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

from visitlens.schemas import ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA

# Made-up profiles; user 9 is deliberately absent.
USERS = [
    (1, "user1", "name1", 20, "p1", "city1", "male"),
    (2, "user2", "name2", 35, "p2", "city2", "female"),
    (3, "user3", "name3", None, None, "city1", "male"),
]


def action(session, user, time, keyword=None, category=None, date=None, page=1):
    day = date or time.split(" ")[0]
    return (day, user, session, page, time, keyword, category, None, None, None, None, None)


# Made-up actions covering substring keywords, category 0, a midnight crossing, an
# unknown user and a zero-second session.
ACTIONS = [
    action("s1", 1, "2024-01-01 9:59:58", keyword="折叠雨伞"),
    action("s1", 1, "2024-01-01 10:00:01", keyword="雨伞"),
    action("s1", 1, "2024-01-01 10:00:00", category=12),
    action("s1", 1, "2024-01-01 10:00:00", category=1),
    action("s2", 2, "2024-01-01 12:00:00", keyword=""),
    action("s3", 2, "2024-01-01 23:59:30", category=0),
    action("s3", 2, "2024-01-02 0:00:31", keyword="a=b"),
    action("s4", 9, "2024-01-01 13:00:00", category=1),
    action("s5", 3, "2024-01-01 8:00:00"),
    action("s5", 3, "2024-01-01 8:30:00"),
]


def task(task_id, param, task_type="session"):
    return (task_id, f"t{task_id}", "2024-01-01 00:00:00", None, None, task_type, "created", param)


BOTH_DAYS = '"startDate": ["2024-01-01"], "endDate": ["2024-01-02"]'
TASKS = [
    task(1, "{" + BOTH_DAYS + "}"),
    task(2, '{"startDate": ["2024-01-01"], "endDate": ["2024-01-01"]}'),
    task(3, "{" + BOTH_DAYS + ', "startAge": ["0"], "endAge": ["35"]}'),
    task(4, "{" + BOTH_DAYS + ', "startAge": ["30"]}'),
    task(5, "{" + BOTH_DAYS + ', "keywords": ["雨伞"]}'),
    task(6, "{" + BOTH_DAYS + ', "keywords": ["a=b"]}'),
    task(7, "{" + BOTH_DAYS + ', "categoryIds": ["1"]}'),
    task(8, "{" + BOTH_DAYS + ', "categoryIds": ["0"]}'),
    task(9, "{" + BOTH_DAYS + ', "cities": ["city1", "city2"]}'),
    task(10, "{" + BOTH_DAYS + ', "sex": ["male,female"]}'),
    task(11, '{"endDate": ["2024-01-02"]}'),
    task(12, "42"),
    task(13, '{"startDate": ["2024-01-01"], "endDate":'),
    task(14, None),
    task(15, "{'startDate': ['2024-01-01'], 'endDate': ['2024-01-02'], 'sex': ['male']}"),
    task(16, '{"startDate": ["2024-01-01"], "startAge": [25], "endAge": [35]}'),
    task(17, "{" + BOTH_DAYS + ', "cities": [","], "keywords": [""]}'),
    task(18, "{" + BOTH_DAYS + ', "cities": ["city1, city2"]}'),
    task(19, '{"startDate": ["2024-02-30"]}'),
    task(20, "{" + BOTH_DAYS + ', "categoryIds": ["1,x"]}'),
    task(21, "{" + BOTH_DAYS + ', "targetPageFlow": ["1,2,3"]}', task_type="page"),
]


def frames(spark, actions=None, users=None, tasks=None):
    return (
        spark.createDataFrame(actions if actions is not None else ACTIONS, ACTION_SCHEMA),
        spark.createDataFrame(users if users is not None else USERS, USER_SCHEMA),
        spark.createDataFrame(tasks if tasks is not None else TASKS, TASK_SCHEMA),
    )
