"""Declared schemas of the ten school tables.

Every table is read with an explicit ``StructType``; nothing is inferred. Times of day are
``IntegerType`` seconds since midnight, ids are ``LongType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_NAME_LENGTH = 50

# The three stage statuses, spelled exactly as stored.
STATUS_START = "Start"
STATUS_SUCCESS = "Success"
STATUS_FAILURE = "Failure"
STATUSES = (STATUS_START, STATUS_SUCCESS, STATUS_FAILURE)

# Gate states in the campus log.
STATE_ENTRY = 1
STATE_EXIT = 2


def _s(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


SCHEMAS: dict[str, T.StructType] = {
    "peers": T.StructType([_s("nickname", T.StringType()), _s("birthday", T.DateType())]),
    "tasks": T.StructType(
        [_s("name", T.StringType()), _s("entry_condition", T.StringType()), _s("max_xp", T.IntegerType())]
    ),
    "checks": T.StructType(
        [
            _s("id", T.LongType()),
            _s("peer_nickname", T.StringType()),
            _s("task_name", T.StringType()),
            _s("check_date", T.DateType()),
        ]
    ),
    "p2p": T.StructType(
        [
            _s("id", T.LongType()),
            _s("check_id", T.LongType()),
            _s("checking_peer_nickname", T.StringType()),
            _s("p2p_check_status", T.StringType()),
            _s("time", T.IntegerType()),
        ]
    ),
    "verter": T.StructType(
        [
            _s("id", T.LongType()),
            _s("check_id", T.LongType()),
            _s("verter_check_status", T.StringType()),
            _s("time", T.IntegerType()),
        ]
    ),
    "transferred_points": T.StructType(
        [
            _s("id", T.LongType()),
            _s("checking_peer_nickname", T.StringType()),
            _s("peer_being_checked_nickname", T.StringType()),
            _s("num_transferred_points", T.IntegerType()),
        ]
    ),
    "friends": T.StructType(
        [_s("id", T.LongType()), _s("first_peer_nickname", T.StringType()), _s("second_peer_nickname", T.StringType())]
    ),
    "recommendations": T.StructType(
        [_s("id", T.LongType()), _s("peer_nickname", T.StringType()), _s("recommended_peer_nickname", T.StringType())]
    ),
    "xp": T.StructType(
        [_s("id", T.LongType()), _s("check_id", T.LongType()), _s("num_xp_received", T.IntegerType())]
    ),
    "time_tracking": T.StructType(
        [
            _s("id", T.LongType()),
            _s("peer_nickname", T.StringType()),
            _s("date", T.DateType()),
            _s("time", T.IntegerType()),
            _s("state", T.IntegerType()),
        ]
    ),
}

# Tables in foreign key order: parents before children.
TABLES: tuple[str, ...] = (
    "peers",
    "tasks",
    "checks",
    "p2p",
    "verter",
    "transferred_points",
    "friends",
    "recommendations",
    "xp",
    "time_tracking",
)

# Primary key column of each table (always the first column).
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fieldNames()[0] for name in TABLES}

# Columns declared NOT NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "peers": ("nickname",),
    "tasks": ("name", "max_xp"),
    "checks": ("id", "check_date"),
    "p2p": ("id", "p2p_check_status", "time"),
    "verter": ("id", "verter_check_status", "time"),
    "transferred_points": ("id", "num_transferred_points"),
    "friends": ("id",),
    "recommendations": ("id",),
    "xp": ("id", "num_xp_received"),
    "time_tracking": ("id", "date", "time", "state"),
}

# Foreign keys: (child table, column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("checks", "peer_nickname", "peers", "nickname"),
    ("checks", "task_name", "tasks", "name"),
    ("p2p", "check_id", "checks", "id"),
    ("p2p", "checking_peer_nickname", "peers", "nickname"),
    ("verter", "check_id", "checks", "id"),
    ("xp", "check_id", "checks", "id"),
    ("transferred_points", "checking_peer_nickname", "peers", "nickname"),
    ("transferred_points", "peer_being_checked_nickname", "peers", "nickname"),
    ("friends", "first_peer_nickname", "peers", "nickname"),
    ("friends", "second_peer_nickname", "peers", "nickname"),
    ("recommendations", "peer_nickname", "peers", "nickname"),
    ("recommendations", "recommended_peer_nickname", "peers", "nickname"),
    ("time_tracking", "peer_nickname", "peers", "nickname"),
)

# Pairs of name columns that must differ within a row, with the rule name reported.
SELF_REFERENCES: dict[str, tuple[str, str, str]] = {
    "tasks": ("name", "entry_condition", "self_parent"),
    "transferred_points": ("checking_peer_nickname", "peer_being_checked_nickname", "self_transfer"),
    "friends": ("first_peer_nickname", "second_peer_nickname", "self_friend"),
    "recommendations": ("peer_nickname", "recommended_peer_nickname", "self_recommendation"),
}

# Status column of the two stage tables.
STATUS_COLUMNS: dict[str, str] = {"p2p": "p2p_check_status", "verter": "verter_check_status"}

# Columns that name one stage event of a check: no two events may share them.
STAGE_KEYS: dict[str, list[str]] = {
    "p2p": ["check_id", "checking_peer_nickname", "p2p_check_status"],
    "verter": ["check_id", "verter_check_status"],
}

# CSV file stem of each table.
FILE_STEMS: dict[str, str] = {
    "peers": "peers",
    "tasks": "tasks",
    "checks": "checks",
    "p2p": "p2p",
    "verter": "verter",
    "transferred_points": "transferredpoints",
    "friends": "friends",
    "recommendations": "recommendations",
    "xp": "xp",
    "time_tracking": "timetracking",
}

# Columns holding a time of day; they are HH:mm:ss text in CSV form.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {"p2p": ("time",), "verter": ("time",), "time_tracking": ("time",)}


def text_columns(table: str) -> list[str]:
    """Names of the string columns of a table."""
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
