"""Screen state tracking and sessionization of user events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    posexplode,
    split,
    struct,
    when,
    zeroifnull,
)

from moodmix.functions.clock import interval_literal, time_bucket_index
from moodmix.operators.ordered import latest, with_running_measures
from moodmix.operators.ranking import last_per_key

EVENT_ORDER = ["event_ts", "event_id"]
SESSION_GAP = timedelta(minutes=30)
EMPTY_PREVIEW_MESSAGE = "Generate first!"

# Maps each session counter column to the event type it counts.
_COUNTER_EVENT_TYPES = {
    "n_created": "create_ok",
    "n_failed": "create_failed",
    "n_resets": "reset",
}
_SETS_SCREEN = "event_type IN ('create_ok', 'create_failed', 'reset')"
_OPENS_PREVIEW = "event_type = 'open_preview'"


def get_current_screens(events: DataFrame) -> DataFrame:
    """Return each user's latest screen state and the event that set it. Supports streaming."""
    updates = events.filter(f"user_id IS NOT NULL AND {_SETS_SCREEN}")
    screens = updates.select(
        "user_id", "event_id", "event_ts", *_build_screen_columns(col("preview"))
    )
    return last_per_key(screens, ["user_id"], EVENT_ORDER)


def build_screen_history(events: DataFrame) -> DataFrame:
    """Return the screen state after each event, with a ``message`` if it opened an empty preview."""
    opens_empty_preview = expr(f"{_OPENS_PREVIEW} AND n_preview = 0")
    return (
        _with_screen_state(
            events, struct(*_build_screen_columns(array_size("preview")))
        )
        .withColumn("n_preview", zeroifnull("screen.preview"))
        .withColumn("message", when(opens_empty_preview, EMPTY_PREVIEW_MESSAGE))
        .select(
            "event_id",
            "user_id",
            "screen.weather",
            "screen.summary",
            "n_preview",
            "message",
        )
    )


def build_preview_tiles(events: DataFrame) -> DataFrame:
    """Return the tiles shown for each ``open_preview`` event, with their playlist positions.

    Entries have the format ``artist|title|image``. Those with any other field count (e.g. a title
    containing a pipe) are dropped, leaving a gap in the positions.
    """
    screen_events = events.filter(f"{_SETS_SCREEN} OR {_OPENS_PREVIEW}")
    *_, preview = _build_screen_columns(col("preview"))
    return (
        _with_screen_state(screen_events, struct(preview))
        .filter(_OPENS_PREVIEW)
        .select(
            "event_id", "user_id", posexplode("screen.preview").alias("place", "entry")
        )
        .withColumn("parts", split("entry", r"\|"))
        .filter("size(parts) = 3")
        .selectExpr(
            "event_id",
            "user_id",
            "place + 1 AS position",
            "parts[0] AS artist",
            "parts[1] AS title",
            "parts[2] AS image_url",
        )
    )


def to_single_event_sessions(events: DataFrame) -> DataFrame:
    """Convert each event with a non-null ``user_id`` to its own session, for ``merge_sessions``."""
    counters = (
        f"bigint(event_type <=> '{event_type}') AS {name}"
        for name, event_type in _COUNTER_EVENT_TYPES.items()
    )
    return events.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "event_ts AS first_ts",
        "event_ts AS last_ts",
        "1L AS n_events",
        *counters,
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a user's sessions that overlap or are at most ``gap`` apart, summing their counters.

    Sessions that start in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated. The window then sees only a few dozen rows a day, even for the most active user.
    """
    partial_sessions = _aggregate_sessions(sessions, time_bucket_index("first_ts", gap))
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "starts", col("first_ts") > previous_end + interval_literal(gap)
    )
    numbered = flagged.withColumn("visit_no", count_if("starts").over(user_window))
    return _aggregate_sessions(numbered, col("visit_no"))


def _with_screen_state(events: DataFrame, state: Column) -> DataFrame:
    """Forward-fill ``state`` from screen updates into ``screen`` per user, dropping null users."""
    user_events = events.filter("user_id IS NOT NULL").select(
        "user_id",
        *EVENT_ORDER,
        "event_type",
        when(expr(_SETS_SCREEN), state).alias("sets"),
    )
    return with_running_measures(
        user_events, ["user_id"], EVENT_ORDER, screen=latest(col("sets"))
    )


def _build_screen_columns(preview: Column) -> list[Column]:
    """Build the screen columns: all three set on success, only weather on failure, none on reset."""
    succeeded = expr("event_type = 'create_ok'")
    return [
        expr("if(event_type = 'reset', NULL, weather) AS weather"),
        when(succeeded, col("summary")).alias("summary"),
        when(succeeded, preview).alias("preview"),
    ]


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("user_id", group_key.alias("together"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in ("n_events", *_COUNTER_EVENT_TYPES)),
        )
        .drop("together")
    )
