"""Jobs that report on service usage and reliability."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moodmix.operators import sessions, usage
from moodmix.operators.debounce import debounce
from moodmix.plans.loading import read_api_calls
from moodmix.plans.playlists import compute_request_statuses
from moodmix.plans.weather import load_request_conditions
from moodmix.sources.inputs import REQUESTS, SESSION_EVENTS
from moodmix.sources.store import Store, Table

LISTENER_SKETCHES = Table("listener_sketches")


def debounce_requests(
    spark: SparkSession, input_dir: str, *, wait: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Flag requests made less than ``wait`` after the same user's last accepted request.

    One row per request; ``served_by`` is the accepted request whose playlist is served. Rejected
    requests do not extend the debounce window.
    """
    return debounce(REQUESTS.read_distinct(spark, input_dir), wait)


def session_state_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct each user's screen state (weather, summary and preview) after every event.

    A successful playlist creation sets all three, a failed one sets only the weather, and a reset
    clears them. ``message`` is set when an empty preview is opened.
    """
    return sessions.build_screen_history(SESSION_EVENTS.read_distinct(spark, input_dir))


def preview_tiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tracks shown each time a user opened the preview."""
    return sessions.build_preview_tiles(SESSION_EVENTS.read_distinct(spark, input_dir))


def api_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute reliability metrics for the external APIs, one row per source and day.

    Failures are counted by reason. ``week_failure_rate`` covers a rolling window of the current
    day and the six preceding days.
    """
    return usage.compute_api_health(read_api_calls(spark, input_dir))


def request_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests by outcome, one row per market and day.

    In addition to the three outcomes, counts distinct users, offline requests and tracks served.
    """
    return usage.count_request_outcomes(compute_request_statuses(spark, input_dir))


def approx_listeners_per_mood(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listeners by market and mood, by market, by mood, and overall.

    A compact user sketch is stored per day, market and mood, and the sketches are merged for each
    aggregation level. Request counts are exact; user counts are accurate to within a few percent.
    """
    sketches = usage.listener_sketches(load_request_conditions(spark, input_dir))
    return usage.merge_listener_sketches(
        Store(spark, output_dir).publish(LISTENER_SKETCHES, sketches)
    )


JOBS = (
    debounce_requests,
    session_state_history,
    preview_tiles,
    api_health,
    request_outcomes,
    approx_listeners_per_mood,
)
