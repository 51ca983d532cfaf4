"""Jobs that process playlist requests."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmix import rules
from moodmix.concurrency import run_concurrently
from moodmix.functions.clock import date_of
from moodmix.functions.mood import named_mood_genres
from moodmix.operators import playlists, weather
from moodmix.operators.nearest import rank_by_audio_features
from moodmix.operators.playlists import HEADER_COLUMNS, OUTCOME_COLUMNS, PlaylistResults
from moodmix.operators.ranking import last_per_key
from moodmix.operators.search import candidate_pools, top_up_uris
from moodmix.plans.loading import read_known_users
from moodmix.plans.playlist_tables import write_playlists
from moodmix.plans.reruns import ALL_DATES, DateRange
from moodmix.plans.weather import load_request_conditions
from moodmix.scratch import materialize
from moodmix.sources.inputs import REQUESTS, SEARCH_PAYLOADS, TRACKS, WEATHER_PAYLOADS
from moodmix.sources.responses import (
    CURRENT_FILTER,
    read_current_weather,
    read_search_hits,
)
from moodmix.sources.store import Store


def generate_playlists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = rules.DEFAULT_SEED,
    name_template: str = rules.NAME_TEMPLATE,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Generate and store a playlist for each request, based on its local weather and hour.

    Samples up to 20 tracks from the candidate pool for the mood's genres and the request's market.
    A request fails if the pool has fewer than five tracks or the user has no account. Returns one
    row per track, or a single row at position 0 for a failed request.

    Outcomes, headers with their profile summaries, items and previews are published atomically,
    overwriting only the date partitions that have changed. Output is deterministic for a given
    seed.

    ``first_date`` and ``last_date`` restrict the run to requests in that UTC date range. Only the
    weather for those requests is read, and stored playlists for other dates are left unchanged.
    """
    period = DateRange(first_date, last_date)
    results = build_catalog_results(
        spark, input_dir, col("seed_genres"), seed, name_template, period
    )
    return _publish_results(Store(spark, output_dir), results, period)


def generate_playlists_as_coded(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = rules.DEFAULT_SEED,
    name_template: str = rules.NAME_TEMPLATE,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Like ``generate_playlists``, but look up genres in the table of named moods.

    No weather mood matches a named mood, so every request samples from the fallback genres and the
    weather affects only the playlist's name and description. This serves as a control group.
    """
    genres = named_mood_genres("mood")
    period = DateRange(first_date, last_date)
    results = build_catalog_results(
        spark, input_dir, genres, seed, name_template, period
    )
    return _publish_results(Store(spark, output_dir), results, period)


def generate_playlists_by_sound(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    name_template: str = rules.NAME_TEMPLATE,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Generate playlists from the candidates nearest to the audio targets, instead of sampling.

    This lets wind and temperature influence track selection too. Tracks without audio features are
    excluded.
    """
    period = DateRange(first_date, last_date)
    conditions = materialize(_load_period_conditions(period, spark, input_dir))
    tracks = TRACKS.read(spark, input_dir)
    headers = playlists.playlist_headers(
        conditions, read_known_users(spark, input_dir), name_template
    )
    items = rank_by_audio_features(conditions, candidate_pools(tracks), tracks)
    results = playlists.build_results_from_tracks(headers, items, tracks)
    return _publish_results(Store(spark, output_dir), results, period)


def playlists_from_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = rules.DEFAULT_SEED,
    name_template: str = rules.NAME_TEMPLATE,
) -> DataFrame:
    """Rebuild playlists by replaying recorded API responses, without using the catalog.

    Covers the requests referenced by any search response. Each uses its latest current-weather
    response, or the offline fallback, and samples from its ``top_up_candidates``. The result and
    output tables are as for ``generate_playlists``, but without previews.
    """
    search_payloads = SEARCH_PAYLOADS.read(spark, input_dir)
    request_ids = search_payloads.select("request_id").distinct()
    requests = REQUESTS.read_distinct(spark, input_dir).join(
        request_ids, "request_id", "left_semi"
    )
    order_columns = ["fetched_ts", "payload_id"]
    observations = read_current_weather(
        WEATHER_PAYLOADS.read(spark, input_dir, CURRENT_FILTER)
    ).select(
        "request_id", *order_columns, "local_ts", *weather.MOOD_MEASURES, "is_complete"
    )
    requests_with_weather = requests.select(
        "request_id", "user_id", "market", "requested_ts"
    ).join(
        last_per_key(observations, ["request_id"], order_columns), "request_id", "left"
    )
    conditions = weather.with_weather_labels(
        weather.profile_hours(requests_with_weather)
    )
    headers = playlists.playlist_headers(
        conditions, read_known_users(spark, input_dir), name_template
    )
    candidates = top_up_uris(
        read_search_hits(search_payloads.dropDuplicates(["payload_id"]))
    )
    items = playlists.shuffle_tracks(candidates, rules.PLAYLIST_SIZE, seed)
    return _publish_results(
        Store(spark, output_dir), playlists.build_results_from_tracks(headers, items)
    )


def profile_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each request's profile: mood, valence, energy, integer tempo and genres.

    Returns one row per request, whether or not a playlist is created.
    """
    return playlists.summarize_profiles(
        load_request_conditions(spark, input_dir), "request_id"
    )


def playlist_headers(
    spark: SparkSession, input_dir: str, *, name_template: str = rules.NAME_TEMPLATE
) -> DataFrame:
    """Build each request's playlist name and description, and look up the target account.

    Returns one row per request. ``{condition}`` in the template is replaced with the weather
    condition. ``message`` is set only when the user has no account.
    """
    headers = _build_headers(spark, input_dir, name_template)
    return headers.select("request_id", *HEADER_COLUMNS, "message")


def playlist_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's outcome as a dry run, without sampling tracks or writing tables."""
    return compute_request_statuses(spark, input_dir).select(
        "request_id", "market", *OUTCOME_COLUMNS
    )


def compute_request_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct request with the status that ``generate_playlists`` would assign."""
    pools = playlists.collect_pool_lists(candidate_pools(TRACKS.read(spark, input_dir)))
    headers = _build_headers(spark, input_dir, rules.NAME_TEMPLATE)
    return playlists.resolve_request_status(headers, pools, col("seed_genres"))


def build_catalog_results(
    spark: SparkSession,
    input_dir: str,
    genres: Column,
    seed: int,
    name_template: str,
    period: DateRange = ALL_DATES,
) -> PlaylistResults:
    """Build results for the requests in ``period`` by sampling the catalog pool for ``genres``."""

    def materialize_period_headers() -> DataFrame:
        conditions = _load_period_conditions(period, spark, input_dir)
        users = read_known_users(spark, input_dir)
        return playlists.materialize_headers(conditions, users, name_template)

    build_pools = partial(playlists.catalog_pools, TRACKS.read(spark, input_dir))
    headers, pools = run_concurrently(spark, [materialize_period_headers, build_pools])
    return playlists.build_results_from_pools(headers, pools, genres, seed)


def _build_headers(
    spark: SparkSession, input_dir: str, name_template: str
) -> DataFrame:
    conditions = load_request_conditions(spark, input_dir)
    users = read_known_users(spark, input_dir)
    return playlists.playlist_headers(conditions, users, name_template)


def _load_period_conditions(
    period: DateRange, spark: SparkSession, input_dir: str
) -> DataFrame:
    if period == ALL_DATES:
        return load_request_conditions(spark, input_dir)
    requests = REQUESTS.read(spark, input_dir).filter(
        period.holds(date_of("requested_ts"))
    )
    return load_request_conditions(spark, input_dir, materialize(requests))


def _publish_results(
    store: Store, results: PlaylistResults, period: DateRange = ALL_DATES
) -> DataFrame:
    write_playlists(store, results, period)
    return playlists.flatten_results(results)


JOBS = (
    generate_playlists,
    generate_playlists_as_coded,
    generate_playlists_by_sound,
    playlists_from_responses,
    profile_summary,
    playlist_headers,
    playlist_status,
)
