"""Streaming playlist service that revises its answers as late sign-ins and search pages arrive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from moodmix import rules
from moodmix.functions.clock import date_of, interval_literal
from moodmix.operators import facts, playlists
from moodmix.operators.joins import join_lookup, materialize_for_joins
from moodmix.operators.ranking import top_per_key
from moodmix.plans import playlist_tables
from moodmix.plans.weather import load_request_conditions
from moodmix.scratch import materialize
from moodmix.sources.inputs import (
    READINGS,
    REQUESTS,
    SEARCH_PAYLOADS,
    USER_PAYLOADS,
    check_inputs,
)
from moodmix.sources.store import Change, Store, Table
from moodmix.streaming.runner import StreamJob, split_batch, together
from moodmix.streaming.upserts import (
    KeyedTable,
    LatestTable,
    ChangelogTable,
    HistoryTable,
)


def _get_latest_revisions(answers: DataFrame) -> DataFrame:
    """Return the latest revision of each request's answer.

    Uses ranking instead of aggregation so that only the columns selected downstream are shuffled.
    """
    return top_per_key(answers, ["request_id"], [desc("revision")], 1, "place").drop(
        "place"
    )


FACTS = HistoryTable(LatestTable("facts", "topic", facts.FACT_ORDER))
ANSWERS = KeyedTable(Table("answers", "request_date"), _get_latest_revisions)
HEADERS = ChangelogTable(Table("header_entries", "request_date"), owner="request_id")
ITEMS = ChangelogTable(Table("item_entries", "request_date"), owner="request_id")

# Request columns that are fixed on arrival. All other columns can change between revisions.
_ASKED = (
    """request_id request_date deadline user_id market mood seed_genres target_valence
    target_energy target_tempo playlist_name description is_public""".split()
)


def stream_fresh_answers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    patience: timedelta = timedelta(seconds=60),
    seed: int = rules.DEFAULT_SEED,
    name_template: str = rules.NAME_TEMPLATE,
    every: timedelta | None = None,
    readings_dir: str | None = None,
) -> DataFrame:
    """Answer streaming requests using point-in-time account and search data.

    Each request uses data fetched up to ``patience`` after its timestamp: the user's latest sign-in
    and the latest valid search page in its market for each genre of its mood, regardless of who ran
    the search. If those pages yield too few candidates, the combined search is added. The result
    has one row per track, or a single row at position 0 for a failed request. Weather readings are
    a static input and can be loaded from a separate ``readings_dir``.

    Requests are answered immediately. A late-arriving response fetched by the deadline revises only
    the answers it changes, which can create, regenerate or retract a playlist. ``ANSWERS`` tracks
    each request's ``revision``, and ``HEADERS`` and ``ITEMS`` are always updated together with it.
    """
    job = StreamJob(spark, "stream_fresh_answers", output_dir, every)
    readings_dir = readings_dir or input_dir
    check_inputs(spark, readings_dir, [READINGS])

    def process_batch(store: Store, batch: DataFrame) -> list[Change]:
        requests, new_facts = split_batch(batch, "request", "fact")
        dated_requests = requests.withColumn(
            "request_date", date_of("requested_ts")
        ).distinct()
        new_requests = materialize(
            store.without_stored(ANSWERS.versions, dated_requests, "request_id")
        )
        conditions = load_request_conditions(spark, readings_dir, new_requests)
        with_deadline = conditions.withColumn(
            "deadline", col("requested_ts") + interval_literal(patience)
        )
        enriched_requests = playlists.with_header_text(
            with_deadline, name_template
        ).select(*_ASKED)
        answers = _compute_changed_answers(
            store, enriched_requests, new_facts, patience, seed
        )
        return [*FACTS.absorb(store, new_facts), *_update_playlists(store, answers)]

    requests = job.open(input_dir, REQUESTS)
    payloads = (
        job.open(input_dir, table) for table in (USER_PAYLOADS, SEARCH_PAYLOADS)
    )
    job.run(
        together(request=requests, fact=facts.extract_facts(*payloads)), process_batch
    )
    tracks = ANSWERS.read(job.store).join(ITEMS.read(job.store), "request_id", "left")
    return tracks.fillna({"position": 0}).select(
        "request_id",
        "position",
        "uri",
        "mood",
        "account_id",
        "status",
        "n_candidates",
        "n_tracks",
    )


def _compute_changed_answers(
    store: Store,
    new_requests: DataFrame,
    new_facts: DataFrame,
    patience: timedelta,
    seed: int,
) -> DataFrame:
    """Compute answers for ``new_requests`` and for stored requests whose ``basis`` has changed."""
    requests = new_requests.selectExpr(
        "*", "0 AS revision", "NULL AS old_basis", "false AS had_playlist"
    )
    if store.has(ANSWERS.versions):
        affected_answers = _find_affected_answers(store, new_facts, patience)
        previous_state_exprs = (
            "basis AS old_basis",
            f"{playlists.IS_CREATED} AS had_playlist",
        )
        requests = requests.unionByName(
            affected_answers.selectExpr(
                *_ASKED, "revision + 1 AS revision", *previous_state_exprs
            )
        )
    requests = materialize(requests)
    start_date = requests.select(F.min(date_of("deadline"))).first()[0] or date.max
    # The uris column accounts for most of a fact's size, so omit it until the pages are selected.
    fact_metadata = FACTS.since(
        store, start_date, facts.explode_request_dependencies(requests), new_facts
    ).drop("uris")
    with_basis = requests.join(
        facts.bases(requests, materialize(fact_metadata)), "request_id"
    )
    changed_requests = materialize(
        with_basis.filter("NOT basis <=> old_basis").drop("old_basis")
    )
    pages = FACTS.at_hand(store, start_date, new_facts)
    return materialize(facts.build_results_from_facts(changed_requests, pages, seed))


def _find_affected_answers(
    store: Store, new_facts: DataFrame, patience: timedelta
) -> DataFrame:
    """Return stored answers that depend on a topic with a new fact fetched by their deadline."""
    (start_date,) = new_facts.select(
        (F.min("fetched_ts") - interval_literal(patience)).cast("date")
    ).first()
    table = ANSWERS.versions
    versions = store.read(table, store.partitions_from(table, start_date or date.max))
    updated_topics = materialize_for_joins(
        new_facts.groupBy("topic").agg(F.min("fetched_ts").alias("earliest"))
    )
    matched_dependencies = join_lookup(
        facts.explode_request_dependencies(versions), updated_topics, ["topic"], "inner"
    )
    affected_ids = matched_dependencies.filter("earliest <= deadline").select(
        "request_id"
    )
    return ANSWERS.resolve(versions.join(affected_ids, "request_id", "left_semi"))


def _update_playlists(store: Store, answers: DataFrame) -> list[Change]:
    """Build changes that upsert ``answers``, add their headers and items, and retract old ones."""
    with_prior_playlist = answers.filter("had_playlist")
    without_prior_playlist = answers.filter("NOT had_playlist")
    partition_dates = ANSWERS.versions.partitions_of(with_prior_playlist)
    revised_ids = with_prior_playlist.select("request_id")
    revised_ids = materialize_for_joins(revised_ids) if partition_dates else revised_ids
    revised_rows, added_rows = map(
        playlist_tables.playlist_rows,
        map(playlists.PlaylistResults, (with_prior_playlist, without_prior_playlist)),
    )
    changes = [ANSWERS.upsert(answers.drop("uris", "had_playlist"))]
    for changelog, table in (
        (HEADERS, playlist_tables.HEADERS),
        (ITEMS, playlist_tables.ITEMS),
    ):
        changes.append(
            changelog.restate(
                store,
                revised_ids,
                partition_dates,
                revised_rows[table],
                added_rows[table],
            )
        )
    return changes


JOBS = (stream_fresh_answers,)
