"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads its inputs with declared schemas, derives any parameter it needs from
the data itself (for example the refresh time is the start of the latest successful
mart run), runs the plan and returns the result as a DataFrame. Jobs whose purpose is
to write a table (marts, ingest, landing, exports) publish it under a fresh folder in
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import specs
from feedmart.plans import batch as batch_plans
from feedmart.plans import chains as chain_plans
from feedmart.plans import feeds as feed_plans
from feedmart.plans import history as history_plans
from feedmart.plans import ingest as ingest_plans
from feedmart.plans import marts
from feedmart.plans import people as people_plans
from feedmart.plans import staging as staging_plans
from feedmart.plans import warehouse as warehouse_plans
from feedmart.session import job_folder
from feedmart.sources.tables import read_input
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming import fetch_rate as rate_stream
from feedmart.streaming import gender_profile as gender_stream
from feedmart.streaming import ingest_pages as ingest_stream
from feedmart.streaming import latest_payloads as latest_stream


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def _publish_and_read(spark: SparkSession, job: str, table: specs.TableSpec, rows: DataFrame,
                      partition_by: list[str] | None = None) -> DataFrame:
    wh = Warehouse(spark, job_folder(spark, job))
    wh.publish(table.name, rows, partition_by=partition_by, spec=table)
    return wh.read(table.name, table)


def _mart_inputs(spark: SparkSession, folder: str):
    people = _read(spark, folder, "people")
    run_ts = marts.latest_mart_run_ts(_read(spark, folder, "ingest_runs"))
    return people, run_ts


# -- marts ----------------------------------------------------------------------------

def gender_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the gender mart and return it as published."""
    people, run_ts = _mart_inputs(spark, folder)
    return _publish_and_read(spark, "gender_profile", specs.DM_GENDER_STATS,
                             marts.gender_profile(people, run_ts))


def character_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the top-characters mart (three boards, one commit)."""
    people, run_ts = _mart_inputs(spark, folder)
    return _publish_and_read(spark, "character_leaderboards", specs.DM_TOP_CHARACTERS,
                             marts.character_leaderboards(people, run_ts))


def list_top_characters(spark: SparkSession, folder: str) -> DataFrame:
    """The top-characters mart by category and rank."""
    return character_leaderboards(spark, folder).orderBy("category", "rank")


def list_eye_colors(spark: SparkSession, folder: str) -> DataFrame:
    """The eye-colour mart, most frequent colour first."""
    return eye_color_shares(spark, folder).orderBy(F.desc("total_count"))


def eye_color_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the eye-colour mart and return it as published."""
    people, run_ts = _mart_inputs(spark, folder)
    return _publish_and_read(spark, "eye_color_shares", specs.DM_EYE_COLOR_STATS,
                             marts.eye_color_shares(people, run_ts))


def tallest_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five characters with the greatest known height."""
    people, run_ts = _mart_inputs(spark, folder)
    return marts.leaderboard(people, "tallest", run_ts)


def heaviest_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five characters with the greatest known mass (thousands commas removed)."""
    people, run_ts = _mart_inputs(spark, folder)
    return marts.leaderboard(people, "heaviest", run_ts)


def shortest_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five characters with the least known height."""
    people, run_ts = _mart_inputs(spark, folder)
    return marts.leaderboard(people, "shortest", run_ts)


def read_leaderboard(spark: SparkSession, folder: str, category: str = "heaviest") -> DataFrame:
    """One board of the top-characters mart, in rank order."""
    people, run_ts = _mart_inputs(spark, folder)
    return marts.read_leaderboard(people, category, run_ts)


def measure_top_k(spark: SparkSession, folder: str, measure: str = "mass",
                  direction: str = "asc", k: int = 10) -> DataFrame:
    """General leaderboard; by default the ten lightest characters."""
    return marts.measure_top_k(_read(spark, folder, "people"), measure, direction, k)


def profile_by_category(spark: SparkSession, folder: str, column: str = "eye_color") -> DataFrame:
    """Grouped profile (count, mean height and mass, height range) by one text attribute."""
    return marts.profile_by_category(_read(spark, folder, "people"), column)


def share_by_category(spark: SparkSession, folder: str, column: str = "hair_color",
                      sentinel: str = "unknown") -> DataFrame:
    """Count and percentage share of each known value of one text attribute."""
    return marts.share_by_category(_read(spark, folder, "people"), column, sentinel)


def planet_climate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per known climate: planet count, exact mean and greatest known diameter."""
    return marts.planet_climate_profile(_read(spark, folder, "planets"))


# -- people and planets --------------------------------------------------------------

def people_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Name, height, mass and gender of every character, as stored."""
    return people_plans.people_listing(_read(spark, folder, "people"))


def people_by_name(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Characters by exact name; by default the name of the character with the smallest id."""
    people = _read(spark, folder, "people")
    wanted = name if name is not None else people_plans.first_name_by_id(people)
    return people_plans.people_by_name(people, wanted)


def planets_by_name(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Planets by exact name; by default the name of the planet with the smallest id."""
    planets = _read(spark, folder, "planets")
    wanted = name if name is not None else people_plans.first_name_by_id(planets)
    return people_plans.planets_by_name(planets, wanted)


def people_with_homeworld(spark: SparkSession, folder: str) -> DataFrame:
    """Every character with the name, climate and terrain of its homeworld."""
    return people_plans.people_with_homeworld(_read(spark, folder, "people"),
                                              _read(spark, folder, "planets"))


def dangling_homeworlds(spark: SparkSession, folder: str) -> DataFrame:
    """Characters whose homeworld id matches no planet."""
    return people_plans.dangling_homeworlds(_read(spark, folder, "people"),
                                            _read(spark, folder, "planets"))


def homeworld_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per homeworld: planet name, resident count and exact mean known height."""
    return people_plans.homeworld_profile(_read(spark, folder, "people"),
                                          _read(spark, folder, "planets"))


def parse_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Height and mass of every character as exact numbers; bad text fails the job."""
    return people_plans.parse_measures(_read(spark, folder, "people"))


def measure_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure texts in people and the incoming batch that would abort a mart build."""
    return people_plans.measure_parse_audit({"people": _read(spark, folder, "people"),
                                             "people_batch": _read(spark, folder, "people_batch")})


def incremental_people_export(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """People written after ``since``; by default the 30 days before the latest write."""
    people = _read(spark, folder, "people")
    cut = since if since is not None else people_plans.recent_changes_since(people, 30)
    return people_plans.incremental_people_export(people, cut)


def export_people_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON document per character as text files and read them back."""
    docs = people_plans.people_documents(_read(spark, folder, "people"))
    out = job_folder(spark, "export_people_json")
    docs.select("doc").write.text(out)
    back = spark.read.text(out).withColumnRenamed("value", "doc")
    return back.select(F.get_json_object("doc", "$.source_id").cast("bigint").alias("source_id"), "doc")


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of known height per gender."""
    return people_plans.approx_height_quantiles(_read(spark, folder, "people"))


# -- incoming batches ---------------------------------------------------------------

def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the required columns of people, planets and the incoming batch."""
    return batch_plans.check_required_columns(_read(spark, folder, "people"),
                                              _read(spark, folder, "planets"),
                                              _read(spark, folder, "people_batch"))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys occurring more than once within one batch run."""
    return batch_plans.check_unique_keys(_read(spark, folder, "people_batch"))


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming text longer than the people columns allow, per run and column."""
    return batch_plans.check_column_bounds(_read(spark, folder, "people_batch"))


def validate_people_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine violating batch rows (written as a table) and return them."""
    rows = batch_plans.validate_people_batch(_read(spark, folder, "people_batch"))
    wh = Warehouse(spark, job_folder(spark, "validate_people_batch"))
    wh.publish("people_batch_quarantine", rows)
    return wh.read("people_batch_quarantine")


def _batch_run(spark: SparkSession, folder: str, run_id: int | None):
    batch, runs = _read(spark, folder, "people_batch"), _read(spark, folder, "ingest_runs")
    run = run_id if run_id is not None else batch_plans.latest_loadable_run(batch, runs)
    return batch, runs, run


def upsert_actions(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Insert/update/retain per key; by default for the newest successful batch run."""
    batch, _, run = _batch_run(spark, folder, run_id)
    return batch_plans.upsert_actions(_read(spark, folder, "people"), batch, run)


def upsert_people_batch(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Merge one batch run into people and publish the result atomically."""
    batch, runs, run = _batch_run(spark, folder, run_id)
    merged = batch_plans.upsert_people_batch(_read(spark, folder, "people"), batch, run,
                                             batch_plans.run_started_at(runs, run))
    return _publish_and_read(spark, "upsert_people_batch", specs.PEOPLE, merged)


def merge_overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """People after all batch runs were merged at the same time by separate writers."""
    wh = _fresh_warehouse(spark, "merge_overlapping_loads")
    return batch_plans.merge_runs_at_once(wh, *[_read(spark, folder, t) for t in ("people", "people_batch", "ingest_runs")])


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for batch keys new to people: unique, above every existing id, stable."""
    return batch_plans.assign_surrogate_ids(_read(spark, folder, "people"),
                                            _read(spark, folder, "people_batch"))


# -- staging history ----------------------------------------------------------------

def latest_payload_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest staged payload of every entity and key, with its version count."""
    return staging_plans.latest_payload_per_key(_read(spark, folder, "raw_staging"))


def dedupe_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging history without repeated deliveries of an unchanged payload."""
    return staging_plans.dedupe_staging(_read(spark, folder, "raw_staging"))


def staged_payload_lookup(spark: SparkSession, folder: str, entity: str = "people",
                          keys: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Full staging history of given keys of one entity (by default people 1, 2, 3)."""
    return staging_plans.staged_payload_lookup(_read(spark, folder, "raw_staging"), entity, keys)


def staging_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys and payload bytes per load day and entity type."""
    return staging_plans.staging_daily_volume(_read(spark, folder, "raw_staging"))


def frequent_staging_keys(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Staging keys holding at least one percent of all staged rows, with their share."""
    return staging_plans.frequent_staging_keys(_read(spark, folder, "raw_staging"), min_share)


def staged_field_values(spark: SparkSession, folder: str, entity: str = "people",
                        field: str = "eye_color") -> DataFrame:
    """One top-level field of every latest payload of an entity (by default people eye colours)."""
    return staging_plans.staged_field_values(_read(spark, folder, "raw_staging"), entity, field)


def normalize_people(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged people payloads as typed ten-column rows."""
    return staging_plans.normalize_people(_read(spark, folder, "raw_staging"))


def find_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Staged people payloads that cannot load: not a record, or url or name missing."""
    return staging_plans.find_missing_required(_read(spark, folder, "raw_staging"))


def parse_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Record key, integer id and homeworld id of every staged people payload."""
    return staging_plans.parse_record_ids(_read(spark, folder, "raw_staging"))


# -- fetched pages --------------------------------------------------------------------

def _pages_and_runs(spark: SparkSession, folder: str):
    return _read(spark, folder, "feed_pages"), _read(spark, folder, "ingest_runs")


def flatten_pages(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Records of one run; by default the newest successful run that fetched people."""
    pages, runs = _pages_and_runs(spark, folder)
    run = run_id if run_id is not None else feed_plans.latest_run_with_pages(pages, runs)
    return feed_plans.flatten_pages(pages, run)


def page_body_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 pages whose body would abort an ingest, with the reason."""
    return feed_plans.page_body_audit(_read(spark, folder, "feed_pages"))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses, good pages, records, distinct keys and unreadable pages per run and entity."""
    return feed_plans.run_counts(_read(spark, folder, "feed_pages"))


def failed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses, and whether a later fetch of the page in the same run succeeded."""
    return feed_plans.failed_fetches(_read(spark, folder, "feed_pages"))


def duplicate_records_in_run(spark: SparkSession, folder: str) -> DataFrame:
    """Records served more than once within one fetch run."""
    return feed_plans.duplicate_records_in_run(_read(spark, folder, "feed_pages"))


def approx_distinct_keys_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct records fetched per run and entity (mergeable sketches)."""
    return feed_plans.approx_distinct_keys_per_run(_read(spark, folder, "feed_pages"))


def ingest_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: log state, duration, responses, failures, recoveries and records."""
    pages, runs = _pages_and_runs(spark, folder)
    return feed_plans.ingest_run_health(pages, runs)


def page_fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run and entity: gaps between consecutive responses of a chain."""
    return feed_plans.page_fetch_latency(_read(spark, folder, "feed_pages"))


def record_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields of a person changed between consecutive successful fetch runs."""
    pages, runs = _pages_and_runs(spark, folder)
    return feed_plans.record_changes_between_runs(pages, runs)


def stale_people(spark: SparkSession, folder: str) -> DataFrame:
    """People missing from the newest successful people fetch."""
    pages, runs = _pages_and_runs(spark, folder)
    people = _read(spark, folder, "people")
    run = feed_plans.latest_run_with_pages(pages, runs)
    if run is None:
        return feed_plans.stale_people(people, pages.limit(0), -1).limit(0)
    return feed_plans.stale_people(people, pages, run)


def landing_history_by_key(spark: SparkSession, folder: str, entity: str = "people", key: str = "1") -> DataFrame:
    """Every landed version of one record, oldest first."""
    return ingest_plans.landing_history_by_key(*_pages_and_runs(spark, folder), entity, key)


def people_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each character's attributes over all successful fetches."""
    return history_plans.people_history(*_pages_and_runs(spark, folder))


def gender_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """The gender mart's figures as they stood after every successful people fetch."""
    return history_plans.gender_profile_history(*_pages_and_runs(spark, folder))


def people_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table that links characters to films, species, vehicles and starships."""
    wh = _fresh_warehouse(spark, "people_links")
    wh.publish("people_links", history_plans.people_links(*_pages_and_runs(spark, folder)))
    return wh.read("people_links")


# -- ingest and warehouse ---------------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, job: str, folder: str | None = None, tables: tuple[str, ...] = ()) -> Warehouse:
    """An empty warehouse for one job, over the named tables of the input folder."""
    return Warehouse(spark, job_folder(spark, job), {name: _read(spark, folder, name) for name in tables})


def _default_run(pages: DataFrame, runs: DataFrame, entity: str, run_id: int | None) -> int:
    run = run_id if run_id is not None else feed_plans.latest_run_with_pages(pages, runs, entity)
    if run is None:
        raise ValueError(f"no successful run fetched {entity} pages")
    return run


def land_raw_records(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The landing area after one run (by default the newest successful people run)."""
    pages, runs = _pages_and_runs(spark, folder)
    run = _default_run(pages, runs, "people", run_id)
    wh = _fresh_warehouse(spark, "land_raw_records")
    ingest_plans.land_run(wh, pages, runs, run, None)
    return wh.read(specs.LANDING.name, specs.LANDING).select(
        "entity_type", "record_key", "object_key", "raw_json", "run_id")


def _ingest(spark: SparkSession, folder: str, spec: specs.TableSpec, run_id: int | None) -> DataFrame:
    pages, runs = _pages_and_runs(spark, folder)
    run = _default_run(pages, runs, spec.name, run_id)
    wh = _fresh_warehouse(spark, f"ingest_{spec.name}")
    target = _read(spark, folder, spec.name)
    ingest_plans.ingest_run(wh, pages, runs, target, spec, run,
                            batch_plans.run_started_at(runs, run))
    return wh.read(spec.name, spec)


def ingest_people(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """People after ingesting one run (by default the newest successful people run)."""
    return _ingest(spark, folder, specs.PEOPLE, run_id)


def ingest_planets(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Planets after ingesting one run (by default the newest successful planets run)."""
    return _ingest(spark, folder, specs.PLANETS, run_id)


def resume_ingest(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Ingest a people run in two sittings: land only, then resume (and resume again).

    The second resume finds the run already published and changes nothing.
    """
    pages, runs = _pages_and_runs(spark, folder)
    run = _default_run(pages, runs, "people", run_id)
    wh = _fresh_warehouse(spark, "resume_ingest", folder, ("people",))
    run_ts = batch_plans.run_started_at(runs, run)
    ingest_plans.land_run(wh, pages, runs, run, specs.PEOPLE)
    for _ in range(2):
        ingest_plans.resume_ingest(wh, pages, runs, specs.PEOPLE, run, run_ts)
    return wh.read(specs.PEOPLE.name, specs.PEOPLE)


def sync_landed_runs(spark: SparkSession, folder: str, landed: list[int] | None = None) -> DataFrame:
    """What changes in people when the table is brought in line with the run log.

    The table was built from the runs ``landed``; by default from all that fetched people but
    the newest successful one, as if that had still been running and no failure been noticed.
    """
    pages, runs = _pages_and_runs(spark, folder)
    if landed is None:
        fetched = runs.join(pages.filter(F.col("entity_type") == "people").select("run_id"), "run_id", "left_semi")
        landed = [r for r in ingest_plans.run_list(fetched) if r != feed_plans.latest_run_with_pages(pages, runs)]
    wh = _fresh_warehouse(spark, "sync_landed_runs")
    run_ts = runs.select(F.max("started_at")).scalar()
    ingest_plans.build_from_runs(wh, pages, landed, specs.PEOPLE, run_ts)
    return ingest_plans.sync_landed_runs(wh, pages, runs, specs.PEOPLE, run_ts)


def replay_landing_history(spark: SparkSession, folder: str) -> DataFrame:
    """People rebuilt from nothing by every successful run; published as a new version."""
    pages, runs = _pages_and_runs(spark, folder)
    rebuilt = ingest_plans.replayed_table(pages, runs, specs.PEOPLE)
    return _publish_and_read(spark, "replay_landing_history", specs.PEOPLE, rebuilt)


def stage_raw_payloads(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Append one run's records to raw staging; returns the appended rows."""
    pages, runs = _pages_and_runs(spark, folder)
    run = _default_run(pages, runs, "people", run_id)
    staging = _read(spark, folder, "raw_staging")
    floor = F.coalesce(staging.select(F.max("staging_id")).scalar(), F.lit(0).cast("bigint"))
    rows = ingest_plans.staged_rows(pages, run, floor, batch_plans.run_started_at(runs, run))
    wh = _fresh_warehouse(spark, "stage_raw_payloads")
    wh.extend(specs.RAW_STAGING.name, rows, specs.RAW_STAGING, partition_by=staging_plans.PARTITION_BY)
    return wh.read(specs.RAW_STAGING.name, specs.RAW_STAGING)


def archive_staging(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Both staging tables after replaced payloads went to the archive; by default those loaded before the last day."""
    wh = _fresh_warehouse(spark, "archive_staging", folder, (specs.RAW_STAGING.name,))
    last_day = _read(spark, folder, "raw_staging").select(F.date_trunc("day", F.max("loaded_at")).cast("timestamp_ntz")).scalar()
    staging_plans.archive_staging(wh, last_day if cutoff is None else F.lit(cutoff).cast("timestamp_ntz"))
    parts = [wh.read(spec.name, spec).withColumn("archived", F.lit(archived))
             for spec, archived in ((specs.RAW_STAGING, False), (specs.RAW_STAGING_ARCHIVE, True))]
    return parts[0].unionByName(parts[1])


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing warehouse tables next to the given people, planets and staging."""
    return warehouse_plans.ensure_tables(
        _fresh_warehouse(spark, "ensure_tables", folder, ("people", "planets", "raw_staging")))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three marts from one pinned people version; report their sizes."""
    wh = _fresh_warehouse(spark, "refresh_marts", folder, ("people",))
    run_ts = marts.latest_mart_run_ts(_read(spark, folder, "ingest_runs"))
    return warehouse_plans.refresh_marts(wh, run_ts)


def refresh_warehouse(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Ingest one run's people and planets, rebuild the marts, and report each step's counts."""
    pages, runs = _pages_and_runs(spark, folder)
    run = _default_run(pages, runs, "people", run_id)
    wh = _fresh_warehouse(spark, "refresh_warehouse", folder, ("people", "planets"))
    return warehouse_plans.refresh_warehouse(wh, pages, runs, run, batch_plans.run_started_at(runs, run))


def publish_table_version(spark: SparkSession, folder: str) -> DataFrame:
    """Publish people over a table that already holds a version, reading from itself."""
    wh = _fresh_warehouse(spark, "publish_table_version")
    wh.publish(specs.PEOPLE.name, _read(spark, folder, "people"), spec=specs.PEOPLE)
    wh.publish(specs.PEOPLE.name, wh.read(specs.PEOPLE.name, specs.PEOPLE), spec=specs.PEOPLE)
    return wh.read(specs.PEOPLE.name, specs.PEOPLE)


def warehouse_roundtrip(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy people into a relational table and read it back by id ranges.

    Without a URL an in-memory Derby database private to this process is used.
    """
    import uuid
    from feedmart.sources.jdbc import DERBY_DRIVER, roundtrip
    driver = None
    if url is None:
        url = f"jdbc:derby:memory:feedmart_{uuid.uuid4().hex[:8]};create=true"
        driver = DERBY_DRIVER
    return roundtrip(_read(spark, folder, "people"), url, "PEOPLE", specs.PEOPLE, "id", 4, driver)


# -- page chains --------------------------------------------------------------------

def walk_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every page reached by following next links from each run's seed pages."""
    return chain_plans.walk_table(chain_plans.walk_page_chains(_read(spark, folder, "feed_pages")))


def resume_points(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Where each unfinished chain of a run must resume; by default the newest such run.

    The resume points are written as a table so a restarted fetch can read them.
    """
    pages = _read(spark, folder, "feed_pages")
    if run_id is not None:
        # only the given run's chains need walking
        pages = pages.filter(F.col("run_id") == run_id)
    walk = chain_plans.walk_page_chains(pages).checkpoint(eager=True)
    run = run_id if run_id is not None else chain_plans.newest_run_to_resume(pages, walk)
    points = chain_plans.resume_points(pages, walk, run)
    wh = _fresh_warehouse(spark, "resume_points")
    wh.publish("resume_points", points, tag=str(run))
    return wh.read("resume_points")


# -- streams ------------------------------------------------------------------------

def _stream_source(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _stream_setup(spark: SparkSession, job: str) -> tuple[Warehouse, str]:
    root = job_folder(spark, job)
    return Warehouse(spark, f"{root}/warehouse"), f"{root}/checkpoint"


def stream_latest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Latest payload per key, maintained by a stream over the staging files."""
    wh, ckpt = _stream_setup(spark, "stream_latest_payloads")
    return latest_stream.stream_latest_payloads(spark, _stream_source(folder, "raw_staging"), wh, ckpt)


def fetch_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute response counts per entity, maintained by a stream over the page files."""
    wh, ckpt = _stream_setup(spark, "fetch_rate_windows")
    return rate_stream.stream_fetch_rate_windows(spark, _stream_source(folder, "feed_pages"), wh, ckpt)


def stream_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """People kept current by a stream of fetched pages."""
    wh, ckpt = _stream_setup(spark, "stream_ingest_pages")
    return ingest_stream.stream_ingest_pages(
        spark, _stream_source(folder, "feed_pages"), _read(spark, folder, "people"),
        _read(spark, folder, "ingest_runs"), wh, ckpt)


def stream_gender_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The gender mart kept current by a stream of incoming batches."""
    wh, ckpt = _stream_setup(spark, "stream_gender_profile")
    return gender_stream.stream_gender_profile(
        spark, _stream_source(folder, "people_batch"), _read(spark, folder, "people"),
        _read(spark, folder, "ingest_runs"), wh, ckpt)
