"""Jobs over the versioned feed and the current catalogue.

Reports that describe "the catalogue" read the current catalogue: the latest
exported version of every title, with takedowns applied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalog_refinery.jobs.layers import NAMESPACE, store
from catalog_refinery.operators import catalogue, graph, learning, people, quality, similar, sketches, spellings, text, versions
from catalog_refinery.operators import layers
from catalog_refinery.plans.lookups import distinct_by_period, month_periods, other_credits, store_credit_index, store_day_sketches
from catalog_refinery.plans.merge import merge_current_titles, merge_title_history
from catalog_refinery.plans.nightly import refresh_layers, store_quarters
from catalog_refinery.plans.publish import link_tables, publish_csv
from catalog_refinery.plans.search import search_titles, store_search_index
from catalog_refinery.plans.storage import job_folder, keep, new_token, shared_root
from catalog_refinery.sources.tables import drop_files, rating_codes, title_records, title_removals, title_synopses

# Moment used by the time-travel report when no other is given.
DEFAULT_AS_OF = dt.datetime(2023, 1, 1, 0, 0, 0)
# Export period of the files that are backed out when no other is given.
FAULTY_FROM, FAULTY_UNTIL = dt.datetime(2022, 1, 1), dt.datetime(2022, 7, 1)
DEFAULT_KEYWORD = "curse"
DEFAULT_SHOW = "s100000000002"
DEFAULT_SEARCHES = ("haunted hotel", "cold case in a border town", "friendly dragons", "Detective", "court papers")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return versions.catalogue_view(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    )


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_base(layers.bronze(title_records(spark, data_dir)))


# --- feed versions -----------------------------------------------------------------------------


def dedupe_loaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded records with double-stored copies removed, stored as ``title_records_deduped``."""
    return store(spark, versions.dedupe_records(title_records(spark, data_dir)), "title_records_deduped")


def current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue keyed by show_id, stored as ``current_titles``; only new drop files are merged."""
    return merge_current_titles(
        spark, title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir),
        data_dir, NAMESPACE, "current_titles",
    )


def catalog_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The current catalogue as it stood at ``as_of``."""
    return versions.catalog_as_of(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir), as_of
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every content change of every title, stored as ``title_history`` and kept up to date."""
    return merge_title_history(
        spark, title_records(spark, data_dir), drop_files(spark, data_dir), data_dir, NAMESPACE, "title_history"
    )


def withdraw_drop_files(
    spark: SparkSession, data_dir: str, start: dt.datetime | str = FAULTY_FROM, end: dt.datetime | str = FAULTY_UNTIL
) -> DataFrame:
    """Back out the drop files exported in [start, end): which titles fall back to which version, or leave.

    Replaces the stored ``current_titles`` by the catalogue without those files and keeps
    their records in ``withdrawn_records``.  Take the files off the manifest as well, or the
    next merge brings them back.
    """
    records, files, removals = title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    faulty = versions.exported_between(start, end)
    store(spark, records.join(files.where(faulty).select("file_name"), "file_name", "left_semi"), "withdrawn_records")
    store(spark, versions.current_titles(records, files.where(~faulty), removals), "current_titles")
    return versions.withdrawn_titles(records, files, removals, start, end)


def monthly_catalog_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles at the start and end of each month, and how many joined and departed in it."""
    return versions.monthly_balance(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    )


def incremental_layer_refresh(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Take new drop files and takedowns into the tables below ``folder``; titles per category of the catalogue."""
    feed = title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    return refresh_layers(spark, *feed, folder).read("categories")


def versioned_catalog(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The catalogue stored as known at the end of every quarter below ``folder`` (a new one if not given), and what changed in each."""
    feed = title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    return store_quarters(spark, *feed, folder or job_folder(spark, "quarters", new_token()))


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current catalogue as CSV files in the upstream format; the rows that reading them gives."""
    titles = versions.raw_catalogue(title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir))
    shared_root(spark)
    return publish_csv(spark, titles.checkpoint(), job_folder(spark, "csv_export"), NAMESPACE, "catalog_export")


def linked_catalog_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Linked tables of titles, people, credits, categories and countries below ``folder``; the credits with names."""
    store = link_tables(spark, _current(spark, data_dir).checkpoint(), folder or job_folder(spark, "linked", new_token()))
    return store.read("credits").join(store.read("people"), "person_id").select("show_id", "role", "position", "person_id", "name")


def title_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level change log between consecutive kept versions."""
    return versions.title_field_changes(title_records(spark, data_dir), drop_files(spark, data_dir))


def drop_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received files against the sender's manifest."""
    return versions.drop_manifest_check(title_records(spark, data_dir), drop_files(spark, data_dir))


def late_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered after a later-exported file had already arrived."""
    return versions.late_files(drop_files(spark, data_dir))


def removal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takedown notices classified as unknown title, relisted or removed."""
    return versions.removal_reconciliation(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record's end: rejected, superseded, taken down or in the catalogue."""
    return versions.record_outcomes(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    )


def title_listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each title was in the catalogue, and the takedown that ended each period."""
    return versions.listing_periods(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    )


# --- catalogue reports -------------------------------------------------------------------------


def titles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current titles per production country, films and series counted apart."""
    return catalogue.titles_per_country(_current(spark, data_dir))


def titles_per_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each director's current titles and first and last release years."""
    return catalogue.titles_per_director(_current(spark, data_dir))


def titles_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current titles per rating value, joined to the rating reference list."""
    return catalogue.titles_per_rating(_current(spark, data_dir), rating_codes(spark, data_dir))


def titles_per_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current titles per release year and type text."""
    return catalogue.titles_per_year_and_type(_current(spark, data_dir))


def titles_added_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles joining the catalogue per calendar month and type group."""
    return catalogue.titles_added_per_month(_current(spark, data_dir))


def release_to_added_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years between release and joining the catalogue, per type group."""
    return catalogue.release_to_added_lag(_current(spark, data_dir))


def country_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current titles for every country and category combination."""
    return catalogue.country_category_counts(_current(spark, data_dir))


def top_categories_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest categories of each country."""
    return catalogue.top_categories_per_country(_current(spark, data_dir))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current titles list each pair of categories together."""
    return catalogue.category_pairs(_current(spark, data_dir))


def rolling_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per category and release year with a trailing three-year total."""
    return catalogue.rolling_category_counts(_current(spark, data_dir))


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the titles released in a year."""
    return catalogue.category_share_by_year(_current(spark, data_dir))


def movie_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film running times in 15-minute buckets."""
    return catalogue.movie_duration_histogram(_current(spark, data_dir))


def season_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per number of seasons."""
    return catalogue.season_count_distribution(_current(spark, data_dir))


def duration_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median film running time per category."""
    return catalogue.duration_stats_by_category(_current(spark, data_dir))


def catalog_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers: titles, cast names, directors, countries and categories."""
    return catalogue.catalog_distinct_counts(_current(spark, data_dir))


def stratified_title_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of current titles, stratified by type group."""
    return catalogue.stratified_sample(_current(spark, data_dir), 0.1, seed=7)


# --- people ----------------------------------------------------------------------------------


def cast_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cast name's credits, titles and first and last release years."""
    return people.cast_credit_counts(_current(spark, data_dir))


def top_cast_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cast names on the most titles of each category (top ten, ties kept)."""
    return people.top_cast_per_category(_current(spark, data_dir))


def co_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cast names sharing at least two current titles."""
    return people.co_star_pairs(_current(spark, data_dir))


def director_cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director and cast name pairs sharing at least two current titles."""
    return people.director_cast_pairs(_current(spark, data_dir))


def cast_debuts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast names by the release year of their first current title."""
    return people.cast_debuts_per_year(_current(spark, data_dir))


def cast_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cast name's current titles in release order."""
    return people.cast_filmography(_current(spark, data_dir))


def cast_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cast name's first and last years, active years and longest gap."""
    return people.cast_career_span(_current(spark, data_dir))


def cast_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one cast name that differ only in case, spacing or Unicode form."""
    return people.cast_name_variants(layers.silver_cast(_base(spark, data_dir)).select("cast_name"))


def similar_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cast names that differ by a few letters, likely misspellings of one person."""
    return spellings.similar_names(spellings.cast_spellings(_current(spark, data_dir)).checkpoint())


# --- quality -----------------------------------------------------------------------------------


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, padded values and longest value of every raw field."""
    return quality.raw_field_profile(title_records(spark, data_dir))


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record's field values that fail the layer rules."""
    return quality.invalid_value_report(title_records(spark, data_dir), rating_codes(spark, data_dir))


def date_added_parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text with its strict and trimmed parse."""
    return quality.date_added_parse_values(title_records(spark, data_dir))


def duration_parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw duration text with the minutes and seasons it yields."""
    return quality.duration_parse_values(title_records(spark, data_dir))


def list_parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw list text with the array it parses to."""
    return quality.list_parse_values(title_records(spark, data_dir))


# --- text --------------------------------------------------------------------------------------


def description_keyword_search(spark: SparkSession, data_dir: str, word: str = DEFAULT_KEYWORD) -> DataFrame:
    """Current titles whose description contains ``word`` as a whole word."""
    return text.description_keyword_search(_current(spark, data_dir), word)


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences and title counts across current descriptions."""
    return text.description_word_counts(_current(spark, data_dir))


def duplicate_title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different current titles with the same normalised title and release year."""
    return text.duplicate_title_candidates(_current(spark, data_dir))


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current titles with nearly identical descriptions (Jaccard from 0.6)."""
    return text.near_duplicate_descriptions(_current(spark, data_dir))


# --- sketches ----------------------------------------------------------------------------------


def approx_cast_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cast names per category (HyperLogLog++)."""
    return sketches.approx_cast_per_category(_current(spark, data_dir))


def approx_titles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct titles per country over all loaded versions."""
    return sketches.approx_titles_per_country(_base(spark, data_dir))


def approx_distinct_by_period(
    spark: SparkSession, data_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None, folder: str | None = None
) -> DataFrame:
    """Estimated titles and cast names delivered in each period (first and last day), from daily summaries below ``folder``.

    Without ``periods``, from every month with records to the same and every later one.
    """
    feed = title_records(spark, data_dir), drop_files(spark, data_dir)
    days = store_day_sketches(spark, *feed, folder or job_folder(spark, "day_sketches", new_token())).read("days")
    wanted = spark.createDataFrame(periods, "first_day date, last_day date") if periods is not None else month_periods(days)
    return distinct_by_period(days, wanted)


def cast_lookup(spark: SparkSession, data_dir: str, show_id: str = DEFAULT_SHOW) -> DataFrame:
    """Everything else that the cast members of a title appear in, from a credit table stored for lookups by name."""
    titles = _current(spark, data_dir)
    credits = store_credit_index(spark, titles, NAMESPACE, "credits_by_name")
    return other_credits(credits, titles, show_id)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile running time per rating."""
    return sketches.approx_duration_quantiles(_current(spark, data_dir))


def approx_top_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast names holding at least 1% of all credit rows (silver cast)."""
    credits = layers.silver_cast(_base(spark, data_dir)).select("cast_name")
    return sketches.heavy_hitters(credits, "cast_name", 0.01)


# --- graph -------------------------------------------------------------------------------------


def cast_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of cast names linked by shared titles."""
    return graph.connected_components(_current(spark, data_dir))


def cast_separation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of separation from the most credited cast name."""
    return graph.separation_degrees(_current(spark, data_dir).checkpoint(eager=True))


def cast_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of cast names on the co-star graph."""
    return graph.pagerank(_current(spark, data_dir).checkpoint(eager=True))


# --- learned fill-ins --------------------------------------------------------------------------


def title_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film or series predicted for held-out titles and titles with a missing or malformed type."""
    return learning.title_type_classifier(keep(_current(spark, data_dir)))


def rating_audience_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience group predicted for held-out titles and titles without a usable rating."""
    return learning.rating_audience_classifier(keep(_current(spark, data_dir)), rating_codes(spark, data_dir))


def genre_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three suggested categories for each title listing none."""
    return learning.genre_tagger(keep(_current(spark, data_dir)))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the five titles that share the most people with it."""
    return similar.similar_titles(_current(spark, data_dir))


def catalog_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES) -> DataFrame:
    """The ten best matches of each search text in titles, descriptions and synopses, from a stored word index."""
    store_search_index(spark, _current(spark, data_dir), title_synopses(spark, data_dir), NAMESPACE)
    return search_titles(spark, NAMESPACE, searches)


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of titles by categories, countries and people."""
    return learning.title_clusters(keep(_current(spark, data_dir)))


def category_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per category of the latest versions, how many are taken down, and the share."""
    return versions.category_takedowns(
        title_records(spark, data_dir), drop_files(spark, data_dir), title_removals(spark, data_dir)
    )
