"""Runnable jobs: every report as a function of ``(spark, folder)``.

Each job opens the rental tables under ``folder`` (``<folder>/<table>.parquet``)
with their declared schemas and returns the report's lazy DataFrame with
default parameters.  Jobs that write (loads, quarantine, stores, nightly
run, streams) write under a new folder in the session's checkpoint
directory and return what they wrote, read back.  To pass parameters or
output paths, call the functions in ``reelytics.plans`` and
``reelytics.streaming`` with a ``RentalTables`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (actors, batch, catalogue, cities, decisions, films, hours, patterns, quality, rentals, renters,
                    revenue)
from .session import work_dir
from .sources.tables import RentalTables, load_typed_tables as _load_typed_tables
from .streaming import alerts
from .streaming import jobs as streams


def _tables(spark: SparkSession, folder: str) -> RentalTables:
    return RentalTables.load(spark, folder)


def _rentals_once(spark: SparkSession, folder: str) -> RentalTables:
    """The tables with repeated deliveries of a rental taken as one rental."""
    t = _tables(spark, folder)
    return t.with_table("rental", t.rental.dropDuplicates(["rental_id"]))


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the eleven tables read with their declared schemas."""
    return _load_typed_tables(_tables(spark, folder))


def films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Number of film-category links per category name, largest first."""
    return films.films_per_category(_tables(spark, folder))


def films_not_in_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Films with no copy in inventory (an anti join; null copy film ids hide nothing)."""
    return films.films_not_in_inventory(_tables(spark, folder))


def films_in_named_category(spark: SparkSession, folder: str) -> DataFrame:
    """Films linked to the category whose name equals ``name`` exactly, once per link."""
    return films.films_in_named_category(_tables(spark, folder))


def inventory_copies_per_film(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and distinct stores per stocked film."""
    return films.inventory_copies_per_film(_tables(spark, folder))


def inventory_film_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each inventory copy whose film exists, with the film title."""
    return films.inventory_film_join(_tables(spark, folder))


def films_never_rented(spark: SparkSession, folder: str) -> DataFrame:
    """Films with copies, none of which was ever rented, with their copy count."""
    return films.films_never_rented(_tables(spark, folder))


def films_sorted_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """All rented films with their rental counts, most rented first, then by id."""
    return films.films_sorted_by_rentals(_tables(spark, folder))


def top_films_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose rental count is among the ``n`` largest distinct counts."""
    return films.top_films_with_ties(_tables(spark, folder))


def top_actors_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` actor names whose films were rented most."""
    return actors.top_actors_by_rentals(_tables(spark, folder))


def actor_category_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films of every actor id in every category name (non-null titles counted)."""
    return actors.actor_category_film_counts(_tables(spark, folder))


def top_actors_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Actors whose film count in ``category`` is among the ``n`` highest distinct counts."""
    return actors.top_actors_in_category(_tables(spark, folder))


def top_actors_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """For every category name, the actors with film counts among its ``n`` highest distinct counts."""
    return actors.top_actors_per_category(_tables(spark, folder))


def actor_dense_rank_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Every actor id with rentals of their films and its gap-free rank (1 = most)."""
    return actors.actor_dense_rank_by_rentals(_tables(spark, folder))


def actor_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """``first last`` for every actor row, a missing part read as empty."""
    return actors.actor_display_names(_tables(spark, folder))


def approx_top_actors_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter actor names by rentals with estimates at most ``eps * N`` low."""
    return actors.approx_top_actors_by_rentals(_tables(spark, folder))


def top_revenue_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` category names with the largest payment revenue."""
    return revenue.top_revenue_category(_tables(spark, folder))


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category name and first day of the payment's calendar month."""
    return revenue.category_revenue_by_month(_tables(spark, folder))


def film_revenue_and_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Per rented film: rental rows and the exact revenue of their payments."""
    return revenue.film_revenue_and_rentals(_tables(spark, folder))


def top_k_films_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` films with the highest revenue (null first), ties by film id."""
    return revenue.top_k_films_by_revenue(_tables(spark, folder))


def revenue_by_category_and_city(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category name and the city name of the rental's renter."""
    return revenue.revenue_by_category_and_city(_tables(spark, folder))


def top_revenue_category_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """For every renter city name, the category with the largest revenue (null first, then by name)."""
    return revenue.top_revenue_category_per_city(_tables(spark, folder))


def renter_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Renters with their exact payment total and its dense rank (null totals first)."""
    return revenue.renter_spend_ranking(_tables(spark, folder))


def payment_totals_per_rental(spark: SparkSession, folder: str) -> DataFrame:
    """Exact payment total per rental id (null id is one group)."""
    return revenue.payment_totals_per_rental(_tables(spark, folder))


def paid_amounts_per_rental(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null payment amounts per rental id (null id is one group)."""
    return revenue.paid_amounts_per_rental(_tables(spark, folder))


def payments_missing_rental(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose rental id matches no rental row (null ids included)."""
    return revenue.payments_missing_rental(_tables(spark, folder))


def customer_activity_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Active and inactive renters per city name, most inactive first, then by name."""
    return cities.customer_activity_by_city(_tables(spark, folder))


def renter_activity_by_city_id(spark: SparkSession, folder: str) -> DataFrame:
    """Renters by activity flag for each address city id (null id is one group)."""
    return cities.renter_activity_by_city_id(_tables(spark, folder))


def city_rental_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows per renter city name, split by the renter's activity flag."""
    return cities.city_rental_activity(_tables(spark, folder))


def top_one_city_by_renters(spark: SparkSession, folder: str) -> DataFrame:
    """The city name with the most renters; ties go to the smaller name."""
    return cities.top_one_city_by_renters(_tables(spark, folder))


def addresses_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows per city id, dangling and null ids included."""
    return cities.addresses_per_city(_tables(spark, folder))


def cities_with_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Cities whose name starts with ``prefix`` (literal code points, case-sensitive)."""
    return cities.cities_with_prefix(_tables(spark, folder))


def cities_containing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cities whose name contains ``text`` anywhere (literal code points)."""
    return cities.cities_containing_text(_tables(spark, folder))


def city_segments_union(spark: SparkSession, folder: str) -> DataFrame:
    """City rows matched by each labelled LIKE pattern, stacked with the label."""
    return cities.city_segments_union(_tables(spark, folder))


def renter_active_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Per renter: 1 when active (resp. inactive), null in every other case."""
    return cities.renter_active_marks(_tables(spark, folder))


def renters_without_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Renters no rental row points at."""
    return cities.renters_without_rentals(_tables(spark, folder))


def rentals_per_renter(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows per customer id (guest and dangling ids included), most first."""
    return cities.rentals_per_renter(_tables(spark, folder))


def category_city_rental_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Total rental hours per category name and renter city name."""
    return hours.category_city_rental_hours(_tables(spark, folder))


def category_rental_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Total rental hours per category name, over rentals whose renter has a city."""
    return hours.category_rental_hours(_tables(spark, folder))


def top_category_by_rental_hours_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """For every renter city name, the category with the most rental hours."""
    return hours.top_category_by_rental_hours_per_city(_tables(spark, folder))


def top_category_by_rental_hours(spark: SparkSession, folder: str) -> DataFrame:
    """For each labelled group of renter cities, the category with the most rental hours."""
    return hours.top_category_by_rental_hours(_tables(spark, folder))


def rental_hours_by_city_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows and total hours of renters living in each labelled group of cities."""
    return hours.rental_hours_by_city_segment(_tables(spark, folder))


def rental_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental row with its duration as a day-to-second interval."""
    return hours.rental_durations(_tables(spark, folder))


def rental_duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental row with its exact elapsed seconds (six decimals)."""
    return hours.rental_duration_seconds(_tables(spark, folder))


def rental_duration_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental row with its elapsed hours as a fraction."""
    return hours.rental_duration_hours(_tables(spark, folder))


def rentals_within_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows returned within ``bound`` hours (bound included, negatives kept)."""
    return hours.rentals_within_hours(_tables(spark, folder))


def rental_hours_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental hours per category name."""
    return hours.rental_hours_quantiles_by_category(_tables(spark, folder))


def rental_film_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental row joined through its copy and film to every category name of the film."""
    return rentals.rental_film_chain(_tables(spark, folder))


def rentals_missing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows whose copy id matches no inventory row."""
    return rentals.rentals_missing_inventory(_tables(spark, folder))


def unreturned_rentals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Open rentals (no return date) per category name, most first."""
    return rentals.unreturned_rentals_by_category(_tables(spark, folder))


def category_rentals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows per category name and store of the rented copy."""
    return rentals.category_rentals_by_store(_tables(spark, folder))


def approx_distinct_renters_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct renters per category name (HyperLogLog++, relative SD ``rsd``)."""
    return rentals.approx_distinct_renters_by_category(_tables(spark, folder))


def rental_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each integrity rule, one row per (table_name, rule), zeros included."""
    return quality.rental_integrity_report(_tables(spark, folder))


def quarantine_bad_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined rental rows; return both, stacked, with reason."""
    base = work_dir(spark, "rental-quality")
    quality.write_quarantine(_tables(spark, folder), base)
    return quality.read_quarantine(spark, base)


def rental_dedup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated rentals, then load the same input again (a no-op); return the table."""
    target = work_dir(spark, "rental-clean")
    t = _tables(spark, folder)
    quality.write_dedup_rentals(t, target)
    quality.write_dedup_rentals(t, target)
    return spark.read.parquet(target)


def nightly_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run and write the seven standing reports; return rows written per report."""
    return batch.nightly_report_batch(_tables(spark, folder), work_dir(spark, "nightly-reports"))


def incremental_revenue_by_category_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new store up to 2022, merge the later days and rerun (a no-op); return the table.

    The folder is a finished delivery, so its last payment day is taken as complete.
    """
    store = batch.RevenueStore(spark, work_dir(spark, "revenue-store"))
    t = _tables(spark, folder)
    last = t.payment.agg(F.to_date(F.max("payment_date"))).first()[0]
    if last is not None:
        after = last + dt.timedelta(days=1)
        store.backfill(t, today=min(after, dt.date(2023, 1, 1)))
        for _ in range(2):
            store.merge(t, dt.date(2023, 1, 1), last, today=after)
    return store.table()


def _landed(folder: str, table: str) -> str:
    """A pattern for a table that is one file or a folder of part files; streams take both only so."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def streaming_rental_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rental rows into a deduplicated table (one row per rental_id); return the table."""
    base = work_dir(spark, "stream-rental-dedup")
    streams.run_to_end(streams.start_rental_dedup(
        spark, _landed(folder, "rental"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def streaming_daily_rentals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rentals into counts per calendar day and category name; return closed and open days."""
    base = work_dir(spark, "stream-daily-rentals")
    streams.run_to_end(streams.start_daily_rentals_by_category(
        spark, _tables(spark, folder), _landed(folder, "rental"), f"{base}/table", f"{base}/checkpoint"))
    return streams.daily_rentals_snapshot(spark, f"{base}/table", f"{base}/checkpoint")


def streaming_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payments into running revenue per category name; return the current totals."""
    base = work_dir(spark, "stream-revenue")
    streams.run_to_end(streams.start_revenue_by_category(
        spark, _tables(spark, folder), _landed(folder, "payment"), f"{base}/checkpoint"))
    return streams.revenue_by_category_snapshot(spark, f"{base}/checkpoint")


def streaming_rentals_per_actor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rentals into running rental counts per actor name; return the current totals."""
    base = work_dir(spark, "stream-actor-rentals")
    streams.run_to_end(streams.start_rentals_per_actor(
        spark, _tables(spark, folder), _landed(folder, "rental"), f"{base}/checkpoint"))
    return streams.rentals_per_actor_snapshot(spark, f"{base}/checkpoint")


def streaming_rental_hours_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rentals into running rental hours per city segment and category; return the totals."""
    base = work_dir(spark, "stream-segment-hours")
    streams.run_to_end(streams.start_rental_hours_by_segment(
        spark, _tables(spark, folder), _landed(folder, "rental"), f"{base}/checkpoint"))
    return streams.rental_hours_by_segment_snapshot(spark, f"{base}/checkpoint")


def overdue_rentals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returned rentals kept longer than their film's rental period, per category name."""
    return rentals.overdue_rentals_by_category(_rentals_once(spark, folder))


def store_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store of the rented copy and first day of the payment's month."""
    return revenue.store_revenue_by_month(_rentals_once(spark, folder))


def renter_first_rental_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Renters grouped by the month of their first rental, followed month by month."""
    return cities.renter_first_rental_cohorts(_rentals_once(spark, folder))


def film_rating_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per film rating and renter city name, with each rating's share of the city."""
    return films.film_rating_mix_by_city(_rentals_once(spark, folder))


def overdue_open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals still out past their film's rental period, per store, as of the latest rental date."""
    return rentals.overdue_open_rentals(_rentals_once(spark, folder))


def late_return_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Share of returned rentals kept past their film's rental period, per renter city name."""
    return rentals.late_return_rate_by_city(_rentals_once(spark, folder))


def special_feature_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per film special feature and category name."""
    return films.special_feature_rentals(_rentals_once(spark, folder))


def staff_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals handled and payment revenue taken by each member of staff per calendar month."""
    return revenue.staff_activity_by_month(_tables(spark, folder))


def film_sold_out_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each store had no copy of a film on the shelf, to decide what to buy more of."""
    return decisions.film_sold_out_hours(_tables(spark, folder))


def films_rented_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every film, the ten other films that most of its renters also rented."""
    return decisions.films_rented_together(_tables(spark, folder))


def renter_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Renters scored by how recently and often they rented and how much they paid."""
    return decisions.renter_value_scores(_tables(spark, folder))


def underpaid_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals whose payments fall short of the film's rental rate."""
    return decisions.underpaid_rentals(_tables(spark, folder))


def rental_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write one wide row per rental with film, store, city, hours and payments; return the table."""
    return decisions.write_rental_facts(_tables(spark, folder), f"{work_dir(spark, 'rental-facts')}/table")


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Payment revenue by category, store and month, with all subtotals and the grand total."""
    return revenue.revenue_cube(_tables(spark, folder))


def return_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rentals still out after each number of days, per category name."""
    return patterns.return_time_curve(_tables(spark, folder))


def renter_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each renter's visits: rentals that begin at most an hour apart."""
    return patterns.renter_visit_sessions(_tables(spark, folder))


def unusual_rental_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a store rented out far more or fewer films than usual."""
    return patterns.unusual_rental_days(_tables(spark, folder))


def similar_film_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of film titles that differ by one or two characters."""
    return catalogue.similar_film_titles(_tables(spark, folder))


def actor_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest steps through shared films from the first actor to every other."""
    return catalogue.actor_distance(_tables(spark, folder))


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals to expect per store and category in each of the next eight weeks."""
    return patterns.store_demand_forecast(_tables(spark, folder))


def duplicate_renter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Renters who hold several accounts, found by email, or by name and address."""
    return renters.duplicate_renter_accounts(_tables(spark, folder))


def renter_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Write renters and addresses without the personal data of long-gone renters; return the renters."""
    return renters.write_without_stale_data(_tables(spark, folder), work_dir(spark, "erased-renters")).renter


def renter_film_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten films for every renter that they have not rented yet."""
    return renters.renter_film_suggestions(_tables(spark, folder))


def unlinked_payment_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The rental that each payment without a rental id most likely settles."""
    return renters.unlinked_payment_matches(_tables(spark, folder))


def unpaid_rental_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rentals and payments into a table of rentals unpaid for a week; return the table."""
    base = work_dir(spark, "stream-unpaid-rentals")
    streams.run_to_end(alerts.start_unpaid_rentals(
        spark, _landed(folder, "rental"), _landed(folder, "payment"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema("rental_id bigint, customer_id bigint, rental_date timestamp_ntz").parquet(f"{base}/table")


def overdue_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rentals into a table of alerts for copies that did not come back; return the table."""
    base = work_dir(spark, "stream-overdue-alerts")
    streams.run_to_end(alerts.start_overdue_alerts(
        spark, _tables(spark, folder), _landed(folder, "rental"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema("rental_id bigint, inventory_id bigint, store_id bigint, customer_id bigint, "
                             "due_date timestamp_ntz").parquet(f"{base}/table")
