"""Runnable jobs: each takes ``(spark, source_dir)``, where ``source_dir`` holds the raw
tables as ``purchases.parquet``, ``shoppers.parquet``, ``articles.parquet``,
``shopper_updates.parquet`` and ``landing_lines.parquet``, and returns a DataFrame.

Load jobs write a warehouse under the session's checkpoint folder (``spark.checkpoint.dir``,
a shared folder on a cluster) and return what they stored.  Report jobs run on the
standard star: the validated load of 2019 and then of 2020, every customer, built once
per process and source folder and reused by every report.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import storage
from retailstar.functions.money import to_price
from retailstar.operators import audits, extract
from retailstar.operators.dimensions import (
    build_dim_article,
    build_dim_channel,
    build_dim_customer,
    build_dim_date,
)
from retailstar.operators.facts import build_facts, lookup_losses
from retailstar.operators.joins import ID_HASHES, id_hashes
from retailstar.operators.keys import assign_keys
from retailstar.operators.merge import insert_if_absent
from retailstar.operators.spend_sample import customer_spend, spend_weighted_sample
from retailstar.operators.validation import split_valid, validate_lines
from retailstar.plans import activity, approx, baskets, best_sellers, dashboard, drift, history, loyalty, price_bands, publish, replay, reports
from retailstar.plans.customers import apply_customer_updates, duplicate_customer_rows
from retailstar.plans.growth_updates import GrowthReport
from retailstar.plans.load import LoadResult, LoadStopped, load_batch, merged_dimensions
from retailstar.plans.star import Star, facts_with_natural_keys, sales_star_view
from retailstar.plans.warehouse import Warehouse
from retailstar.schemas import MONEY_SUM_TYPE, PRICE_TYPE
from retailstar.session import checkpoint_root, fresh_dir
from retailstar.sources import tables
from retailstar.sources.csv_landing import parse_lines
from retailstar.sources.files import select_files

log = logging.getLogger(__name__)

YEAR = 2019
NEXT_YEAR = 2020
FRACTION = 0.05
SEED = 42
LATE_CUTOFF = dt.datetime(2019, 7, 1)
REPLACE_FROM = dt.datetime(2019, 12, 1)


# ------------------------------------------------------------------ inputs
def _purchases(spark, src) -> DataFrame:
    return tables.read_purchases(spark, src)


def _year(spark, src, year: int = YEAR) -> DataFrame:
    return extract.year_filter(_purchases(spark, src), year)


def _shoppers(spark, src):
    return tables.read_shoppers(spark, src)


def _articles(spark, src):
    return tables.read_articles(spark, src)


def validated_batch(spark, src, year: int = YEAR) -> DataFrame:
    valid, _ = split_valid(_year(spark, src, year))
    return valid


# ------------------------------------------------------------------ warehouses
_BUILT: dict[tuple, tuple[str, list[LoadResult]]] = {}


def _fingerprint(spark: SparkSession, src: str) -> tuple:
    return tuple((name, *storage.signature(spark, tables.table_file(spark, src, name)))
                 for name in ("purchases", "shoppers", "articles"))


def _built_warehouse(spark: SparkSession, src: str, years: tuple[int, ...]) -> tuple[Warehouse, list[LoadResult]]:
    """A warehouse holding the validated loads of ``years`` (every customer), built once
    per process; later calls reuse it while the source files are unchanged."""
    key = (src, years, _fingerprint(spark, src))
    if key in _BUILT:
        root, results = _BUILT[key]
        wh = Warehouse(spark, root)
        if wh.committed_version("dim_customer") is not None:
            return wh, results
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    results = [load_batch(wh, _year(spark, src, y), _shoppers(spark, src), _articles(spark, src),
                          load_id=f"y{y}", fraction=1.0, seed=SEED) for y in years]
    _BUILT[key] = (wh.root, results)
    return wh, results


def standard_warehouse(spark: SparkSession, src: str) -> Warehouse:
    """The standard star: validated loads of 2019 and then 2020, every customer."""
    return _built_warehouse(spark, src, (YEAR, NEXT_YEAR))[0]


_STARS: dict[str, Star] = {}


def standard_star(spark: SparkSession, src: str) -> Star:
    """The standard star's tables.  The warehouse does not change once built, so its
    DataFrames (and their file listings) are shared by every report of the process."""
    wh = standard_warehouse(spark, src)
    star = _STARS.get(wh.root)
    if star is None or star.fact.sparkSession is not spark:
        star = _STARS[wh.root] = Star.from_warehouse(wh)
    return star


def year_warehouse(spark: SparkSession, src: str) -> tuple[Warehouse, LoadResult]:
    wh, results = _built_warehouse(spark, src, (YEAR,))
    return wh, results[0]


def stored_facts(wh: Warehouse, with_sale_id: bool = True) -> DataFrame:
    return facts_with_natural_keys(Star.from_warehouse(wh), with_sale_id)


# ------------------------------------------------------------------ extract and validate
def year_filter_job(spark, src):
    """Purchase lines of 2019, all columns unchanged."""
    return extract.year_filter(_purchases(spark, src), YEAR)


def customer_sample_job(spark, src):
    """Sampled customers of 2019 (5%, seed 42) with their line counts."""
    return extract.sampled_customer_lines(_year(spark, src), FRACTION, SEED)


def raw_extract_job(spark, src):
    """One year of purchases restricted to a seeded 5% sample of whole customers."""
    year = extract.year_filter(_purchases(spark, src), YEAR)
    return extract.customer_sample(year, FRACTION, SEED).select(
        "t_dat", "customer_id", "article_id", "price", "sales_channel_id")


def purchase_line_validation_job(spark, src):
    """Validate every purchase line; rejected lines (with reason) go to a quarantine table
    and passing lines to a clean table.  Returns the quarantine table."""
    checked = validate_lines(_purchases(spark, src), _shoppers(spark, src), _articles(spark, src))
    out = fresh_dir(spark, "validation")
    # The lines are looked up once and then split by a filter: writing both tables at once would
    # sort each task's lines, and one customer may hold a tenth of all.
    checked = _staged(checked, "checked-lines")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/clean")
    rejected = checked.where(F.col("reason").isNotNull())
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")


def quarantine_summary_job(spark, src):
    """Rejected purchase lines per validation reason and sale month (null when the date is
    missing): where the feed's data-quality problems sit over time."""
    checked = validate_lines(_purchases(spark, src), _shoppers(spark, src), _articles(spark, src))
    return (checked.where(F.col("reason").isNotNull())
            .groupBy("reason", F.trunc("t_dat", "month").alias("sales_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"))
            .orderBy("reason", F.asc_nulls_first("sales_month")))


def customer_file_duplicates_job(spark, src):
    return duplicate_customer_rows(_shoppers(spark, src), tables.read_shopper_updates(spark, src))


def landing_file_selection_job(spark, src):
    return select_files(tables.read_landing_lines(spark, src), "transactions").orderBy("folder")


def csv_landing_extract_job(spark, src):
    """Parse the delivered purchase files; unreadable lines are written to quarantine."""
    good, bad = parse_lines(tables.read_landing_lines(spark, src))
    out = fresh_dir(spark, "landing")
    bad.write.parquet(f"{out}/quarantine")
    good.write.parquet(f"{out}/purchases")
    return spark.read.schema(good.schema).parquet(f"{out}/purchases")


# ------------------------------------------------------------------ dimension builds
def dim_channel_build_job(spark, src):
    return insert_if_absent(None, build_dim_channel(validated_batch(spark, src)), "sales_channel_id", "channel_sk") \
        .select("channel_sk", "sales_channel_id")


def dim_date_build_job(spark, src):
    return build_dim_date(validated_batch(spark, src))


def dim_customer_build_job(spark, src):
    return build_dim_customer(validated_batch(spark, src), _shoppers(spark, src))


def dim_article_build_job(spark, src):
    return build_dim_article(validated_batch(spark, src), _articles(spark, src))


def surrogate_key_assign_job(spark, src):
    """Keys for the 2020 buyers given the customer dimension after the 2019 load."""
    wh, _ = year_warehouse(spark, src)
    incoming = build_dim_customer(validated_batch(spark, src, NEXT_YEAR), _shoppers(spark, src))
    existing = wh.dimension("dim_customer").select("customer_id_nk", "customer_sk")
    return assign_keys(existing, incoming, "customer_id_nk", "customer_sk")


def fact_sales_build_job(spark, src):
    """Facts of the validated 2019 batch against the dimensions after its upserts."""
    wh, _ = year_warehouse(spark, src)
    facts = build_facts(validated_batch(spark, src), wh.dimension("dim_customer"),
                        wh.dimension("dim_article"), wh.dimension("dim_channel"))
    return facts.select("sale_id", "date_sk", F.col("customer_id").alias("customer_id_nk"), "article_id_nk",
                        "sales_channel_id", F.col("price").cast(PRICE_TYPE).alias("price"))


# ------------------------------------------------------------------ loads
def _fresh_warehouse(spark, purpose: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, purpose))


def replace_fact_days_job(spark, src):
    """Stored 2019 facts, then a second batch of the lines received from December on
    replaces the stored facts of its days."""
    wh = _fresh_warehouse(spark, "replace-days")
    year = _year(spark, src)
    load_batch(wh, year, _shoppers(spark, src), _articles(spark, src), load_id="y2019")
    late = year.where(F.col("received_at") >= F.lit(REPLACE_FROM))
    load_batch(wh, late, _shoppers(spark, src), _articles(spark, src), load_id="y2019-december")
    return stored_facts(wh, with_sale_id=False).select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).cast("int").alias("date_sk"),
        "customer_id_nk", "article_id_nk", "sales_channel_id", "price")


def star_schema_load_job(spark, src, wh: Warehouse | None = None):
    """The strict load of 2019 with a 5% customer sample, into ``wh`` or an empty warehouse.
    Raises ``LoadRejected`` when a line breaks a rule; the warehouse then stays as it was."""
    wh = wh or _fresh_warehouse(spark, "strict-load")
    load_batch(wh, _year(spark, src), _shoppers(spark, src), _articles(spark, src),
               load_id="y2019", fraction=FRACTION, seed=SEED, quarantine=False)
    return stored_facts(wh)


def validated_star_load_job(spark, src):
    """The validated load of 2019 with a 5% customer sample."""
    wh = _fresh_warehouse(spark, "validated-load")
    load_batch(wh, _year(spark, src), _shoppers(spark, src), _articles(spark, src),
               load_id="y2019", fraction=FRACTION, seed=SEED)
    return stored_facts(wh)


def csv_delivery_star_load_job(spark, src):
    """The validated load of all purchase files delivered as CSV, whatever their year.
    Unreadable lines go to a quarantine table with file, line number and reason."""
    wh = _fresh_warehouse(spark, "csv-load")
    load_delivered_files(wh, tables.read_landing_lines(spark, src), _shoppers(spark, src), _articles(spark, src))
    return stored_facts(wh, with_sale_id=False)


def load_delivered_files(wh: Warehouse, lines: DataFrame, shoppers: DataFrame, articles: DataFrame) -> LoadResult:
    """Load delivered CSV text lines into ``wh``.  The load reads its input several times, so the
    parsed lines are stored first and no text is parsed again."""
    good, bad = parse_lines(lines)
    bad.write.parquet(wh.path("unreadable_lines"))
    good.write.parquet(wh.path("delivered_lines"))
    parsed = wh.spark.read.schema(good.schema).parquet(wh.path("delivered_lines"))
    return load_batch(wh, parsed.where(F.col("t_dat").isNotNull()), shoppers, articles, load_id="delivered")


def _two_batches(spark, src):
    year = _year(spark, src)
    return (year.where(F.col("received_at") < F.lit(LATE_CUTOFF)),
            year.where(F.col("received_at") >= F.lit(LATE_CUTOFF)))


def incremental_star_load_job(spark, src):
    """Two loads split by arrival time; the second replaces whole stored days."""
    wh = _fresh_warehouse(spark, "incremental")
    first, second = _two_batches(spark, src)
    load_batch(wh, first, _shoppers(spark, src), _articles(spark, src), load_id="batch1")
    load_batch(wh, second, _shoppers(spark, src), _articles(spark, src), load_id="batch2")
    return stored_facts(wh)


def late_line_day_rebuild_job(spark, src):
    """Two loads split by arrival time; each touched day is rebuilt from every line
    received so far, so late lines add to their day."""
    wh = _fresh_warehouse(spark, "day-rebuild")
    first, second = _two_batches(spark, src)
    for load_id, lines in (("batch1", first), ("batch2", second)):
        load_batch(wh, lines, _shoppers(spark, src), _articles(spark, src), load_id=load_id,
                   keep_received=True, rebuild_touched_days=True)
    return stored_facts(wh)


def load_restart_after_stop_job(spark, src):
    """A load stopped after its dimension writes is rerun; the result equals one load."""
    wh = _fresh_warehouse(spark, "restart")
    args = (wh, _year(spark, src), _shoppers(spark, src), _articles(spark, src))
    try:
        load_batch(*args, load_id="y2019", stop_after="dimensions")
    except LoadStopped as stop:
        log.info("first run stopped: %s", stop)
    load_batch(*args, load_id="y2019")
    return stored_facts(wh)


def _years(spark, src) -> tuple[int, ...]:
    """The years that the log has lines of."""
    years = _purchases(spark, src).select(F.year("t_dat").alias("y")).where("y is not null").distinct().orderBy("y")
    return tuple(year for (year,) in years.collect())


def full_history_load_job(spark, src):
    """One validated load per year of the log, in date order, into one warehouse."""
    wh = _fresh_warehouse(spark, "history")
    for year in _years(spark, src):
        load_batch(wh, _year(spark, src, year), _shoppers(spark, src), _articles(spark, src), load_id=f"y{year}")
    star = Star.from_warehouse(wh)
    return (star.fact.join(star.dim_date.select("date_sk", "full_date"), "date_sk")
            .join(star.dim_customer.select("customer_sk", "customer_id_nk", "generation_cohort"), "customer_sk")
            .join(star.dim_article.select("article_sk", "article_id_nk"), "article_sk")
            .join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk")
            # Files store a repeated long id once if its rows are neighbours.
            .sortWithinPartitions("customer_sk")
            .select("full_date", "customer_id_nk", "article_id_nk", "sales_channel_id", "price", "generation_cohort"))


def daily_replay_load_job(spark, src):
    """Final facts of replaying 2019 as nightly deliveries (one per arrival day)."""
    return replay.replayed_facts(_year(spark, src), _shoppers(spark, src), _articles(spark, src))


def replay_loss_by_day_job(spark, src):
    """Lines and revenue that each sale date of 2019 lost to nightly replacement."""
    return replay.replay_losses(_year(spark, src), _shoppers(spark, src), _articles(spark, src))


def customer_updates_upsert_job(spark, src):
    """Weekly customer-attribute deliveries applied type-1 to the 2019 customer dimension."""
    wh, _ = year_warehouse(spark, src)
    return apply_customer_updates(wh.dimension("dim_customer"), tables.read_shopper_updates(spark, src))


# ------------------------------------------------------------------ audits
def row_reconciliation_job(spark, src):
    """Post-load count check of the validated 2019 load into an empty warehouse."""
    _, result = year_warehouse(spark, src)
    row = [(result.batch_rows, result.stored_facts, result.dropped_in_lookup, result.status)]
    return spark.createDataFrame(row, "batch_rows bigint, stored_facts bigint, dropped_in_lookup bigint, status string")


def column_domain_audit_job(spark, src):
    """Column rules on the tables the strict 2019 load would write, before writing."""
    wh = _fresh_warehouse(spark, "candidates")
    batch = _year(spark, src)
    dims = merged_dimensions(wh, batch, _shoppers(spark, src), _articles(spark, src), check=False)
    facts = build_facts(batch, dims["dim_customer"], dims["dim_article"], dims["dim_channel"])
    return audits.column_domains({**dims, "fact_sales": facts}).orderBy("table_name", "column_name", "rule")


def lookup_loss_report_job(spark, src):
    """Validated 2019 lines that drop when fact keys are looked up, by reason."""
    wh, _ = year_warehouse(spark, src)
    lost = lookup_losses(validated_batch(spark, src), wh.dimension("dim_customer"),
                         wh.dimension("dim_article"), wh.dimension("dim_channel"))
    return (lost.where(F.col("drop_reason").isNotNull())
            .groupBy(F.col("drop_reason").alias("reason"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum(F.col("price").cast(PRICE_TYPE)).cast(MONEY_SUM_TYPE).alias("revenue"))
            .orderBy("reason"))


def warehouse_health_job(spark, src):
    """Every key, foreign-key, orphan and domain rule checked on the stored standard star."""
    wh = standard_warehouse(spark, src)
    return audits.warehouse_health({name: wh.table(name) for name in
                                    ("dim_customer", "dim_article", "dim_date", "dim_channel", "fact_sales")})


def star_audit_inputs(spark, src) -> dict[str, DataFrame]:
    """The tables of the validated 2019 star, for audits."""
    wh, _ = year_warehouse(spark, src)
    return {name: wh.table(name) for name in ("dim_customer", "dim_article", "dim_date", "dim_channel", "fact_sales")}


# ------------------------------------------------------------------ reports
def monthly_growth_job(spark, src):
    return reports.monthly_growth(standard_star(spark, src))


def product_performance_job(spark, src):
    return reports.product_performance(standard_star(spark, src))


def catalogue_cleanup_job(spark, src):
    return reports.catalogue_cleanup(standard_star(spark, src).dim_article)


def top_products_by_cohort_job(spark, src):
    return reports.top_products_by_cohort(standard_star(spark, src))


def ytd_revenue_by_channel_job(spark, src):
    return reports.ytd_revenue_by_channel(standard_star(spark, src))


def kpi_summary_job(spark, src):
    return dashboard.kpi_summary(standard_star(spark, src))


def tone_breakdown_job(spark, src):
    return dashboard.tone_breakdown(standard_star(spark, src))


def sliced_monthly_growth_job(spark, src):
    return dashboard.sliced_monthly_growth(standard_star(spark, src))


def sliced_ytd_revenue_job(spark, src):
    return dashboard.sliced_ytd_revenue(standard_star(spark, src))


def sliced_kpis_job(spark, src):
    return dashboard.sliced_kpis(standard_star(spark, src))


def sliced_top_products_job(spark, src):
    return dashboard.sliced_top_products(standard_star(spark, src))


def kpis_by_month_and_cohort_job(spark, src):
    return dashboard.kpis_by_month_and_cohort(standard_star(spark, src))


def tone_breakdown_by_cohort_job(spark, src):
    return dashboard.tone_breakdown_by_cohort(standard_star(spark, src))


def sales_star_view_job(spark, src):
    return sales_star_view(standard_star(spark, src))


def department_revenue_job(spark, src):
    return reports.department_revenue(standard_star(spark, src))


def quarterly_revenue_by_cohort_job(spark, src):
    return reports.quarterly_revenue_by_cohort(standard_star(spark, src))


def product_type_monthly_growth_job(spark, src):
    return reports.product_type_monthly_growth(standard_star(spark, src))


def customer_purchase_summary_job(spark, src):
    return reports.customer_purchase_summary(standard_star(spark, src))


def history_star(spark: SparkSession, src: str) -> Star:
    """The star holding every year of the log."""
    return Star.from_warehouse(_built_warehouse(spark, src, _years(spark, src))[0])


def customer_value_scores_job(spark, src):
    """Recency, frequency and revenue scores of every customer, to pick campaign groups."""
    return loyalty.customer_value_scores(history_star(spark, src))


def first_purchase_retention_job(spark, src):
    """How many new customers still buy in later months, and for how much."""
    return loyalty.first_purchase_retention(history_star(spark, src))


def customer_history_sales_job(spark, src):
    """Every version of each customer's attributes, with the sales made while it held.  The
    versions and the conflicting rows of deliveries are stored as tables."""
    star, out = history_star(spark, src), fresh_dir(spark, "customer-history")
    usable, conflicts = history.split_conflicts(tables.read_shopper_updates(spark, src))
    conflicts.write.parquet(f"{out}/quarantine")
    versions = history.customer_versions(star.dim_customer, usable)
    versions.write.parquet(f"{out}/versions")
    return history.sales_by_version(spark.read.schema(versions.schema).parquet(f"{out}/versions"), star)


def rolling_active_customers_job(spark, src):
    """Active customers per generation over the last week, four weeks and year, for every day."""
    return activity.rolling_active_customers(_staged(activity.activity_summary(history_star(spark, src)), "activity-summary"))


def trending_articles_job(spark, src):
    """Best-selling articles of the last four weeks for every day, from stored daily summaries."""
    star = history_star(spark, src)
    return best_sellers.trending_articles(_staged(best_sellers.best_seller_summary(star), "best-sellers"), star.dim_article)


def garment_price_bands_job(spark, src):
    """Usual price range per garment type over the last twelve months, from stored monthly summaries."""
    return price_bands.rolling_price_bands(_staged(price_bands.price_summary(history_star(spark, src)), "price-summary"))


def spend_weighted_sample_job(spark, src):
    """Customers of one year sampled by spend, each with the revenue it stands for."""
    return spend_weighted_sample(_staged(customer_spend(_year(spark, src)), "customer-spend"), FRACTION, SEED)


def feed_drift_by_month_job(spark, src):
    """Columns of the purchase feed whose values changed in kind from one month to the next."""
    return drift.drift_by_month(_staged(drift.value_counts(_purchases(spark, src), _articles(spark, src)), "value-counts"))


def arrived_sales(spark: SparkSession, src: str) -> DataFrame:
    """The sales of every year summed by customer, date and arrival day, with today's cohorts.
    ``customer_id`` is the short surrogate key as text, since the report stores the buyers of each month."""
    valid, _ = split_valid(_purchases(spark, src).where(F.col("t_dat").isNotNull()))
    days = (valid.join(_articles(spark, src).select("article_id"), "article_id", "left_semi")
            .groupBy(*id_hashes("customer_id"), "t_dat", replay.delivery_day().alias("arrival_day")).agg(F.sum(to_price("price")).alias("price")))
    cohorts = history_star(spark, src).dim_customer.select(*id_hashes("customer_id_nk"), F.col("customer_sk").cast("string").alias("customer_id"), "generation_cohort")
    return days.join(cohorts, ID_HASHES).drop(*ID_HASHES)


def growth_report_revisions_job(spark, src):
    """Every figure of the monthly growth report as the deliveries of each arrival day changed it.
    Each call of ``publish`` catches up with the days of one year."""
    report, sales = GrowthReport(spark, fresh_dir(spark, "growth-report")), _staged(arrived_sales(spark, src), "arrived-sales")
    for year in [r[0] for r in sales.select(F.year("arrival_day")).distinct().orderBy(F.year("arrival_day")).collect()]:
        report.publish(sales, until=dt.date(year, 12, 31))
    return report.revisions().select("published_on", "sales_month", "generation_cohort", "active_customers", "revenue",
                                     "previous_revenue", "growth_pct", "revenue_change")


def _staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for plans that read it repeatedly."""
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def basket_report_job(spark, src):
    """Average value and size of baskets by month, generation and channel."""
    found = baskets.priced_baskets(tables.read_receipts(spark, src), tables.read_receipt_lines(spark, src))
    return baskets.basket_report(_staged(found, "priced-baskets"), _shoppers(spark, src))


def product_types_bought_together_job(spark, src):
    """Garment types that each generation buys together more often than chance."""
    found = baskets.typed_baskets(tables.read_receipts(spark, src), tables.read_receipt_lines(spark, src), _articles(spark, src))
    return baskets.types_bought_together(_staged(found, "typed-baskets"), _shoppers(spark, src))


def monthly_channel_activity_job(spark, src):
    return reports.monthly_channel_activity(standard_star(spark, src))


def season_revenue_by_cohort_job(spark, src):
    return reports.season_revenue_by_cohort(standard_star(spark, src))


def top_products_by_volume_job(spark, src):
    return reports.top_products_by_volume(standard_star(spark, src))


def channel_share_by_cohort_month_job(spark, src):
    return reports.channel_share_by_cohort_month(standard_star(spark, src))


def monthly_retention_rate_job(spark, src):
    return reports.monthly_retention_rate(standard_star(spark, src))


def growth_extremes_by_cohort_job(spark, src):
    return reports.growth_extremes_by_cohort(reports.monthly_growth(standard_star(spark, src)))


def group_revenue_by_cohort_channel_job(spark, src):
    return reports.group_revenue_by_cohort_channel(standard_star(spark, src))


def new_vs_returning_customers_job(spark, src):
    return reports.new_vs_returning_customers(standard_star(spark, src))


def cohort_shift_after_updates_job(spark, src):
    """How customer-attribute deliveries move past revenue between cohorts."""
    star = standard_star(spark, src)
    updated = customer_updates_upsert_job(spark, src)
    return reports.cohort_shift(star, updated)


def approx_monthly_active_customers_job(spark, src):
    return approx.approx_monthly_active_customers(standard_star(spark, src))


def approx_median_age_fill_job(spark, src):
    return approx.approx_median_age_dim_customer(validated_batch(spark, src), _shoppers(spark, src))


def approx_product_type_ranking_job(spark, src):
    return approx.approx_product_type_ranking(standard_star(spark, src))


def datasets_root(spark, src: str, kind: str) -> str:
    """Stable folder of the datasets published from ``src``, so a rerun replaces them."""
    return f"{checkpoint_root(spark)}/datasets/{kind}-{hashlib.md5(src.encode()).hexdigest()[:12]}"


def report_refresh_job(spark, src):
    """Publish the five analysis reports as datasets; returns rows written per report."""
    return publish.refresh_reports(standard_star(spark, src), datasets_root(spark, src, "reports"))


def dashboard_refresh_job(spark, src):
    """Publish the dashboard's import datasets; returns rows written per dataset."""
    return publish.refresh_dashboard(standard_star(spark, src), datasets_root(spark, src, "dashboard"))
