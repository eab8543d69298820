"""The star-schema load: extract a batch, upsert the four dimensions, replace the
batch's days in the fact table, and audit, all or nothing.

Order of work (every step is a Spark job; nothing but counts reaches the driver):

1. optional quarantine of invalid lines (validated load) or strict checks (strict load);
2. customer sample (whole customers, by seed);
3. dimension rows of the batch; channel and date merged insert-if-absent, customer and
   article merged type-1; each merged dimension is written as a new, invisible version;
4. facts resolved against those dimensions and staged once;
5. audits on the staged tables: price domain, article orphans, key uniqueness, column
   domains.  Any error raises ``LoadRejected``;
6. facts by day, quarantined and received lines are written, still invisible;
7. one manifest makes all of it visible at once.  A failure at any earlier step removes what
   this load wrote and leaves every warehouse table as it was;
8. post-load row reconciliation (a warning never fails the load).
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import schemas
from retailstar.operators import audits
from retailstar.operators.dimensions import (
    DuplicateKeyError,
    batch_buyers,
    build_dim_article,
    build_dim_channel,
    build_dim_customer,
    build_dim_date,
    customer_dim_rows,
)
from retailstar.functions.money import to_price
from retailstar.operators.extract import customer_sample
from retailstar.operators.facts import LINE_ORDER, resolve_facts, stored_fact_columns, with_sale_ids
from retailstar.operators.joins import id_hashes, small_side
from retailstar.operators.merge import insert_if_absent, type1_upsert
from retailstar.operators.validation import split_valid
from retailstar.plans.warehouse import Warehouse
from retailstar.schemas import ARTICLE_ATTRIBUTES, PRICE_LIMIT

log = logging.getLogger(__name__)

CUSTOMER_ATTRIBUTES = ["age", "generation_cohort", "club_member_status", "fashion_news_frequency", "postal_code"]
RECEIVED_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
BUYER_COLUMNS = ["customer_id", "age", "club_member_status", "fashion_news_frequency", "postal_code"]
STAGED_FACT_COLUMNS = ["date_sk", "customer_sk", "article_sk", "channel_sk",
                       *LINE_ORDER, "sale_bucket", "t_dat"]
RECEIVED_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sales_channel_id", T.IntegerType()),
    T.StructField("part", T.StringType()),
    T.StructField("t_dat", T.DateType()),
])


class LoadRejected(RuntimeError):
    """The batch failed a check; nothing was written."""

    def __init__(self, message: str, findings: list | None = None):
        super().__init__(message)
        self.findings = findings or []


class LoadStopped(RuntimeError):
    """The load was asked to stop after a step (an operational drill); rerun to finish."""


@dataclass
class LoadResult:
    load_id: str
    batch_rows: int
    inserted_facts: int
    stored_facts: int
    quarantined: int
    status: str
    findings: list = field(default_factory=list)

    @property
    def dropped_in_lookup(self) -> int:
        return self.batch_rows - self.inserted_facts


def merged_dimensions(wh: Warehouse, batch: DataFrame, shoppers: DataFrame, articles: DataFrame,
                      customer_rows: DataFrame | None = None, check: bool = False) -> dict[str, DataFrame]:
    """The four dimensions as they would be after this batch's upserts.

    Repeated natural keys (a buyer twice in the customer file, an article twice in the
    catalogue) are not checked here: they surface as repeated keys of the merged tables,
    which the load audits before anything becomes visible.  ``check=True`` raises early.
    """
    try:
        customers = customer_rows if customer_rows is not None else build_dim_customer(batch, shoppers, check=check)
        return {
            "dim_channel": insert_if_absent(wh.dimension("dim_channel"), build_dim_channel(batch),
                                            "sales_channel_id", "channel_sk"),
            "dim_date": insert_if_absent(wh.dimension("dim_date"), build_dim_date(batch), "date_sk"),
            "dim_customer": type1_upsert(wh.dimension("dim_customer"), customers,
                                         "customer_id_nk", "customer_sk", CUSTOMER_ATTRIBUTES, check=check),
            "dim_article": type1_upsert(wh.dimension("dim_article"), build_dim_article(batch, articles),
                                        "article_id_nk", "article_sk", ARTICLE_ATTRIBUTES, check=check),
        }
    except DuplicateKeyError as err:
        raise LoadRejected(str(err)) from err


def _received_lines(wh: Warehouse, batch: DataFrame, load_id: str, cached: list) -> DataFrame:
    """Every line received so far (earlier loads plus this batch) on the batch's days.
    The small per-day table it caches is appended to ``cached`` for the caller to release."""
    stored = wh.side_table("received_lines", RECEIVED_SCHEMA, but=load_id)
    mine = batch.select(*RECEIVED_COLUMNS)
    if stored is None:
        return mine
    distinct_days = batch.select(F.col("t_dat")).distinct()
    days = small_side(distinct_days)
    cached.append(distinct_days)
    earlier = stored.join(days, "t_dat", "left_semi").select(*RECEIVED_COLUMNS)
    return earlier.unionByName(mine)


def load_batch(wh: Warehouse, lines: DataFrame, shoppers: DataFrame, articles: DataFrame, *,
               load_id: str | None = None, fraction: float = 1.0, seed: int = 42,
               quarantine: bool = True, keep_received: bool = False,
               rebuild_touched_days: bool = False, customer_rows: DataFrame | None = None,
               stop_after: str | None = None) -> LoadResult:
    """Load one batch of purchase lines into ``wh``.

    ``quarantine`` moves lines with a missing customer, price or channel, or a price
    outside [0, 10000), to the quarantine table; without it such lines fail the load.
    ``rebuild_touched_days`` rebuilds each day of the batch from every line received so
    far (kept when ``keep_received``), so late lines add to their day instead of
    replacing it.  ``customer_rows`` overrides the customer dimension rows of the batch.
    """
    spark = wh.spark
    load_id = load_id or uuid.uuid4().hex[:12]
    if quarantine:
        valid, rejected = split_valid(lines)
    else:
        valid, rejected = lines, None
    batch = customer_sample(valid, fraction, seed)
    if not quarantine and batch.where(F.col("sales_channel_id").isNull()).limit(1).count():
        raise LoadRejected("a sampled line has no sales channel")

    # New folders for every attempt: a crashed attempt's leftovers never block a rerun.
    folder = f"{load_id}-{uuid.uuid4().hex[:8]}"
    staging = wh.path("_staging", folder)
    versions: dict[str, str] = {}
    written = [staging]
    cached: list[DataFrame] = []
    published = False
    try:
        if customer_rows is None:
            # The buyers are looked for once; the median age and the merge then read their rows.
            buyers = batch_buyers(batch, shoppers).select(*BUYER_COLUMNS)
            buyers.write.mode("errorifexists").parquet(f"{staging}/buyers")
            customer_rows = customer_dim_rows(spark.read.schema(buyers.schema).parquet(f"{staging}/buyers"), check=False)
        dims = merged_dimensions(wh, batch, shoppers, articles, customer_rows)
        # The four dimension writes are independent Spark jobs: submit them together.
        failures = []
        with ThreadPoolExecutor(max_workers=len(dims)) as pool:
            futures = {table: pool.submit(wh.stage_dimension, table, df) for table, df in dims.items()}
        for table, future in futures.items():
            if future.exception() is None:
                versions[table] = future.result()
                written.append(wh.path(table, versions[table]))
            else:
                failures.append(future.exception())
        if failures:
            raise failures[0]
        stored_dims = {t: wh.read_staged(t, wh.path(t, v)) for t, v in versions.items()}
        if stop_after == "dimensions":
            raise LoadStopped("stopped after the dimension writes, before the fact writes")
        # Facts are resolved once and staged; sale ids are assigned when they are written,
        # so the range partitioning's sampling pass re-reads the staged files instead of
        # re-running the lookups.
        fact_lines = _received_lines(wh, batch, load_id, cached) if rebuild_touched_days else batch
        facts = resolve_facts(fact_lines, stored_dims["dim_customer"], stored_dims["dim_article"],
                              stored_dims["dim_channel"])
        facts.select(*STAGED_FACT_COLUMNS).write.mode("errorifexists").parquet(f"{staging}/fact_sales")
        staged = spark.read.parquet(f"{staging}/fact_sales")
        candidate = staged.withColumn("price", to_price("price_raw", wide=True))

        findings = _audit(candidate, stored_dims)
        if findings:
            raise LoadRejected(f"load {load_id} rejected: {findings}", findings)
        if stop_after == "staging":
            raise LoadStopped("stopped before commit")

        # Prices are made exact again after the shuffle by day, which needs the raw ones for its order.
        numbered = with_sale_ids(staged).withColumn("price", to_price("price_raw", wide=True))
        # The remaining writes and counts are independent jobs: run them together.
        q_obs = Observation(f"quarantine-{uuid.uuid4().hex}")
        tasks = {"facts": lambda: wh.stage_facts(folder, numbered.select(*stored_fact_columns())),
                 "days": lambda: candidate.groupBy("date_sk").count().collect(),
                 "batch_rows": batch.count}
        side = {}
        if rejected is not None:
            side["quarantine"] = (load_id, folder)
            tasks["quarantine"] = lambda: wh.stage_side(
                "quarantine", folder, rejected.observe(q_obs, F.count(F.lit(1)).alias("n")))
        if keep_received:
            side["received_lines"] = (load_id, folder)
            tasks["received"] = lambda: wh.stage_side(
                "received_lines", folder, batch.select(*RECEIVED_COLUMNS).repartition("t_dat", F.pmod(F.xxhash64("customer_id"), F.lit(4))),
                ["t_dat"])
        written += [wh.path("fact_sales", f"load={folder}"), *[wh.path(t, f"part={folder}") for t in side]]
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            futures = {name: pool.submit(task) for name, task in tasks.items()}
        results = {name: future.result() for name, future in futures.items()}
        wh.publish(versions, {str(r["date_sk"]): [folder, r["count"]] for r in results["days"]}, side)
        published = True
    finally:
        for where in written[:1] if published else written:
            wh.remove_staged(where)
        for df in cached:
            df.unpersist()

    batch_rows, inserted = results["batch_rows"], sum(r["count"] for r in results["days"])
    quarantined = int(q_obs.get["n"]) if rejected is not None else 0
    stored = sum(rows for _, rows in wh.manifest()["days"].values())
    status = "ok" if stored >= batch_rows else "warn"
    if status == "warn":
        log.warning("row reconciliation: %d stored facts, %d batch lines", stored, batch_rows)
    return LoadResult(load_id, batch_rows, inserted, stored, quarantined, status)


def _audit(candidate: DataFrame, dims: dict[str, DataFrame]) -> list:
    """Error-level findings on the staged tables (an empty list passes).

    One aggregation per table evaluates all of that table's rules at once: NOT NULL and
    length rules, and key uniqueness as ``count(key) > count(distinct key)``.  The fact
    rules are the price domain and article orphans (a left anti join).
    """
    parts = []
    for table, df in dims.items():
        checks = [(f"{table}.{c}.not_null", F.count_if(F.col(c).isNull())) for c in schemas.NOT_NULL_RULES.get(table, [])]
        checks += [(f"{table}.{c}.max_length", F.count_if(F.coalesce(F.length(F.col(c)) > n, F.lit(False))))
                   for c, n in schemas.MAX_LENGTH_RULES.get(table, {}).items()]
        checks += [(f"{t}.{c}.repeated", F.count(F.col(c)) - F.count_distinct(*(id_hashes(c) if c.endswith("_nk") else [c])))
                   for t, c in schemas.UNIQUE_KEYS if t == table]
        parts.append(df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
                     .select(F.explode(F.array(*[F.struct(F.lit(name).alias("finding"), F.col(f"c{i}").alias("n"))
                                                 for i, (name, _) in enumerate(checks)])).alias("r"))
                     .select("r.*"))
    price = candidate.agg(F.count_if(F.col("price_raw").isNull() | F.col("price").isNull()
                                     | (F.abs(F.col("price")) >= PRICE_LIMIT)).cast("long").alias("n")) \
        .select(F.lit("fact_sales.price.missing_or_out_of_range").alias("finding"), "n")
    orphans = audits.article_orphans(candidate, dims["dim_article"]).select(
        F.lit("fact_sales.article_sk.orphans").alias("finding"), F.col("violations").alias("n"))
    findings = parts[0]
    for part in parts[1:] + [price, orphans]:
        findings = findings.unionByName(part)
    return [tuple(r) for r in findings.where(F.col("n") > 0).collect()]
