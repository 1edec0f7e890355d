"""Routine refreshes: newly arrived source rows brought into every stored table of the warehouse.

The first refresh after a build stores, beside the published tables, what later ones look up: the sessions,
orders and pageviews, and a ledger with one row per order item, its order's attributes and its first refund.
Rows that refer to something that hasn't arrived yet wait: pageviews for their session, refunds for their item,
items for their order.

Every table is kept by month. A refresh works out which rows changed, writes only the months they lie in and
publishes all tables together. Rows that were stored before are recognised by their ids, so repeating a load
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators import quality
from shopstar.operators.keys import next_key
from shopstar.plans import warehouse
from shopstar.plans.build import KEYS, MONTH_PARTITIONED, PUBLISHED, KeyCheckError
from shopstar.session import ensure_checkpoint_dir
from shopstar.sources.store import MONTH, NO_MONTH, Part, Warehouse, by_month, new_run_id

#: The date column by which each table is kept in months.
MONTH_OF = {
    **MONTH_PARTITIONED,
    "dim_landing_page": "created_at",
    "stored_sessions": "created_at",
    "stored_orders": "created_at",
    "stored_pageviews": "created_at",
    "stored_refunds": "created_at",
    "item_ledger": "ordered_at",
}
ITEM = ["order_item_id", "order_id", "product_id", "price_usd", "cogs_usd"]
TOTALS = {"fact_purchased_items": "price_usd", "fact_refunded_items": "price_usd", "fact_sales": "revenue", "fact_returns": "lost_revenue"}


def _month(column: str) -> F.Column:
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit(NO_MONTH))


def _ledger_rows(items: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order item; the columns of its order are NULL while that is missing."""
    attributes = orders.select("order_id", F.lit(True).alias("has_order"), F.col("created_at").alias("ordered_at"), "user_id", "website_session_id")
    rows = items.select(*ITEM)
    rows = rows.join(attributes, "order_id", "left").join(warehouse.first_refunds(refunds), "order_item_id", "left")
    return rows.withColumn("has_order", F.coalesce("has_order", F.lit(False)))


def _as_sources(ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Items, orders and first refunds as the fact builders take them."""
    known = ledger.where("has_order")
    orders = known.select("order_id", F.col("ordered_at").alias("created_at"), "user_id", "website_session_id").distinct()
    refunds = known.where(F.col("refunded_at").isNotNull()).select("order_item_id", F.col("refunded_at").alias("created_at"))
    return known.select(*ITEM), orders, refunds


class Refresh:
    """One run over a warehouse: collects new versions of parts and publishes them at the end."""

    def __init__(self, wh: Warehouse, run_id: str):
        self.wh, self.run = wh, run_id
        self.parts: dict[str, list[Part]] = {}
        for part in wh.parts():
            self.parts.setdefault(part.table_name, []).append(part)
        ensure_checkpoint_dir(wh.spark)

    def table(self, name: str, months: set[str] | None = None) -> DataFrame:
        """The table as this run has it so far."""
        return self.wh.read_parts([p if months is None or p.month in months else p._replace(n_rows=0) for p in self.parts[name]])

    def store(self, name: str, df: DataFrame, months: set[str] | None = None) -> None:
        """Write a whole table, or the given months of one, in a new version; a month without rows goes."""
        monthly = name in MONTH_OF
        df = by_month(df, MONTH_OF[name]) if monthly else df
        self.wh.write_version(df, name, self.run, [MONTH] if monthly else None)
        new = self.wh.parts_of(self.run, name, df, self.run, monthly)
        kept = [p for p in self.parts.get(name, []) if months is not None and p.month and p.month not in months]
        self.parts[name] = [*kept, *(p for p in new if p.month or not kept)]

    def merge(self, name: str, rows: DataFrame, key: str | None = None, also: set[str] | None = None) -> set[str]:
        """Add rows, which must be stored themselves; with ``key`` they replace those with the same one. Returns the months written.

        ``also`` names months that replaced rows leave.
        """
        months = {r[0] for r in rows.select(_month(MONTH_OF[name])).distinct().collect()} | (also or set())
        if months:
            old = self.table(name, months)
            old = old.join(rows.select(key), key, "left_anti").select(*rows.columns) if key else old
            self.store(name, old.unionByName(rows), months)
        return months

    def unseen(self, rows: DataFrame, name: str, key: str) -> DataFrame:
        """The rows whose id isn't stored in their own month yet, so that only those months are read."""
        months = {r[0] for r in rows.select(_month("created_at")).distinct().collect()}
        return rows.join(self.table(name, months).select(key), key, "left_anti").select(*rows.columns)


def _start(refresh: Refresh) -> None:
    """Store what refreshes look up, from the tables that the published build landed and repaired."""
    wh, built = refresh.wh, refresh.parts["dim_user"][0].version
    landed = {n: wh.read_version(f"landed_{n}", built) for n in ("website_sessions", "shop_orders", "order_items", "order_item_refunds", "website_pageviews")}
    orders = wh.read_version("repaired_shop_orders", built)
    own = landed["shop_orders"].where(F.col("website_session_id").isNotNull()).select("order_id", F.lit(True).alias("own_session"))
    orders = orders.join(own, "order_id", "left").withColumn("own_session", F.coalesce("own_session", F.lit(False)))
    pageviews, session = landed["website_pageviews"], "website_session_id"
    refresh.store("stored_sessions", landed["website_sessions"])
    refresh.store("stored_orders", orders)
    refresh.store("stored_pageviews", wh.read_version("repaired_website_pageviews", built))
    refresh.store("stored_refunds", landed["order_item_refunds"])
    refresh.store("waiting_pageviews", pageviews.join(quality.orphan_keys(pageviews, landed["website_sessions"], session).select(session), session, "left_semi").select(*pageviews.columns))
    refresh.store("waiting_refunds", landed["order_item_refunds"].join(landed["order_items"], "order_item_id", "left_anti").select(*landed["order_item_refunds"].columns))
    refresh.store("item_ledger", _ledger_rows(landed["order_items"], orders, landed["order_item_refunds"]))
    # The landing pages were built in one piece; from now on they are kept by month.
    refresh.store("dim_landing_page", refresh.table("dim_landing_page"))


def _pageviews(refresh: Refresh, arrived: DataFrame) -> None:
    """Accept pageviews whose session exists or is NULL; keep the others aside."""
    key, waiting = "website_session_id", refresh.table("waiting_pageviews")
    fresh = refresh.unseen(arrived, "stored_pageviews", "website_pageview_id").join(waiting, "website_pageview_id", "left_anti").select(*waiting.columns)
    candidates = waiting.unionByName(fresh).checkpoint()
    orphans = quality.orphan_keys(candidates, refresh.table("stored_sessions"), key).select(key).checkpoint()
    accepted = quality.without_keys(candidates, orphans, key).checkpoint()
    if not accepted.isEmpty():
        refresh.merge("stored_pageviews", accepted)
        start = next_key(refresh.table("dim_landing_page"), "landing_page_id")
        refresh.merge("dim_landing_page", warehouse.dim_landing_page(accepted, start=start).checkpoint())
    refresh.store("waiting_pageviews", candidates.join(orphans, key, "left_semi").select(*waiting.columns))


def _orders(refresh: Refresh, arrived: DataFrame) -> DataFrame:
    """Store new orders, and old ones whose missing session can now be filled or changes; return these rows."""
    new = refresh.unseen(arrived, "stored_orders", "order_id")
    new = new.withColumn("own_session", F.col("website_session_id").isNotNull()).withColumn("before", F.lit(None).cast("long")).withColumn("is_new", F.lit(True))
    open_orders = refresh.table("stored_orders").where(~F.col("own_session"))
    open_orders = open_orders.withColumn("before", F.col("website_session_id")).withColumn("is_new", F.lit(False))
    open_orders = open_orders.withColumn("website_session_id", F.lit(None).cast("long"))
    filled = quality.backfill_session_id(new.unionByName(open_orders), refresh.table("stored_sessions"))
    changed = filled.where(F.col("is_new") | ~F.col("before").eqNullSafe(F.col("website_session_id")))
    changed = changed.drop("before", "is_new").checkpoint()
    refresh.merge("stored_orders", changed, "order_id")
    return changed


def _items(refresh: Refresh, orders: DataFrame, arrived: DataFrame, arrived_refunds: DataFrame) -> None:
    """Bring the ledger up to date with changed orders, new items and refunds, and then the facts of its changed months."""
    ledger = refresh.table("item_ledger")
    new_refunds = refresh.unseen(arrived_refunds, "stored_refunds", "order_item_refund_id").checkpoint()
    refresh.merge("stored_refunds", new_refunds)
    due = refresh.table("waiting_refunds").unionByName(new_refunds).checkpoint()

    old = ledger.join(orders.select("order_id"), "order_id", "left_semi").unionByName(ledger.join(due.select("order_item_id"), "order_item_id", "left_semi").select(*ledger.columns))
    old = old.dropDuplicates(["order_item_id"]).checkpoint()
    new = arrived.join(ledger.select("order_item_id"), "order_item_id", "left_anti")
    base = old.select(*ITEM).unionByName(new.select(*ITEM))
    refunds = due.select("order_item_id", "created_at").unionByName(
        old.where(F.col("refunded_at").isNotNull()).select("order_item_id", F.col("refunded_at").alias("created_at"))
    )
    rows = _ledger_rows(base, refresh.table("stored_orders"), refunds).select(*ledger.columns).checkpoint()

    left = {r[0] for r in old.select(_month("ordered_at")).distinct().collect()}
    months = refresh.merge("item_ledger", rows, "order_item_id", left)
    if not months:
        return
    items, bought, refunded = _as_sources(refresh.table("item_ledger", months))
    refresh.store("fact_purchased_items", warehouse.fact_purchased_items(items, bought), months)
    refresh.store("fact_sales", warehouse.fact_sales(items, bought, refunded), months)

    returned = {r[0] for r in old.unionByName(rows).where(F.col("refunded_at").isNotNull()).select(_month("refunded_at")).distinct().collect()}
    if returned:
        in_months = refresh.table("item_ledger").where(F.col("refunded_at").isNotNull() & _month("refunded_at").isin(*returned))
        items, bought, refunded = _as_sources(in_months)
        refresh.store("fact_returns", warehouse.fact_returns(refunded, items, bought), returned)
    start = next_key(refresh.table("fact_refunded_items"), "return_id")
    matched = warehouse.fact_refunded_items(due, rows, start=start).checkpoint()
    refresh.merge("fact_refunded_items", matched)
    refresh.store("waiting_refunds", due.join(rows, "order_item_id", "left_anti").select(*due.columns))


def _check(refresh: Refresh) -> None:
    """The keys of all months written in this run, and the law that every item of an order is either sold or returned."""
    broken = []
    for name in PUBLISHED:
        written = [p for p in refresh.parts[name] if p.version == refresh.run]
        if written:
            counted = refresh.wh.read_parts(written).groupBy(*KEYS[name]).count()
            if not counted.where(F.col("count") > 1).isEmpty():
                broken.append(name)
    sums = [refresh.table(t).agg(F.coalesce(F.sum(c), F.lit(0))).first()[0] for t, c in list(TOTALS.items())[2:]]
    ordered = refresh.table("item_ledger").where("has_order").agg(F.coalesce(F.sum("price_usd"), F.lit(0))).first()[0]
    if sum(sums) != ordered:
        broken.append("fact_sales + fact_returns revenue")
    if broken:
        raise KeyCheckError(f"key checks failed for {broken}; nothing published")


def refresh_warehouse(arrived: dict[str, DataFrame], wh: Warehouse, run_id: str | None = None) -> None:
    """Bring a warehouse that ``build_warehouse`` published up to date with newly arrived source rows.

    ``arrived`` maps source names to new rows; sources without any can be left out. Afterwards every
    published table is what a build over all rows gives, except that generated ids continue instead of
    being dealt anew. Readers see either all of a refresh or nothing.
    """
    refresh = Refresh(wh, run_id or new_run_id())
    if "item_ledger" not in refresh.parts:
        first = Refresh(wh, f"{refresh.run}-0")
        _start(first)
        wh.publish_parts(first.run, [p for parts in first.parts.values() for p in parts])
        refresh = Refresh(wh, f"{refresh.run}-1")
    sources = {name: refresh.table(f"stored_{kind}").limit(0) for name, kind in [("website_sessions", "sessions"), ("website_pageviews", "pageviews"), ("order_item_refunds", "refunds")]}
    sources |= {"shop_orders": refresh.table("stored_orders").drop("own_session").limit(0)}
    sources |= arrived

    refresh.merge("stored_sessions", refresh.unseen(sources["website_sessions"], "stored_sessions", "website_session_id").checkpoint())
    for name, dim, make in (("products", "dim_product", warehouse.dim_product), ("users", "dim_user", warehouse.dim_user)):
        if name in arrived:
            rows = make(arrived[name]).join(refresh.table(dim), KEYS[dim], "left_anti").checkpoint()
            if not rows.isEmpty():
                refresh.store(dim, refresh.table(dim).unionByName(rows))
    _pageviews(refresh, sources["website_pageviews"])
    orders = _orders(refresh, sources["shop_orders"])
    refresh.store("dim_date", warehouse.append_new_keys(refresh.table("dim_date"), warehouse.dim_date(orders), KEYS["dim_date"]))
    items = arrived.get("order_items", refresh.table("item_ledger").limit(0))
    _items(refresh, orders, items, sources["order_item_refunds"])
    _check(refresh)
    wh.publish_parts(refresh.run, [p for parts in refresh.parts.values() for p in parts])


def table_totals(wh: Warehouse) -> DataFrame:
    """(table_name, n_rows, total) of the published tables; total adds up a fact's money, and is NULL for dimensions."""
    counts = {r["table_name"]: r["n_rows"] for r in wh.manifest().collect()}
    tables, rows = wh.tables(), []
    for name in PUBLISHED:
        total = tables[name].agg(F.coalesce(F.sum(TOTALS[name]), F.lit(0))).first()[0] if name in TOTALS else None
        rows.append((name, counts[name], total))
    return wh.spark.createDataFrame(rows, "table_name string, n_rows long, total decimal(38,2)")
