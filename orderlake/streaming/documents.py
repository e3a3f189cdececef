"""Keep the order document store current from five streaming feeds.

The five feeds are unioned into one stream of (table, JSON row) envelopes,
so a single query with a single checkpoint sees every arrival. Each
micro-batch, in ``foreachBatch``:

1. lands its raw rows in one write under
   ``<landing>/batch=<id>/table=<t>/bucket=<b>``, bucketed by the hash of the
   row's key (a replayed batch overwrites its own folder, so a retry never
   duplicates rows). Every sixteen batches are folded into one such folder, and every
   sixteen of those into the next, so later batches list few folders;
2. finds the orders the batch can change: orders, lines and payments in the
   batch, orders of accounts in the batch and orders with lines of products
   in the batch;
3. rebuilds just those documents with the same code as the batch load, reading
   only the buckets that their orders, accounts and products fall in. A batch that
   is large next to everything landed before it, such as the first one, changes most
   orders: steps 2 and 3 then rebuild all documents, without looking for the changed ones;
4. upserts the rebuilt documents into the store by ``_id``;
5. optionally records signed KPI contributions, -1 for documents that left the
   store and +1 for those that came, so KPIs can be maintained without recounting.

Children that arrive before their order are kept in the landing tables and
attached when the order arrives. The final store equals a batch load of
everything received.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.money import MILLIS_PER_DAY, MONEY_DECIMAL, ms_between
from orderlake.operators.documents import build_documents, build_whole_documents
from orderlake.operators.kpis import _check_limit, report_table
from orderlake.plans.store_ops import BUCKET_ROWS, upsert_documents
from orderlake.schemas import RAW_SCHEMAS
from orderlake.session import checkpoint_root, empty_frame, literal_rows
from orderlake.sources.raw import conform
from orderlake.sources.store import COMPRESSION, current_partitions, current_version, read_partitions
from orderlake.streaming.feeds import FEED_SCHEMAS, run_available

TABLES = ("orders", "customers", "products", "order_items", "payments")
DELTA_SCHEMA = "kind string, dim string, n long, amount decimal(38,2)"

# Columns of the landing table: every feed's columns (feeds that share a
# column name give it the same type). Each micro-batch lands all its rows in
# one write, partitioned by feed.
BUCKETS = 32
FOLD = 16  # batches, or folds of them, that are folded into one folder
# A batch rebuilds all documents if at most this many times its rows landed before it.
# All such rebuilds together then read a small multiple of the rows landed in the end.
LARGE_BATCH = 2
# Landed twice: by its own key, and as a list of order ids by the key it refers to.
REFERENCES = {"orders": "orders_by_customer", "order_items": "orders_by_product"}
BUCKET_KEYS = {
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "orders_by_customer": "customer_id",
    "orders_by_product": "product_id",
}
LANDING_SCHEMA = StructType(
    list({f.name: f for table in TABLES for f in FEED_SCHEMAS[table].fields}.values())
)


def _envelopes(spark: SparkSession, paths: dict[str, str], fmt: str) -> DataFrame:
    stream = None
    for table in TABLES:
        reader = spark.readStream.schema(FEED_SCHEMAS[table])
        if fmt == "csv":
            reader = reader.option("header", True).option("escape", '"')
        rows = reader.format(fmt).load(paths[table]).select(
            F.lit(table).alias("table"), F.to_json(F.struct("*")).alias("row")
        )
        stream = rows if stream is None else stream.unionByName(rows)
    return stream


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _land(batch: DataFrame, path: str) -> None:
    """Write a micro-batch of envelopes under ``path``, by table and bucket."""
    copies = F.array("table")
    for table, reference in REFERENCES.items():
        copies = F.when(F.col("table") == table, F.array(F.lit(table), F.lit(reference))).otherwise(copies)
    key = F.lit(None).cast("string")
    for table, column in BUCKET_KEYS.items():
        key = F.when(F.col("table") == table, F.col(column)).otherwise(key)
    # A reference needs its keys only; the row's other values are landed once.
    own = ~F.col("table").isin(*REFERENCES.values())
    keys = set(BUCKET_KEYS.values())
    columns = [F.col(c) if c in keys else F.when(own, F.col(c)).alias(c) for c in LANDING_SCHEMA.fieldNames()]
    (
        batch.select(F.from_json("row", LANDING_SCHEMA).alias("r"), F.explode(copies).alias("table"))
        .select("r.*", "table")
        .select(*columns, "table")
        .withColumn("bucket", _bucket(key))
        # Gathers a bucket's rows into few files, and still splits a hot one.
        .hint("rebalance", "table", "bucket")
        .write.mode("overwrite")
        .partitionBy("table", "bucket")
        .parquet(path, compression=COMPRESSION)
    )


def _folded(batch: int) -> list[str]:
    """The folders that together hold the batches before ``batch``: the largest
    folds that are complete, then single batches."""
    folders, start, width = [], 0, 1
    while width * FOLD <= batch:
        width *= FOLD
    while start < batch:
        if start + width > batch:
            width //= FOLD
        else:
            folders.append(f"batch={start}" if width == 1 else f"batch={start}-{start + width - 1}")
            start += width
    return folders


def _fold(spark: SparkSession, landing: str, batch: int) -> None:
    """Write the folds that end just before ``batch``. The folders they replace stay,
    but are not read again."""
    width = FOLD
    while batch and batch % width == 0:
        start, part = batch - width, width // FOLD
        parts = [f"batch={at}" if part == 1 else f"batch={at}-{at + part - 1}" for at in range(start, batch, part)]
        rows = _read_landing(spark, landing, parts).drop("batch")
        (
            rows.hint("rebalance", "table", "bucket").write.mode("overwrite")
            .partitionBy("table", "bucket").parquet(f"{landing}/batch={start}-{batch - 1}", compression=COMPRESSION)
        )
        width *= FOLD


def _read_landing(spark: SparkSession, landing: str, folders: list[str]) -> DataFrame:
    paths = [f"{landing}/{folder}" for folder in folders]
    return spark.read.schema(LANDING_SCHEMA).option("basePath", landing).parquet(*paths)


def _landed(
    spark: SparkSession, landing: str, folders: list[str], table: str, buckets: set[int] | None = None
) -> DataFrame:
    """One feed's rows in the ``folders`` of ``landing``, scanned into the feed's
    declared schema; only those of ``buckets`` are read if they are given."""
    feed = {reference: name for name, reference in REFERENCES.items()}.get(table, table)
    try:
        rows = _read_landing(spark, landing, folders).where(F.col("table") == table)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(sorted(buckets)))
        rows = rows.select(*FEED_SCHEMAS[feed].fieldNames())
    except AnalysisException:
        rows = empty_frame(spark, FEED_SCHEMAS[feed])
    return conform(rows, RAW_SCHEMAS[feed])


def _buckets(**keys: DataFrame) -> dict[str, set[int]]:
    """The buckets that each named one-column frame of keys falls in: at most
    ``BUCKETS`` numbers per name, from one job."""
    found = None
    for name, frame in keys.items():
        part = frame.select(F.lit(name).alias("name"), _bucket(F.col(frame.columns[0])).alias("bucket"))
        found = part if found is None else found.unionByName(part)
    out: dict[str, set[int]] = {name: set() for name in keys}
    for row in found.distinct().collect():
        out[row["name"]].add(row["bucket"])
    return out


def document_contributions(docs: DataFrame, sign: int) -> DataFrame:
    """Signed KPI contributions of documents, one row per (kind, dim).

    Kinds: ``category`` (lines and revenue per category), ``state`` (lines
    and revenue per customer state), ``delay`` (orders and summed delay in
    ms), ``customer`` (documents per account id), ``payment`` (payments and
    value per type).
    """
    dec = "decimal(38,2)"

    def part(kind: str, dim: Column, amount: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), dim.alias("dim"), amount.cast(dec).alias("amount"))

    def revenue(line: Column) -> Column:
        return line["price"].cast(MONEY_DECIMAL) + line["freight_value"].cast(MONEY_DECIMAL)

    delivered, promised = F.col("order.delivered_customer_date"), F.col("order.estimated_delivery_date")
    delay = F.array(part("delay", F.lit(None).cast("string"), ms_between(promised, delivered)))
    parts = (
        F.transform("items", lambda i: part("category", i["product_category"], revenue(i))),
        F.transform("items", lambda i: part("state", F.col("customer.state"), revenue(i))),
        F.transform("payments", lambda p: part("payment", p["payment_type"], p["payment_value"].cast(MONEY_DECIMAL))),
        F.when(delivered.isNotNull() & promised.isNotNull(), delay),
        F.array(part("customer", F.col("customer.id"), F.lit(0))),
    )
    # One pass over the documents, so that they are joined and read once.
    rows = docs.select(F.explode(F.concat(*[F.coalesce(p, F.array()) for p in parts])).alias("p")).select("p.*")
    return rows.groupBy("kind", "dim").agg(
        (F.count(F.lit(1)) * sign).alias("n"), (F.coalesce(F.sum("amount"), F.lit(0)) * sign).cast(dec).alias("amount")
    )


def _affected_ids(spark: SparkSession, batch: dict[str, DataFrame], landing: str, folders: list[str]) -> DataFrame:
    """Ids of the orders that a batch can change."""
    customers, products = batch["customers"].select("customer_id"), batch["products"].select("product_id")
    touched = _buckets(customers=customers, products=products)
    by_customer = _landed(spark, landing, folders, "orders_by_customer", touched["customers"])
    by_product = _landed(spark, landing, folders, "orders_by_product", touched["products"])
    ids = (
        batch["orders"].select("order_id")
        .unionByName(batch["order_items"].select("order_id"))
        .unionByName(batch["payments"].select("order_id"))
        .unionByName(by_customer.join(customers, "customer_id", "left_semi").select("order_id"))
        .unionByName(by_product.join(products, "product_id", "left_semi").select("order_id"))
    )
    return ids.where(F.col("order_id").isNotNull()).distinct()


def _affected_rows(spark: SparkSession, ids: DataFrame, landing: str, folders: list[str]) -> dict[str, DataFrame]:
    """Everything landed about the orders ``ids``, as a bundle of raw tables."""
    own = _buckets(ids=ids)["ids"]
    bundle = {
        table: _landed(spark, landing, folders, table, own).join(ids, "order_id", "left_semi")
        for table in ("orders", "order_items", "payments")
    }
    customers = bundle["orders"].select("customer_id").distinct()
    products = bundle["order_items"].select("product_id").distinct()
    referred = _buckets(customers=customers, products=products)
    return bundle | {
        "customers": _landed(spark, landing, folders, "customers", referred["customers"]).join(
            customers, "customer_id", "left_semi"
        ),
        "products": _landed(spark, landing, folders, "products", referred["products"]).join(
            products, "product_id", "left_semi"
        ),
    }


def _changes_most(spark: SparkSession, landing: str, here: str, earlier: list[str]) -> bool:
    """Whether the batch landed in ``here`` is large next to the ``earlier`` folders."""
    if not earlier:
        return True
    return _read_landing(spark, landing, earlier).count() <= LARGE_BATCH * _read_landing(spark, landing, [here]).count()


def _rebuilt(spark: SparkSession, landing: str, here: str, earlier: list[str]) -> DataFrame:
    """Documents of the orders that the batch in ``here`` can change, or of all
    orders if it changes most of them."""
    folders = [*earlier, here]
    if _changes_most(spark, landing, here, earlier):
        return build_whole_documents({table: _landed(spark, landing, folders, table) for table in TABLES})
    batch = {table: _landed(spark, landing, [here], table) for table in TABLES}
    # Read by several queries below.
    ids = _affected_ids(spark, batch, landing, folders).checkpoint()
    return build_documents(_affected_rows(spark, ids, landing, folders))


def contribution_changes(spark: SparkSession, store: str, since: str | None, until: str) -> DataFrame:
    """How the KPI contributions of the store changed between two of its versions.

    Only folders that one version lists and the other does not are read. A document
    that is the same in both cancels out.
    """
    before = set(current_partitions(spark, store, since)[1]) if since else set()
    after = set(current_partitions(spark, store, until)[1])
    old, new = (read_partitions(spark, store, sorted(side)) for side in (before - after, after - before))
    return (
        document_contributions(old, -1).unionByName(document_contributions(new, +1))
        .groupBy("kind", "dim")
        .agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
        .where((F.col("n") != 0) | (F.col("amount") != 0))
    )


def maintain_documents(
    spark: SparkSession,
    paths: dict[str, str],
    store: str,
    landing: str,
    checkpoint: str,
    deltas: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Run the document-store maintenance stream over the input available now.

    ``paths`` maps the bundle names (orders, customers, products,
    order_items, payments) to the folders their files arrive in. With
    ``deltas``, signed KPI contributions are written there per batch.
    """

    checkpoint_root(spark)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        here = f"batch={batch_id}"
        _fold(spark, landing, batch_id)
        _land(batch_df, f"{landing}/{here}")
        # The rebuilt documents feed several actions of the upsert. They are
        # checkpointed to the shared checkpoint folder once, which cuts the
        # lineage: later plans start from those files instead of re-planning and
        # re-running the rebuild, and survive a lost executor.
        fresh = _rebuilt(spark, landing, here, _folded(batch_id)).checkpoint()
        if deltas is None:
            upsert_documents(spark, store, fresh, BUCKET_ROWS, True)
            return
        # A batch that is run again may find its own documents in the store.
        # Its change is taken from the version that the first run started from.
        start = _starting_version(spark, store, f"{deltas.rstrip('/')}-start/batch={batch_id}")
        version = upsert_documents(spark, store, fresh, BUCKET_ROWS, True)
        change = contribution_changes(spark, store, start, version)
        change.write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}", compression=COMPRESSION)

    run_available(_envelopes(spark, paths, fmt).writeStream.foreachBatch(process), checkpoint)


def _starting_version(spark: SparkSession, store: str, path: str) -> str:
    """The store version recorded at ``path``; recorded now if there is none.

    Empty text stands for a store without a version.
    """
    try:
        recorded = spark.read.schema("version string").json(path).first()
    except AnalysisException:
        recorded = None
    if recorded is None:
        version = current_version(spark, store) or ""
        literal_rows(spark, [(version,)], "version string").coalesce(1).write.mode("overwrite").json(path)
        return version
    return recorded["version"]


def contribution_totals(spark: SparkSession, deltas: str) -> DataFrame:
    """Net KPI contributions per (kind, dim); groups that netted out vanish."""
    try:
        rows = spark.read.schema(DELTA_SCHEMA + ", batch long").parquet(deltas)
    except AnalysisException:
        rows = empty_frame(spark, DELTA_SCHEMA)
    return (
        rows.groupBy("kind", "dim")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
        .where(F.col("n") != 0)
    )


def kpis_from_contributions(totals: DataFrame, limit: int = 10) -> dict[str, DataFrame]:
    """The five KPIs computed from net contributions instead of documents."""
    _check_limit(limit)

    def kind(name: str) -> DataFrame:
        return totals.where(F.col("kind") == name)

    category = (
        kind("category")
        .select(
            F.col("dim").alias("product_category"),
            F.col("amount").cast("double").alias("total_revenue"),
            F.col("n").alias("items_count"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_category"))
    )
    state = (
        kind("state")
        .select(F.col("dim").alias("state"), F.col("amount").cast("double").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("state"))
        .limit(limit)
    )
    delay = kind("delay").select(
        (F.col("amount").cast("double") / F.col("n").cast("double") / MILLIS_PER_DAY).alias("avg_delay")
    )
    customers = kind("customer")
    repeat = (
        customers.agg(F.count_if(F.col("n") >= 2).alias("r"), F.count(F.lit(1)).alias("g"))
        .where(F.col("g") > 0)
        .select((F.lit(100.0) * F.col("r") / F.col("g")).alias("repeat_customer_rate_pct"))
    )
    mix = kind("payment").select(
        F.col("dim").alias("payment_type"),
        F.col("n").alias("count"),
        F.col("amount").cast("double").alias("total_value"),
        (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("percentage"),
    ).orderBy(F.desc("percentage"), F.asc_nulls_last("payment_type"))
    return {
        "revenue_by_category": category.limit(limit),
        "revenue_by_category_all": category,
        "revenue_by_state": state,
        "avg_delivery_delay": delay,
        "repeat_customer_rate": repeat,
        "payment_mix": mix,
    }


def dashboard_from_contributions(spark: SparkSession, deltas: str) -> DataFrame:
    """The KPI dashboard over the maintained store, from its contributions."""
    k = kpis_from_contributions(contribution_totals(spark, deltas))
    k.pop("revenue_by_category_all")
    return report_table(k)


def category_revenue_from_contributions(spark: SparkSession, deltas: str) -> DataFrame:
    """Revenue and lines per category (no limit) over the maintained store."""
    return kpis_from_contributions(contribution_totals(spark, deltas))["revenue_by_category_all"]
