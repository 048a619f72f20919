"""Daily features for every date of a range in one job.

Instead of running the daily computation once per date, requests are reduced
to one activity row per (parish, day) — fulfilled cylinders, fulfilled
requests, pending requests — and a date grid of the range is laid over it.
Trailing sums, the latest fulfilled date and the running backlog are then
window functions partitioned by parish and ordered by day.  A window partition
holds one parish's days, so its size is bounded by the calendar, never by the
request volume (a busy parish is already collapsed to one row per day).

Every row equals the point-in-time computation for its own date: requests
dated after that date never count.  Windows reach before ``start`` (12 months
of consumption, all earlier fulfilled dates and pending requests) and the
result is trimmed to the range only after the windows are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.status import FULFILLED, FULFILLED_STATUSES, OTHER, PENDING, PENDING_STATUSES, status_class
from ..session import reusable
from .features import DateLike, date_lit, feature_columns
from .lookup import reduce_by_parish


def parish_day_activity(
    requests: DataFrame,
    lines: DataFrame,
    lookup: DataFrame,
    qty_from: DateLike | Column,
    until: DateLike,
) -> DataFrame:
    """Per (parroquia_id, fecha ≤ until) with activity: qty, fulfilled and pending counts.

    Quantities are only joined for fulfilled requests dated on or after
    ``qty_from``; older fulfilled requests still count for recency.
    """
    last = date_lit(until)
    req = (
        requests.select("id", "fecha", "vocero_comunal", status_class("estado").alias("clase"))
        .filter((F.col("fecha") <= last) & F.col("clase").isin(FULFILLED, PENDING))
    )
    with_qty = req.filter((F.col("clase") == FULFILLED) & (F.col("fecha") >= date_lit(qty_from)))
    quantities = lines.select("solicitud_id", F.col("cantidad").alias("qty"))
    consumed = with_qty.join(quantities, with_qty["id"] == quantities["solicitud_id"]).select(
        "vocero_comunal", "fecha", "qty"
    )
    counts = req.select(
        "vocero_comunal",
        "fecha",
        F.when(F.col("clase") == FULFILLED, F.lit(1)).alias("ful"),
        F.when(F.col("clase") == PENDING, F.lit(1)).alias("pend"),
    )
    return reduce_by_parish(
        consumed.unionByName(counts, allowMissingColumns=True),
        lookup,
        ["fecha"],
        {"qty": ("sum", "qty"), "ful": ("sum", "ful"), "pend": ("sum", "pend")},
    )


def date_grid(parishes: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row per parish row and date in [start, end] (a generator, not a join)."""
    return parishes.select(
        F.col("id").alias("parroquia_id"),
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("fecha"),
    )


def latest_as_of(records: DataFrame, wanted: DataFrame, value: str) -> DataFrame:
    """For each (parroquia_id, fecha) of ``wanted``: ``value`` of the parish's latest record on or before fecha.

    ``records`` has parroquia_id, fecha and ``record``, a struct that orders the records of
    one day (NULL lowest) and holds ``value``.  An as-of join done as one window per parish
    over records and wanted days together, after reducing the records to the last one of
    each day.  Parishes without an earlier record get NULL.
    """
    daily = records.filter(F.col("parroquia_id").isNotNull() & F.col("fecha").isNotNull()).groupBy("parroquia_id", "fecha").agg(
        F.max("record").alias("record")
    )
    kind = daily.schema["record"].dataType
    days = wanted.select("parroquia_id", "fecha", F.lit(None).cast(kind).alias("record"), F.lit(True).alias("_wanted"))
    both = daily.withColumn("_wanted", F.lit(False)).unionByName(days)
    upto = Window.partitionBy("parroquia_id").orderBy("fecha", "_wanted").rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("record", F.last("record", ignorenulls=True).over(upto)).filter("_wanted")
    return latest.select("parroquia_id", "fecha", F.col("record").getField(value).alias(value))


def stock_as_of(stock: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stock of each wanted parish-day: litraje_total of the parish's latest snapshot by then
    (of one day's snapshots the last updated, then the largest id)."""
    records = stock.select(F.col("parroquia").alias("parroquia_id"), "fecha", F.struct("updated_at", "id", "litraje_total").alias("record"))
    return latest_as_of(records, wanted, "litraje_total").withColumnRenamed("litraje_total", "stock_actual")


def minimum_as_of(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stock minimum of each wanted parish-day: the latest one known in the stored features by then."""
    known = stored.filter(F.col("stock_minimo").isNotNull())
    return latest_as_of(known.select("parroquia_id", "fecha", F.struct("id", "stock_minimo").alias("record")), wanted, "stock_minimo")


def features_backfill(
    parishes: DataFrame,
    lookup: DataFrame,
    requests: DataFrame,
    lines: DataFrame,
    stock: DataFrame,
    start: DateLike,
    end: DateLike,
    keys: DataFrame | None = None,
    parish_stock: bool = False,
) -> DataFrame:
    """Point-in-time daily features for every parish row and every date in [start, end].

    ``parish_stock`` takes each parish's latest stock snapshot on or before
    each day (:func:`stock_as_of`) instead of the all-time maximum.

    ``keys`` (parroquia_id, fecha within the range) restricts the output to
    those parish-days, e.g. the gaps of a stored table; history still counts.
    Activity (already one row per parish and day) and the requested
    parish-days are shuffled once more, by parish: the merge of the two and
    the windows both reuse that partitioning.
    """
    activity = parish_day_activity(requests, lines, lookup, quantities_from(start), end)
    wanted = date_grid(parishes, start, end) if keys is None else keys.select("parroquia_id", "fecha")
    return features_of_activity(activity, wanted, stock, parish_stock)


def quantities_from(start: DateLike) -> Column:
    """The first date whose quantities count for features from ``start`` on."""
    return F.add_months(date_lit(start), -12)


def features_of_activity(activity: DataFrame, wanted: DataFrame, stock: DataFrame, parish_stock: bool = False) -> DataFrame:
    """Features of the wanted parish-days from :func:`parish_day_activity`; several rows of one parish and day add up."""
    grid = wanted.withColumn("_grid", F.lit(1))
    days = (
        grid.unionByName(activity, allowMissingColumns=True)
        .repartition("parroquia_id")
        .groupBy("parroquia_id", "fecha")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum("ful").alias("ful"),
            F.sum("pend").alias("pend"),
            F.sum("_grid").alias("_grid"),
        )
    )
    by_day = Window.partitionBy("parroquia_id").orderBy(F.unix_date("fecha"))
    history = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    twelve_months = F.expr(
        "sum(qty) OVER (PARTITION BY parroquia_id ORDER BY fecha "
        "RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND CURRENT ROW)"
    )
    windowed = days.select(
        "parroquia_id",
        "fecha",
        "_grid",
        F.sum("qty").over(by_day.rangeBetween(-7, 0)).alias("c7"),
        F.sum("qty").over(by_day.rangeBetween(-30, 0)).alias("c30"),
        twelve_months.alias("c12"),
        F.max(F.when(F.col("ful") > 0, F.col("fecha"))).over(history).alias("last_fulfilled"),
        F.sum("pend").over(history).alias("pending"),
    ).filter(F.col("_grid").isNotNull())
    if parish_stock:
        windowed = windowed.join(stock_as_of(stock, wanted.distinct()), ["parroquia_id", "fecha"], "left")
        stock_col = F.col("stock_actual")
    else:
        stock_col = stock.agg(F.max("litraje_total")).scalar()
    cols = feature_columns(
        F.col("fecha"), F.col("c7"), F.col("c30"), F.col("c12"), F.col("last_fulfilled"), F.col("pending"), stock_col
    )
    quality = F.when(F.col("parroquia_id").isNull(), F.lit("SIN_PARROQUIA")).otherwise(F.lit("OK"))
    return windowed.select("parroquia_id", *cols, quality.alias("calidad_datos"))


def changed_requests(current: DataFrame, earlier: DataFrame, until: DateLike) -> DataFrame:
    """Requests up to ``until`` in only one of two copies of the table, with ``change``: 1 in ``current``, -1 in ``earlier``.

    Both carry the normalised ``estado``.  A request with another date, spokesperson or kind
    of status (fulfilled, pending or neither) appears in both versions.
    """
    def versions(requests: DataFrame, change: int) -> DataFrame:
        counted = (F.col("fecha") <= date_lit(until)) & (status_class("estado") != OTHER)
        return requests.filter(counted).select("id", "fecha", "vocero_comunal", status_class("estado").alias("clase"), F.lit(change).alias("change"))

    net = versions(current, 1).unionAll(versions(earlier, -1)).groupBy("id", "fecha", "vocero_comunal", "clase").agg(F.sum("change").alias("net"))
    # A status of each kind stands for all of them.
    status = F.when(F.col("clase") == FULFILLED, FULFILLED_STATUSES[0]).otherwise(PENDING_STATUSES[0])
    times = F.array_repeat(F.signum("net").cast("int"), F.abs("net").cast("int"))
    return net.filter("net != 0").select("id", "fecha", "vocero_comunal", status.alias("estado"), F.explode(times).alias("change"))


def features_changed(
    parishes: DataFrame,
    lookup: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    lines: DataFrame,
    stock: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """The rows of :func:`features_backfill` that ``changes`` (:func:`changed_requests`) gave other values.

    A request touches its parish from its date on, so only those parish-days are computed,
    from the requests of those parishes.  Daily activity adds up: what it was before is
    today's less the changes'.
    """
    touched = lookup.join(changes.select(F.col("vocero_comunal").alias("cedula"), "fecha"), "cedula")
    since = reusable(touched.groupBy("parroquia_id").agg(F.min("fecha").alias("since")))
    first = F.greatest(F.col("since"), date_lit(start))
    days = F.explode(F.sequence(first, date_lit(end))).alias("fecha")
    wanted = parishes.select(F.col("id").alias("parroquia_id")).join(since, "parroquia_id").select("parroquia_id", days)
    local = lookup.join(since, "parroquia_id", "left_semi")
    theirs = requests.join(local.select(F.col("cedula").alias("vocero_comunal")), "vocero_comunal", "left_semi")

    def activity(rows: DataFrame) -> DataFrame:
        return parish_day_activity(rows, lines, local, quantities_from(start), end)

    now = reusable(activity(theirs))
    added, removed = (activity(changes.filter(F.col("change") == change)) for change in (1, -1))
    undone = added.select("parroquia_id", "fecha", *((-F.col(c)).alias(c) for c in ("qty", "ful", "pend")))
    after = features_of_activity(now, wanted, stock)
    before = features_of_activity(now.unionByName(undone).unionByName(removed), wanted, stock)
    keys, values = ["parroquia_id", "fecha"], [c for c in after.columns if c not in ("parroquia_id", "fecha")]
    old = before.select(*keys, F.struct(*values).alias("_old"))
    return after.join(old, keys).filter(~F.struct(*values).eqNullSafe(F.col("_old"))).select(after.columns)
