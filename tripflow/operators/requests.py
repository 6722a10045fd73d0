"""Report panels for a whole table of submitted report requests in one batch.

Many requests share a filter set, and every panel depends only on the filter set,
so each panel is computed once per distinct filter set and joined back to the
requests. The trips are first reduced to small per-date aggregates (one row per
pickup date, or per date and hour, passenger count or integer distance bucket);
a request's date range is expanded to the dates that hold data and equi-joined
with them. No step pairs requests with trip rows except the two row-returning
panels (scatter points and sample rows), and those pre-limit per date first where
they can.

Caps in requests are integers, so ``0 <= d <= cap`` holds exactly when
``ceil(d) <= cap`` and the distance panels can work on integer buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.scalar import pickup_date, pickup_hour, round_cents
from tripflow.operators.filters import date_bounds, distance_condition, plausible_condition
from tripflow.operators.histogram import DEFAULT_BINS
from tripflow.schema import STORED_COLUMNS

FS = ["start_date", "end_date", "max_distance", "max_fare"]
SCATTER_LIMIT = 5000
SAMPLE_LIMIT = 20
# Spreads one filter set's rows over several window partitions before its final top-n.
SALTS = 16


def resolve_requests(requests: DataFrame, trips: DataFrame, bounds=None) -> DataFrame:
    """Effective filter set of each request.

    A request with either date unset takes the table's earliest and latest pickup
    date for both; otherwise both dates stay as given, also when reversed or
    outside the data. Caps pass through unchanged. ``bounds`` (first and last
    pickup date) is computed from ``trips`` when not given: one aggregate row.
    """
    if bounds is None:
        row = date_bounds(trips).first()
        bounds = (row["min_date"], row["max_date"])
    unset = F.col("start_date").isNull() | F.col("end_date").isNull()
    lo = F.lit(bounds[0]).cast("date")
    hi = F.lit(bounds[1]).cast("date")
    return requests.select(
        "request_id",
        F.when(unset, lo).otherwise(F.col("start_date")).alias("start_date"),
        F.when(unset, hi).otherwise(F.col("end_date")).alias("end_date"),
        "max_distance",
        "max_fare",
    )


class RequestBatch:
    """Requests resolved against one read of the stored trips."""

    def __init__(self, requests: DataFrame, trips: DataFrame):
        self.trips = trips.where(F.col("pickup_datetime").isNotNull())
        bounds = date_bounds(trips).first()
        self.lo, self.hi = bounds["min_date"], bounds["max_date"]
        self.resolved = resolve_requests(requests, trips, (self.lo, self.hi))

    # Filter sets and their dates.

    def filter_sets(self, cols: list[str] = FS) -> DataFrame:
        return self.resolved.select(*cols).distinct()

    def set_days(self, cols: list[str] = FS) -> DataFrame:
        """(filter set, trip_date) for every date of the set's range within the data span."""
        sets = self.filter_sets(cols)
        if self.lo is None:
            return sets.withColumn("trip_date", F.lit(None).cast("date")).limit(0)
        first = F.greatest(F.col("start_date"), F.lit(self.lo))
        last = F.least(F.col("end_date"), F.lit(self.hi))
        return sets.where(first <= last).withColumn(
            "trip_date", F.explode(F.sequence(first, last))
        )

    def filter_set_counts(self) -> DataFrame:
        """Distinct effective filter sets with the number of requests sharing each."""
        return self.resolved.groupBy(*FS).agg(F.count(F.lit(1)).alias("requests"))

    def back_to_requests(self, per_set: DataFrame, cols: list[str] = FS) -> DataFrame:
        """Join per-filter-set rows back to every request with that filter set."""
        cond = [self.resolved[c].eqNullSafe(per_set[c]) for c in cols]
        return self.resolved.join(per_set, cond, "inner").select(
            self.resolved["request_id"], *[per_set[c] for c in per_set.columns if c not in cols]
        )

    # Per-date aggregates of the trips.

    def daily(self) -> DataFrame:
        return self.trips.groupBy(pickup_date("pickup_datetime").alias("trip_date")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.count("fare_amount").alias("fare_n"),
            F.sum("trip_distance").alias("distance_sum"),
            F.count("trip_distance").alias("distance_n"),
            F.sum("total_amount").alias("total_sum"),
        )

    def hourly(self) -> DataFrame:
        return self.trips.groupBy(
            pickup_date("pickup_datetime").alias("trip_date"),
            pickup_hour("pickup_datetime").alias("pickup_hour"),
        ).agg(F.count(F.lit(1)).alias("trips"))

    # Panels.

    def kpis(self) -> DataFrame:
        per_set = (
            self.set_days(["start_date", "end_date"])
            .join(self.daily(), "trip_date")
            .groupBy("start_date", "end_date")
            .agg(
                F.sum("trips").alias("total_trips"),
                (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare"),
                (F.sum("distance_sum") / F.sum("distance_n")).alias("avg_distance"),
                F.sum("total_sum").alias("total_revenue"),
            )
        )
        cols = ["start_date", "end_date"]
        joined = self.resolved.join(
            per_set,
            [self.resolved[c].eqNullSafe(per_set[c]) for c in cols],
            "left",
        )
        total = F.coalesce(per_set["total_trips"], F.lit(0)).cast("bigint")
        return joined.select(
            self.resolved["request_id"],
            total.alias("total_trips"),
            round_cents(per_set["avg_fare"]).alias("avg_fare"),
            round_cents(per_set["avg_distance"]).alias("avg_distance"),
            round_cents(per_set["total_revenue"]).alias("total_revenue"),
            (total > 0).alias("has_data"),
        )

    def daily_counts(self) -> DataFrame:
        cols = ["start_date", "end_date"]
        per_set = self.set_days(cols).join(self.daily(), "trip_date").select(
            *cols, "trip_date", F.col("trips").alias("trip_count")
        )
        return self.back_to_requests(per_set, cols)

    def hourly_counts(self) -> DataFrame:
        cols = ["start_date", "end_date"]
        per_set = (
            self.set_days(cols)
            .join(self.hourly(), "trip_date")
            .groupBy(*cols, "pickup_hour")
            .agg(F.sum("trips").cast("bigint").alias("trip_count"))
        )
        return self.back_to_requests(per_set, cols)

    def _distance_buckets(self) -> DataFrame:
        """Per date and integer bucket ceil(d) of 0 <= d: count, min and max distance."""
        d = F.col("trip_distance")
        return (
            self.trips.where(d.isNotNull() & ~F.isnan(d) & (d >= 0))
            .groupBy(
                pickup_date("pickup_datetime").alias("trip_date"),
                F.ceil(d).alias("bucket"),
            )
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.min(d).alias("d_min"),
                F.max(d).alias("d_max"),
            )
        )

    def _plausible_buckets(self) -> DataFrame:
        """Per date and integer buckets of distance and fare, trips with both positive."""
        d, fa = F.col("trip_distance"), F.col("fare_amount")
        return (
            self.trips.where(
                d.isNotNull() & fa.isNotNull() & ~F.isnan(d) & ~F.isnan(fa) & (d > 0) & (fa > 0)
            )
            .groupBy(
                pickup_date("pickup_datetime").alias("trip_date"),
                F.ceil(d).alias("d_bucket"),
                F.ceil(fa).alias("f_bucket"),
            )
            .agg(F.count(F.lit(1)).alias("n"))
        )

    def panel_sizes(self) -> DataFrame:
        """Row count of each report panel per request.

        One per-date summary (trips, the hours seen as a 24-bit mask, the set of
        passenger counts) gives the row, date, hour and passenger panels in a single
        join with the filter sets' dates; the two capped panels come from the integer
        distance and fare buckets.
        """
        days = self.set_days()
        per_date = self.trips.groupBy(pickup_date("pickup_datetime").alias("trip_date")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.bit_or(F.expr("shiftleft(1, hour(pickup_datetime))")).alias("hour_mask"),
            F.collect_set("passenger_count").alias("seats"),
        )
        in_range = (
            days.join(per_date, "trip_date")
            .groupBy(*FS)
            .agg(
                F.sum("trips").alias("rows"),
                F.count(F.lit(1)).alias("dates"),
                F.bit_count(F.bit_or("hour_mask")).alias("hours"),
                F.size(F.array_distinct(F.flatten(F.collect_list("seats")))).alias("passengers"),
            )
        )
        distances = (
            days.join(self._distance_buckets(), "trip_date")
            .where(F.col("bucket") <= F.col("max_distance"))
            .groupBy(*FS)
            .agg(F.sum("n").alias("distances"))
        )
        plausible = (
            days.join(self._plausible_buckets(), "trip_date")
            .where(
                (F.col("d_bucket") <= F.col("max_distance"))
                & (F.col("f_bucket") <= F.col("max_fare"))
            )
            .groupBy(*FS)
            .agg(F.sum("n").alias("plausible"))
        )
        per_set = self.filter_sets()
        for part in (in_range, distances, plausible):
            per_set = per_set.join(
                part, [per_set[c].eqNullSafe(part[c]) for c in FS], "left"
            ).select(per_set["*"], *[part[c] for c in part.columns if c not in FS])

        def n(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

        panels = F.array(
            F.struct(F.lit("kpis").alias("panel"), F.lit(1).cast("bigint").alias("row_count")),
            F.struct(F.lit("hourly").alias("panel"), n("hours").alias("row_count")),
            F.struct(F.lit("daily").alias("panel"), n("dates").alias("row_count")),
            F.struct(F.lit("passengers").alias("panel"), n("passengers").alias("row_count")),
            F.struct(F.lit("distances").alias("panel"), n("distances").alias("row_count")),
            F.struct(F.lit("histogram").alias("panel"), F.lit(DEFAULT_BINS).cast("bigint").alias("row_count")),
            F.struct(
                F.lit("fare_distance").alias("panel"),
                F.least(n("plausible"), F.lit(SCATTER_LIMIT).cast("bigint")).alias("row_count"),
            ),
            F.struct(
                F.lit("sample").alias("panel"),
                F.least(n("rows"), F.lit(SAMPLE_LIMIT).cast("bigint")).alias("row_count"),
            ),
        )
        per_set = per_set.select(*FS, F.explode(panels).alias("p")).select(*FS, "p.*")
        return self.back_to_requests(per_set)

    def histograms(self, bins: int = DEFAULT_BINS) -> DataFrame:
        """Thirty-bin distance histogram per request over its own min and max.

        The span of each filter set comes from per-date integer buckets. Filter sets
        that share a span and cap share one binning, and counts are computed once per
        binning, date and bin from the date's distinct distances (joined on the
        date), so the work grows with distinct distances and binnings, not with
        requests times trips.
        """
        cols = ["start_date", "end_date", "max_distance"]
        days = self.set_days(cols)
        # Distinct distances per date (0 <= d, NaN out), and their integer buckets;
        # both come from one scan of the trips.
        values = (
            self.trips.where(distance_condition(F.lit(float("inf"))))
            .groupBy(
                pickup_date("pickup_datetime").alias("trip_date"),
                F.col("trip_distance").alias("x"),
            )
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("bucket", F.ceil("x"))
        )
        buckets = values.groupBy("trip_date", "bucket").agg(
            F.min("x").alias("d_min"), F.max("x").alias("d_max")
        )
        spans = (
            days.join(buckets, "trip_date")
            .where(F.col("bucket") <= F.col("max_distance"))
            .groupBy(*cols)
            .agg(F.min("d_min").alias("v_lo"), F.max("d_max").alias("v_hi"))
        )
        sets = self.filter_sets(cols)
        sets = sets.join(spans, [sets[c].eqNullSafe(spans[c]) for c in cols], "left").select(
            sets["*"], "v_lo", "v_hi"
        )
        lo = (
            F.when(F.col("v_lo").isNull(), F.lit(0.0))
            .when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo") - 0.5)
            .otherwise(F.col("v_lo"))
        )
        hi = (
            F.when(F.col("v_hi").isNull(), F.lit(1.0))
            .when(F.col("v_lo") == F.col("v_hi"), F.col("v_hi") + 0.5)
            .otherwise(F.col("v_hi"))
        )
        sets = sets.select(*cols, lo.alias("lo"), hi.alias("hi"))
        # Each filter set's dates with its binning; distinct (binning, date) pairs are
        # binned once and shared by every filter set with that binning.
        set_days = days.join(sets, [days[c].eqNullSafe(sets[c]) for c in cols]).select(
            *[days[c] for c in cols], "trip_date", "lo", "hi"
        )
        binning_days = set_days.select("lo", "hi", "max_distance", "trip_date").distinct()
        step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

        def edge(k: Column) -> Column:
            return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k.cast("double") * step)

        x = F.col("x")
        guess = F.least(
            F.floor((x - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins))),
            F.lit(bins - 1),
        ).cast("int")
        bin_col = (
            F.when(x < edge(guess), guess - 1)
            .when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
            .otherwise(guess)
        )
        binned = (
            binning_days.join(values.drop("bucket"), "trip_date")
            .where(x <= F.col("max_distance"))
            .groupBy("lo", "hi", "max_distance", "trip_date", bin_col.alias("bin"))
            .agg(F.sum("n").alias("n"))
        )
        counts = (
            set_days.join(binned, ["lo", "hi", "max_distance", "trip_date"])
            .groupBy(*cols, "bin")
            .agg(F.sum("n").cast("bigint").alias("trip_count"))
        )
        grid = sets.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        per_set = (
            grid.join(counts, [grid[c].eqNullSafe(counts[c]) for c in cols] + [grid["bin"] == counts["bin"]], "left")
            .select(
                *[grid[c] for c in cols],
                grid["bin"].alias("bin"),
                F.when(grid["bin"] >= bins, grid["hi"]).otherwise(
                    grid["lo"] + grid["bin"].cast("double") * ((grid["hi"] - grid["lo"]) / F.lit(float(bins)))
                ).alias("bin_start"),
                F.when(grid["bin"] + 1 >= bins, grid["hi"]).otherwise(
                    grid["lo"] + (grid["bin"] + 1).cast("double") * ((grid["hi"] - grid["lo"]) / F.lit(float(bins)))
                ).alias("bin_end"),
                F.coalesce(counts["trip_count"], F.lit(0)).cast("bigint").alias("trip_count"),
            )
        )
        return self.back_to_requests(per_set, cols)

    def _first_per_group(self, rows: DataFrame, keys: list[str], n: int) -> DataFrame:
        """The ``n`` lowest-id rows of each group, with their rank ``_rank`` (from 1).

        A salted first pass keeps ``n`` rows per (group, salt), so a hot group is
        ranked by ``SALTS`` tasks; the second pass ranks at most ``n * SALTS`` rows.
        """
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy("id")
        first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
        w2 = Window.partitionBy(*keys).orderBy("id")
        return first.withColumn("_rank", F.row_number().over(w2)).where(
            F.col("_rank") <= n
        ).drop("_salt", "_r")

    def fare_points(self, n: int = SCATTER_LIMIT) -> DataFrame:
        """At most ``n`` plausible distance and fare pairs per request.

        Trips are bucketed by date and integer distance and fare (``ceil``), and each
        bucket keeps its ``n`` lowest ids. A filter set walks its qualifying buckets in
        (date, distance, fare) order, using bucket counts only, and takes whole
        buckets until ``n`` rows are reached, the last one partly. So each filter set
        touches at most about ``2 n`` trip rows, however many trips its range holds.
        """
        keys = ["trip_date", "d_bucket", "f_bucket"]
        capped = F.least(F.col("n"), F.lit(n))
        cand = (
            self.set_days()
            .join(self._plausible_buckets(), "trip_date")
            .where(
                (F.col("d_bucket") <= F.col("max_distance"))
                & (F.col("f_bucket") <= F.col("max_fare"))
            )
            .withColumn("n", capped)
        )
        dates_before = Window.partitionBy(*FS).orderBy("trip_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        needed_dates = (
            cand.groupBy(*FS, "trip_date")
            .agg(F.sum("n").alias("q"))
            .withColumn("_date_before", F.coalesce(F.sum("q").over(dates_before), F.lit(0)))
            .where(F.col("_date_before") < n)
            .drop("q")
        )
        buckets_before = (
            Window.partitionBy(*FS, "trip_date")
            .orderBy("d_bucket", "f_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        needed = (
            cand.join(needed_dates, [*FS, "trip_date"])
            .withColumn(
                "_before",
                F.col("_date_before") + F.coalesce(F.sum("n").over(buckets_before), F.lit(0)),
            )
            .where(F.col("_before") < n)
            .select(*FS, *keys, "_before")
        )
        d, fa = F.col("trip_distance"), F.col("fare_amount")
        points = self.trips.where(plausible_condition(F.lit(float("inf")), F.lit(float("inf")))).select(
            pickup_date("pickup_datetime").alias("trip_date"),
            F.ceil(d).alias("d_bucket"),
            F.ceil(fa).alias("f_bucket"),
            "id",
            "trip_distance",
            "fare_amount",
        )
        ranked = self._first_per_group(points, keys, n)
        per_set = (
            needed.join(ranked, keys)
            .where(F.col("_rank") <= F.lit(n) - F.col("_before"))
            .select(*FS, "trip_distance", "fare_amount")
        )
        return self.back_to_requests(per_set)

    def sample_rows(self, n: int = SAMPLE_LIMIT) -> DataFrame:
        """At most ``n`` stored rows per request from its date range.

        Each date first keeps its ``n`` lowest ids (Spark limits each group before
        the shuffle), so a filter set ranks at most ``n`` rows per date in range.
        """
        cols = ["start_date", "end_date"]
        per_date = self.trips.withColumn("trip_date", pickup_date("pickup_datetime"))
        w = Window.partitionBy("trip_date").orderBy("id")
        firsts = per_date.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
        rows = self.set_days(cols).join(firsts, "trip_date")
        per_set = self._first_per_group(rows, cols, n).select(*cols, *STORED_COLUMNS)
        return self.back_to_requests(per_set, cols)


# Reference SQL (DuckDB) for the batch panels.
_CENTS = "coalesce(round(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), 2)::DOUBLE, 0.0)"
_NOT_NAN = "NOT isnan(CAST({x} AS VARCHAR)::DOUBLE)"

RESOLVE_DATE_FILTERS_SQL = """
SELECT request_id,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN b.lo ELSE start_date END AS start_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN b.hi ELSE end_date END AS end_date,
       max_distance, max_fare
FROM report_requests,
     (SELECT min(CAST(pickup_datetime AS DATE)) AS lo, max(CAST(pickup_datetime AS DATE)) AS hi
      FROM taxi_trips) b
"""

DISTINCT_FILTER_SETS_SQL = f"""
SELECT start_date, end_date, max_distance, max_fare, count(*)::BIGINT AS requests
FROM ({RESOLVE_DATE_FILTERS_SQL}) GROUP BY 1, 2, 3, 4
"""

_REQUEST_TRIPS = f"""
r AS ({RESOLVE_DATE_FILTERS_SQL}),
t AS (SELECT *, CAST(pickup_datetime AS DATE) AS d, hour(pickup_datetime)::INTEGER AS h
      FROM taxi_trips WHERE pickup_datetime IS NOT NULL),
rt AS (SELECT r.request_id, r.max_distance, r.max_fare, t.* EXCLUDE (id), t.id AS trip_id
       FROM r JOIN t ON t.d BETWEEN r.start_date AND r.end_date)
"""

REPORT_FOR_REQUESTS_SQL = f"""
WITH {_REQUEST_TRIPS}
SELECT r.request_id, count(rt.d)::BIGINT AS total_trips,
       {_CENTS.format(x="avg(rt.fare_amount)")} AS avg_fare,
       {_CENTS.format(x="avg(rt.trip_distance)")} AS avg_distance,
       {_CENTS.format(x="sum(rt.total_amount)")} AS total_revenue,
       count(rt.d) > 0 AS has_data
FROM r LEFT JOIN rt ON rt.request_id = r.request_id
GROUP BY r.request_id
"""

DAILY_COUNTS_FOR_REQUESTS_SQL = f"""
WITH {_REQUEST_TRIPS}
SELECT request_id, d AS trip_date, count(*)::BIGINT AS trip_count FROM rt GROUP BY 1, 2
"""

HOURLY_COUNTS_FOR_REQUESTS_SQL = f"""
WITH {_REQUEST_TRIPS}
SELECT request_id, h AS pickup_hour, count(*)::BIGINT AS trip_count FROM rt GROUP BY 1, 2
"""

PANEL_SIZES_FOR_REQUESTS_SQL = f"""
WITH {_REQUEST_TRIPS},
s AS (
  SELECT r.request_id,
         count(DISTINCT rt.h) AS hourly, count(DISTINCT rt.d) AS daily,
         count(DISTINCT rt.passenger_count) AS passengers,
         count(rt.d) FILTER (WHERE rt.trip_distance >= 0 AND rt.trip_distance <= r.max_distance
                             AND {_NOT_NAN.format(x="rt.trip_distance")}) AS distances,
         count(rt.d) FILTER (WHERE rt.trip_distance > 0 AND rt.trip_distance <= r.max_distance
                             AND rt.fare_amount > 0 AND rt.fare_amount <= r.max_fare
                             AND {_NOT_NAN.format(x="rt.trip_distance")}
                             AND {_NOT_NAN.format(x="rt.fare_amount")}) AS plausible,
         count(rt.d) AS n
  FROM r LEFT JOIN rt ON rt.request_id = r.request_id GROUP BY r.request_id)
SELECT request_id, panel, row_count::BIGINT AS row_count FROM (
  SELECT request_id, 'kpis' AS panel, 1 AS row_count FROM s
  UNION ALL SELECT request_id, 'hourly', hourly FROM s
  UNION ALL SELECT request_id, 'daily', daily FROM s
  UNION ALL SELECT request_id, 'passengers', passengers FROM s
  UNION ALL SELECT request_id, 'distances', distances FROM s
  UNION ALL SELECT request_id, 'histogram', 30 FROM s
  UNION ALL SELECT request_id, 'fare_distance', least(plausible, 5000) FROM s
  UNION ALL SELECT request_id, 'sample', least(n, 20) FROM s)
"""

HISTOGRAM_FOR_REQUESTS_SQL = f"""
WITH {_REQUEST_TRIPS},
v AS (SELECT request_id, trip_distance AS x FROM rt
      WHERE trip_distance >= 0 AND trip_distance <= max_distance AND {_NOT_NAN.format(x="trip_distance")}),
b AS (SELECT r.request_id,
             CASE WHEN count(v.x) = 0 THEN 0.0 WHEN min(v.x) = max(v.x) THEN min(v.x) - 0.5 ELSE min(v.x) END AS lo,
             CASE WHEN count(v.x) = 0 THEN 1.0 WHEN min(v.x) = max(v.x) THEN max(v.x) + 0.5 ELSE max(v.x) END AS hi
      FROM r LEFT JOIN v ON v.request_id = r.request_id GROUP BY r.request_id),
g AS (SELECT v.request_id, x, lo, hi, (hi - lo) / 30 AS step,
             least(floor((x - lo) / (hi - lo) * 30), 29)::INTEGER AS i
      FROM v JOIN b ON b.request_id = v.request_id),
a AS (SELECT request_id, CASE WHEN x < lo + i * step THEN i - 1
                              WHEN i < 29 AND x >= lo + (i + 1) * step THEN i + 1 ELSE i END AS bin FROM g),
c AS (SELECT request_id, bin, count(*) AS n FROM a GROUP BY 1, 2)
SELECT b.request_id, k.bin::INTEGER AS bin,
       lo + k.bin * ((hi - lo) / 30) AS bin_start,
       CASE WHEN k.bin = 29 THEN hi ELSE lo + (k.bin + 1) * ((hi - lo) / 30) END AS bin_end,
       coalesce(c.n, 0)::BIGINT AS trip_count
FROM b CROSS JOIN range(30) k(bin) LEFT JOIN c ON c.request_id = b.request_id AND c.bin = k.bin
"""
