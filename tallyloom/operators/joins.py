"""Joins: keyed record joins, latest-row lookups and two-leg connections.

Design notes for large inputs:

* Null keys are removed before every join (they never match, and outer
  joins must not report them either).
* The right side of an outer join is the large one (comments of a user).  A
  native right join keeps all of its rows, and adaptive execution can split
  a hot key on that side; it cannot in a native left or full join.  Those are
  assembled from an inner or right join and an anti join for the left side's
  unmatched rows.  Anti joins only test existence, so their other side is
  reduced to distinct keys first (a partial aggregate before the shuffle).
* Nothing is broadcast by hint: adaptive execution turns a join into a
  broadcast join only when the measured size of one side is under
  ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import as_col
from tallyloom.sources.flights import LEG_COLUMNS

JOIN_TYPES = ("inner", "left", "right", "full", "anti")


def _key_frames(left: DataFrame, right: DataFrame, left_key: str, right_key: str):
    lk, rk = "__left_key", "__right_key"
    lf = left.where(F.col(left_key).isNotNull()).withColumn(lk, F.col(left_key))
    rf = right.where(F.col(right_key).isNotNull()).withColumn(rk, F.col(right_key))
    return lf, rf, lk, rk


def _anti(side: DataFrame, side_key: str, other: DataFrame, other_key: str) -> DataFrame:
    keys = other.select(F.col(other_key).alias("__k")).distinct()
    return side.join(keys, side[side_key] == keys["__k"], "left_anti")


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              how: str = "inner") -> DataFrame:
    """Join two record sets on one key column each.

    ``how`` is inner, left, right, full or anti (case-insensitive).  "anti"
    is the symmetric anti join: the unmatched rows of *both* sides, each
    padded with nulls for the other side - not Spark's one-sided
    ``left_anti``.  Rows with a null key take part in no join type.
    Duplicate keys multiply as in any relational join.  The result has
    the columns of ``left`` followed by those of ``right``.
    """
    kind = how.lower()
    if kind not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {JOIN_TYPES}")
    lf, rf, lk, rk = _key_frames(left, right, left_key, right_key)
    out_cols = [lf[c] for c in left.columns] + [rf[c] for c in right.columns]
    if kind in ("inner", "right"):
        return lf.join(rf, lf[lk] == rf[rk], kind).select(*out_cols)
    null_right = [F.lit(None).cast(rf.schema[c].dataType).alias(c) for c in right.columns]
    left_only = _anti(lf, lk, rf, rk).select(*[F.col(c) for c in left.columns], *null_right)
    if kind == "anti":
        null_left = [F.lit(None).cast(lf.schema[c].dataType).alias(c) for c in left.columns]
        return left_only.unionByName(_anti(rf, rk, lf, lk).select(*null_left, *[F.col(c) for c in right.columns]))
    matched = lf.join(rf, lf[lk] == rf[rk], "inner" if kind == "left" else "right").select(*out_cols)
    return matched.unionByName(left_only)


def latest_per_key(df: DataFrame, key: str, order_by: list) -> DataFrame:
    """One row per non-null ``key``: the row greatest by ``order_by``.

    ``max_by`` over a struct aggregates partially on every map task, so a
    key with many copies is reduced before the shuffle.  Nulls in the
    ordering sort lowest.
    """
    ordering = F.struct(*[as_col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(row, ordering).alias("__row"))
            .select("__row.*"))


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                order_by: list, how: str = "inner") -> DataFrame:
    """Attach at most one lookup row to each fact row.

    The lookup is first reduced to its greatest row per key (the latest
    snapshot wins), so the join never multiplies facts.  ``how`` is inner
    (facts without a match are dropped) or left (kept with nulls).  Facts
    with a null key never appear.
    """
    kind = how.lower()
    if kind not in ("inner", "left"):
        raise ValueError(f"lookup join supports inner or left, not {how!r}")
    current = latest_per_key(lookup, lookup_key, order_by)
    f = facts.where(F.col(fact_key).isNotNull())
    return f.join(current, f[fact_key] == current[lookup_key], kind) \
        .select(*[f[c] for c in facts.columns], *[current[c] for c in lookup.columns])


def union_tagged(**sources: DataFrame) -> DataFrame:
    """Stack differently shaped inputs, tagging each row with its source name.

    Columns missing from a source are null.
    """
    frames = [df.withColumn("source", F.lit(tag)) for tag, df in sources.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------
# Two-leg flight connections
# ---------------------------------------------------------------------------

def upper_airports(legs: DataFrame) -> DataFrame:
    """Upper-case the airport codes (used by the case-blind jobs)."""
    return legs.withColumn("origin", F.upper("origin")).withColumn("dest", F.upper("dest"))


def leg_sides(legs: DataFrame, origin: str, dest: str, strict: bool = False):
    """Split candidate legs into first legs (from ``origin``) and second
    legs (to ``dest``).  ``strict`` forbids the direct route on either leg:
    a first leg must not land at ``dest`` and a second leg must not leave
    ``origin``."""
    first = legs.where(F.col("origin") == origin)
    second = legs.where(F.col("dest") == dest)
    if strict:
        first = first.where(F.col("dest") != dest)
        second = second.where(F.col("origin") != origin)
    return first, second


def connection_condition(a: DataFrame, b: DataFrame) -> Column:
    """Same day, leg 1 lands where leg 2 departs, and lands strictly earlier.

    Times compare as plain integers: no layover minimum and no midnight
    rule; a null time never connects.
    """
    return ((a["leg1_flight_date"] == b["leg2_flight_date"])
            & (a["leg1_dest"] == b["leg2_origin"])
            & (a["leg1_arr_time"] < b["leg2_dep_time"]))


def _pairs_between(first: DataFrame, second: DataFrame, with_total: bool = True) -> DataFrame:
    a = first.select(*[F.col(c).alias(f"leg1_{c}") for c in LEG_COLUMNS])
    b = second.select(*[F.col(c).alias(f"leg2_{c}") for c in LEG_COLUMNS])
    pairs = a.join(b, connection_condition(a, b), "inner")
    if with_total:
        pairs = pairs.withColumn(
            "total_delay", F.col("leg1_arr_delay_minutes") + F.col("leg2_arr_delay_minutes"))
    return pairs


def two_leg_join(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                 strict: bool = False, with_total: bool = True) -> DataFrame:
    """Every same-day connection ``origin -> X -> dest`` over the given legs.

    ``legs`` are typed, already filtered flights carrying the eleven
    itinerary fields.  The self-join is an equi-join on (flight_date, hub)
    with the arrival-before-departure test as a residual, so Spark shuffles
    both sides on the day and the hub and never compares flights of
    different days.  Repeated legs each take part.  ``total_delay`` adds
    the two arrival delays (null if either is null).
    """
    first, second = leg_sides(legs, origin, dest, strict)
    return _pairs_between(first, second, with_total)


def _pair_free_rows(first: DataFrame, second: DataFrame, integral: bool = False,
                    airline: bool = False) -> DataFrame:
    """Per (day, hub, second-leg time): pairs, valued pairs and their delay sum.

    Both sides are reduced to one row per (day, hub, clock time) with a
    partial aggregate; a running sum in time order per (day, hub) then gives
    each second-leg time the totals of the first legs landing before it.
    With ``integral`` the delays are summed as longs (exact); with ``airline``
    there is a row for each airline of the second legs.
    """
    delay = F.col("arr_delay_minutes")
    value = delay.cast("long") if integral else delay
    zero = F.lit(0).cast("long") if integral else F.lit(0.0)

    def side(df: DataFrame, hub: str, time: str, tag: int) -> DataFrame:
        return df.select("flight_date", F.col(hub).alias("hub"), F.col(time).alias("t"),
                         (F.col("airline_id") if airline and not tag else F.lit(None)).cast("long").alias("airline_id"),
                         F.lit(tag).alias("tag"), delay.isNotNull().cast("long").alias("m"),
                         F.coalesce(value, zero).alias("s"))

    per_time = (side(first, "dest", "arr_time", 1).unionByName(side(second, "origin", "dep_time", 0))
                .where(F.col("flight_date").isNotNull() & F.col("t").isNotNull())
                .groupBy("flight_date", "hub", "t", "tag", "airline_id")
                .agg(F.count("*").alias("n"), F.sum("m").alias("m"), F.sum("s").alias("s")))
    # Second legs sort before first legs of the same time: the test is strict.
    before = (Window.partitionBy("flight_date", "hub").orderBy("t", "tag")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_first = F.col("tag") == 1
    running = per_time.select(
        "flight_date", "hub", "airline_id", "tag", "n", "m", "s",
        F.sum(F.when(is_first, F.col("n")).otherwise(0)).over(before).alias("n1"),
        F.sum(F.when(is_first, F.col("m")).otherwise(0)).over(before).alias("m1"),
        F.sum(F.when(is_first, F.col("s")).otherwise(zero)).over(before).alias("s1"))
    return (running.where((F.col("tag") == 0) & (F.col("n1") > 0))
            .select("flight_date", "hub", "airline_id",
                    (F.col("n") * F.col("n1")).alias("pairs"),
                    (F.col("m") * F.col("m1")).alias("valued"),
                    (F.col("s") * F.col("m1") + F.col("m") * F.col("s1")).alias("delay")))


def connection_delay_totals(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                            group_by: str | None = None, strict: bool = False) -> DataFrame:
    """Pair count, delay sum and mean delay of the two-leg connections,
    computed without enumerating the pairs.

    Pairs grow with the square of the flights per (day, hub); their count
    and delay totals do not need them.  For one second leg departing at t,
    the first legs it pairs with are those of the same day and hub that
    land before t, so

        pairs      = sum over second legs of  #first legs landing before t
        delay sum  = sum over second legs of  (sum of those first-leg delays
                                               + their count * own delay)

    Both sides are first reduced to one row per (day, hub, time) with a
    partial aggregate, then a running sum in time order per (day, hub)
    supplies the "landing before t" totals.  A window partition thus holds
    at most the number of distinct clock times of one day and hub, however
    many flights share them.  Pairs with a null delay count as pairs but
    not in the delay sum or mean, exactly as with the enumerated pairs.

    ``group_by`` is None (one row), "hub", "airline" (of the second leg) or
    "month" (year and month of the travel day).  Output columns: [group columns], pairs, delay_sum,
    average_delay.
    """
    first, second = leg_sides(legs, origin, dest, strict)
    contrib = _pair_free_rows(first, second, airline=group_by == "airline")
    if group_by is None:
        keys, key_names = [], []
    elif group_by == "hub":
        keys, key_names = [F.col("hub")], ["hub"]
    elif group_by == "airline":
        keys, key_names = [F.col("airline_id")], ["airline_id"]
    elif group_by == "month":
        keys = [F.year("flight_date").alias("year"), F.month("flight_date").alias("month")]
        key_names = ["year", "month"]
    else:
        raise ValueError("group_by must be None, 'hub', 'airline' or 'month'")
    totals = contrib.groupBy(*keys).agg(
        F.sum("pairs").alias("pairs"), F.sum("valued").alias("valued"),
        F.sum("delay").alias("delay"))
    valued = F.coalesce(F.col("valued"), F.lit(0))
    delay_sum = F.when(valued > 0, F.col("delay"))
    return totals.select(
        *key_names,
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        delay_sum.cast("double").alias("delay_sum"),
        (delay_sum / valued).cast("double").alias("average_delay"))


def connection_truncated_totals(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                                strict: bool = False) -> DataFrame:
    """One row: pairs, and delay_sum = the sum over pairs of the summed
    delay truncated toward zero (null when no pair has a delay).

    Exact without enumerating pairs of flights: when both delays are whole
    numbers the truncation changes nothing, so pairs of whole-number legs
    are totalled by the pair-free running sums in long arithmetic.  For
    pairs with a fractional delay on either leg, equal legs (same day, hub,
    clock time and delay) are counted first; each pair of such counts is
    truncated once and multiplied.
    """
    first, second = leg_sides(legs, origin, dest, strict)
    delay = F.col("arr_delay_minutes")
    whole = delay.isNull() | ((delay % F.lit(1.0)) == 0)
    free = _pair_free_rows(first.where(whole), second.where(whole), integral=True).select(
        "pairs", "valued", "delay")
    # Pairs with a fractional delay, in one equi-join: a fractional first
    # leg meets every second leg under route "any", a whole first leg meets
    # only fractional second legs under route "fractional".  Each second
    # leg is sent at most twice.
    first_routed = first.withColumn("route", F.when(whole, F.lit("fractional"))
                                    .otherwise(F.lit("any")))
    routes = F.when(whole, F.array(F.lit("any"))).otherwise(
        F.array(F.lit("any"), F.lit("fractional")))
    second_routed = second.withColumn("route", F.explode(routes))
    a = first_routed.groupBy("route", *[F.col(c).alias(f"leg1_{c}") for c in (
        "flight_date", "dest", "arr_time", "arr_delay_minutes")]).agg(F.count("*").alias("n1"))
    b = second_routed.groupBy(F.col("route").alias("route2"), *[F.col(c).alias(f"leg2_{c}") for c in (
        "flight_date", "origin", "dep_time", "arr_delay_minutes")]).agg(F.count("*").alias("n2"))
    mixed = a.join(b, connection_condition(a, b) & (a["route"] == b["route2"]), "inner")
    total = F.col("leg1_arr_delay_minutes") + F.col("leg2_arr_delay_minutes")
    times = F.col("n1") * F.col("n2")
    enumerated = mixed.select(
        times.alias("pairs"), (times * total.isNotNull().cast("long")).alias("valued"),
        (times * F.coalesce(total.cast("long"), F.lit(0).cast("long"))).alias("delay"))
    totals = free.unionByName(enumerated).agg(
        F.sum("pairs").alias("pairs"), F.sum("valued").alias("valued"),
        F.sum("delay").alias("delay"))
    return totals.select(
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.when(F.coalesce(F.col("valued"), F.lit(0)) > 0, F.col("delay")).cast("long")
        .alias("delay_sum"))
