"""Club facility reports: fees, maintenance labels, bookings and revenue.

The reports work on three frames: ``facilities`` (facid, name, membercost,
guestcost, monthlymaintenance), ``members`` (memid, surname, firstname,
joindate; member 0 is the guest account) and ``bookings`` (facid, memid,
slots, starttime).  Costs are per slot; guests pay the guest rate.
Facility and member tables are dimensions, joined to the booking fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

GUEST = 0


def paid_facilities(facilities: DataFrame) -> DataFrame:
    """Facilities charging members a fee, dearest first."""
    return facilities.where(F.col("membercost") > 0).select("name", "membercost") \
        .orderBy(F.desc("membercost"), "name")


def free_facility_count(facilities: DataFrame) -> DataFrame:
    """Number of facilities free for members."""
    return facilities.agg(F.count_if(F.col("membercost") == 0).alias("no_cost_facilities"))


def low_fee_facilities(facilities: DataFrame, ratio: float = 0.2) -> DataFrame:
    """Paid facilities whose member fee is below ``ratio`` of monthly upkeep."""
    pct = F.try_divide(F.col("membercost"), F.col("monthlymaintenance"))
    return facilities.where((F.col("membercost") > 0) & (pct < ratio)).select(
        "facid", "name", "membercost", "monthlymaintenance", pct.alias("cost_pct_main"))


def facility_cost_label(facilities: DataFrame, limit: float = 100.0) -> DataFrame:
    """'cheap' up to ``limit`` of monthly maintenance, else 'expensive'."""
    return facilities.select("name", "monthlymaintenance", F.when(
        F.col("monthlymaintenance") <= limit, "cheap").otherwise("expensive").alias("cost_scale"))


def latest_members(members: DataFrame) -> DataFrame:
    """The most recent non-guest sign-ups, ties included."""
    real = members.where(F.col("memid") != GUEST)
    last = real.agg(F.max("joindate").alias("joindate"))
    return real.join(F.broadcast(last), "joindate").select("surname", "firstname", "joindate")


def _member_label() -> F.Column:
    """Surname and first name; NULL if either is missing."""
    return F.when(F.col("memid") == GUEST, F.col("surname")) \
        .otherwise(F.concat("surname", F.lit(", "), "firstname"))


def booking_costs(bookings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Bookings with their cost: slots times the guest or member rate."""
    fac = facilities.select("facid", "name", "membercost", "guestcost")
    rate = F.when(F.col("memid") == GUEST, F.col("guestcost")).otherwise(F.col("membercost"))
    return bookings.join(fac, "facid").withColumn("cost", rate * F.col("slots"))


def costly_bookings(bookings: DataFrame, facilities: DataFrame, members: DataFrame,
                    day: str, limit: float = 30.0) -> DataFrame:
    """One day's bookings costing more than ``limit``, dearest first.

    The day filter is a half-open timestamp range, pushed to the booking
    scan before any join.
    """
    start = dt.datetime.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    day_rows = bookings.where((F.col("starttime") >= F.lit(start)) & (F.col("starttime") < F.lit(end)))
    costed = booking_costs(day_rows, facilities)
    mem = members.select("memid", "surname", "firstname")
    return costed.join(mem, "memid").where(F.col("cost") > limit).select(
        "name", _member_label().alias("memb_name"), "cost").orderBy(F.desc("cost"), "name", "memb_name")


def low_revenue_facilities(bookings: DataFrame, facilities: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Facilities whose total revenue is below ``limit``.

    Revenue is aggregated per facility on the booking side first (a partial
    aggregation), so only one row per facility meets the dimension.
    """
    is_guest = F.coalesce(F.col("memid") == GUEST, F.lit(False))
    slots = bookings.groupBy("facid", is_guest.alias("_guest")).agg(F.sum("slots").alias("_slots"))
    fac = facilities.select("facid", "name", "membercost", "guestcost")
    rate = F.when(F.col("_guest"), F.col("guestcost")).otherwise(F.col("membercost"))
    rev = (slots.join(fac, "facid").groupBy("facid", "name")
           .agg(F.sum(rate * F.col("_slots")).alias("total_rev")).select("name", "total_rev"))
    return rev.where(F.col("total_rev") < limit).orderBy(F.desc("total_rev"), "name")


def rows_with_ids(df: DataFrame, col: str, ids: list[int]) -> DataFrame:
    """All columns of the rows whose ``col`` is in ``ids`` (pushed to the scan)."""
    return df.where(F.col(col).isin(list(ids)))


def facilities_by_id(spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Part rows standing for facilities, selected by id list."""
    return rows_with_ids(read_table(spark, data_dir, "part"), "p_partkey", list(ids))


FACILITIES_BY_ID_SQL = "SELECT * FROM part WHERE p_partkey IN (1, 5)"


def facility_users(spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Distinct (customer, part) pairs of line items for the listed parts.

    A line item is a booking; its member is the order's customer.  The id
    filter reaches the line-item scan; the dimensions join afterwards.
    """
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey") \
        .where(F.col("l_partkey").isin(list(ids)))
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    pairs = (li.join(orders, li.l_orderkey == orders.o_orderkey)
             .join(cust, F.col("o_custkey") == cust.c_custkey)
             .select("c_custkey", F.col("l_partkey").alias("p_partkey")).distinct())
    named = pairs.join(cust, "c_custkey").join(part, "p_partkey", "left")
    return named.select("c_custkey", F.col("c_name").alias("member"), "p_partkey",
                        F.col("p_name").alias("facility"))


FACILITY_USERS_SQL = """
SELECT DISTINCT c.c_custkey, c.c_name AS member, l.l_partkey AS p_partkey, p.p_name AS facility
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN part p ON p.p_partkey = l.l_partkey
WHERE l.l_partkey IN (1, 5)
"""
