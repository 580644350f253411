"""Sales seen over time: subtotals, sale periods, returning customers, and the last price before a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sales_cube(wide: DataFrame) -> DataFrame:
    """Totals of the wide rows by sale year, make and seller, with every subtotal.

    ``all_years``, ``all_makes`` and ``all_sellers`` tell a subtotal from the group of a missing value.
    """
    keys = {"sale_year": F.year("sale_date"), "car_make": F.col("car_make"), "sales_person_name": F.col("sales_person_name")}
    rows = wide.select(*[c.alias(k) for k, c in keys.items()], "sale_price", "comm_earned", "customer_name")
    return (
        rows.cube(*keys)
        .agg(
            *[F.grouping(k).cast("boolean").alias(flag) for k, flag in zip(keys, ("all_years", "all_makes", "all_sellers"))],
            F.count(F.lit(1)).alias("units"),
            F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
            F.coalesce(F.sum("comm_earned"), F.lit(0)).cast("decimal(20,2)").alias("total_commission"),
            F.countDistinct("customer_name").alias("customers"),
        )
        .where("units > 0")  # an empty table has no grand total
    )


def _month_number(day: str):
    return F.year(day) * 12 + F.month(day)


def car_sale_periods(fact: DataFrame, car_dim: DataFrame) -> DataFrame:
    """The runs of successive months in which each car was sold, and the months without a sale before them.

    Rows are summed by car and month first, so a window never holds more rows of a car than there are months.
    """
    months = fact.groupBy("car_id", _month_number("sale_date").alias("month")).agg(
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("units"), F.sum("sale_price").alias("revenue")
    )
    by_month = Window.partitionBy("car_id").orderBy("month")
    gap = (F.col("month") - F.lag("month").over(by_month) - 1).alias("gap")
    runs = months.select("*", gap).withColumn("run", F.count_if(F.col("gap") > 0).over(by_month))
    periods = runs.groupBy("car_id", "run").agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.max(F.when(F.col("gap") > 0, F.col("gap"))).cast("int").alias("gap_months"),
    )
    return periods.join(car_dim.select("car_id", "car_make", "car_model", "car_year"), "car_id", "left").select(
        "car_id", "car_make", "car_model", "car_year", "first_sale", "last_sale", "units", "revenue", "gap_months"
    )


def customer_return_curve(fact: DataFrame) -> DataFrame:
    """The share of customers who have bought again after so many months.

    Customers who have not returned count for as long as they were seen. There is one row per month, so the
    running product needs no partitions.
    """
    first = fact.where("customer_name is not null").groupBy("customer_name").agg(F.min("sale_date").alias("first"))
    later = fact.join(first, "customer_name").where(F.col("sale_date") > F.col("first"))
    returns = later.groupBy("customer_name").agg(F.min("sale_date").alias("return"))
    last = fact.agg(F.max("sale_date").alias("last"))
    waits = first.join(returns, "customer_name", "left").join(F.broadcast(last))  # one row
    waited = waits.withColumn("until", F.coalesce("return", "last")).select(
        (_month_number("until") - _month_number("first")).alias("months"), F.col("return").isNotNull().alias("back")
    )
    counts = waited.groupBy("months").agg(F.count(F.lit(1)).alias("customers"), F.count_if("back").alias("returned"))
    every = counts.agg(F.max("months").alias("most")).where("most is not null").select(F.explode(F.sequence(F.lit(0), "most")).alias("months"))
    table = every.join(counts, "months", "left").fillna(0)
    onwards = Window.orderBy("months").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumn("at_risk", F.sum("customers").over(onwards))
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return table.select("months", "at_risk", "returned", (1 - left).alias("share_returned"))


def price_as_of_sale(pending: DataFrame, fact: DataFrame) -> DataFrame:
    """Each pending sale beside the price of the car's last published sale up to its day.

    A published row with the pending sale's own ``sale_id`` is what it corrects and does not count. The fact
    is reduced to two sales of different ids per car and day, so that one is left for every pending sale;
    the last of them is carried on to the days of pending sales. No window holds more rows of a car than
    there are days, however often it sells.
    """
    sales = fact.where("sale_price is not null and sale_id is not null").groupBy("car_id", "sale_date", "sale_id").agg(F.max("sale_price").alias("price"))
    dearest = Window.partitionBy("car_id", "sale_date").orderBy(F.desc("price"), "sale_id")
    ranked = sales.withColumn("place", F.row_number().over(dearest)).where("place <= 2")
    match = F.struct("sale_id", F.col("sale_date").alias("day"), "price")
    days = ranked.groupBy("car_id", "sale_date").agg(
        F.max(F.when(F.col("place") == 1, match)).alias("best"), F.max(F.when(F.col("place") == 2, match)).alias("other")
    )
    by_day = Window.partitionBy("car_id").orderBy("sale_date")
    before, other_before = F.lag("best").over(by_day), F.lag("other").over(by_day)
    # The last sale of an earlier day with another id than the day's best; days that repeat one sale pass it on.
    earlier = F.when(before["sale_id"] != F.col("best.sale_id"), before).otherwise(other_before)
    days = days.withColumn("earlier", earlier)
    days = days.withColumn("earlier", F.last("earlier", ignorenulls=True).over(by_day))
    found = days.select("car_id", "sale_date", F.struct("best", F.coalesce("other", "earlier").alias("next")).alias("found"))
    asked = pending.select("car_id", "sale_date").distinct()
    carried = asked.join(found, ["car_id", "sale_date"], "full").withColumn("found", F.last("found", ignorenulls=True).over(by_day))
    last = F.when(F.col("found.best.sale_id").eqNullSafe(F.col("sale_id")), F.col("found.next")).otherwise(F.col("found.best"))
    rows = pending.join(carried, ["car_id", "sale_date"], "left").withColumn("last", last)
    change = F.when(F.col("last.price") != 0, F.col("sale_price").cast("double") / F.col("last.price").cast("double") - 1)
    return rows.select(
        "sale_id", "car_id", "sale_date", "sale_price", F.col("last.day").alias("last_sale_date"), F.col("last.price").alias("last_price"), change.alias("change")
    )
