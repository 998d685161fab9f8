"""What owners try to trade: orders in the bodies of API requests, set against the stored daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.logline import written_number
from kestrel.functions.timefn import REPORTING_ZONE, local_date

AMOUNT = "decimal(38,10)"


def _text(name: str) -> Column:
    """A member of an order that is a JSON string, else NULL."""
    member = F.try_variant_get("item", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get("item", f"$.{name}", "string"))


def _amount(name: str) -> Column:
    """A member of an order that is a number, or text that is one."""
    text = F.try_variant_get("item", f"$.{name}", "string")
    return F.when(written_number(text).isNotNull(), text.try_cast(AMOUNT))


def placed_orders(requests: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Every order that a request places, alone or in an ``orders`` array: ``dt, symbol, paper, side, qty, limit_price``.

    Requests that are equal in all columns count once. An order needs a symbol, a side and a positive quantity.
    """
    posts = requests.where((F.upper("method") == "POST") & F.col("path").contains("/orders")).distinct()
    document = F.try_parse_json("body")
    several = F.try_variant_get(document, "$.orders", "array<variant>")
    items = posts.select(local_date(F.col("ts"), zone).alias("dt"), F.col("path").contains("/papertrader/").alias("paper"),
                         F.explode(F.coalesce(several, F.array(document))).alias("item"))
    orders = items.select("dt", _text("symbol").alias("symbol"), "paper", _text("side").alias("side"), _amount("qty").alias("qty"),
                          _amount("limit_price").alias("limit_price"))
    return orders.where((F.col("symbol") != "") & F.col("side").isin("buy", "sell") & (F.col("qty") > 0))


def order_flow(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """Orders and quantities per day, symbol and kind of account, and how many limit prices lay within the day's reach.

    A limit to buy is reached at or above the day's low, one to sell at or below its high; without a stored bar that is unknown (NULL).
    """
    # Orders alike in all that matters are one row before they meet the bars, so a busy symbol brings few.
    alike = orders.groupBy("dt", "symbol", "paper", "side", "limit_price").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))
    reach = bars.groupBy(F.col("asof").alias("dt"), "symbol").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    buys = F.col("side") == "buy"
    hit = F.when(buys, F.col("limit_price") >= F.col("low")).otherwise(F.col("limit_price") <= F.col("high"))

    def total(condition: Column, value: str) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    return alike.join(reach, ["dt", "symbol"], "left").groupBy("dt", "symbol", "paper").agg(
        F.sum("n").alias("orders"), total(buys, "qty").cast(AMOUNT).alias("buy_qty"), total(~buys, "qty").cast(AMOUNT).alias("sell_qty"),
        total(F.col("limit_price").isNotNull(), "n").alias("limit_orders"),
        F.when(F.max("low").isNotNull(), total(hit, "n")).alias("reached"))
