"""Attribute completed orders to marketing campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import DAY
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import is_view, get_timestamped_records
from hitloom.operators.ordered import with_preceding_aggregate, with_prefix_sums
from hitloom.operators.parsing import drop_rejected, parse_requests
from hitloom.plans.navigation import GOAL_PAGE
from hitloom.workspace import materialize

_CAMPAIGN = ("utm_source", "utm_campaign")
_OPENS, _TOUCHES, _CLOSES = range(3)


def campaign_attribution(
    records: DataFrame, goal: str = GOAL_PAGE, lookback: int = 7 * DAY
) -> DataFrame:
    """Attribute orders to campaigns using ``first_touch``, ``last_touch`` and linear (``even_share``) models.

    An order is a view of ``goal``. Its touches are the same client's requests with a ``utm_source`` in the
    ``lookback`` window. Unattributed orders go to a row with null keys. Each ``msg_id`` counts once.

    To avoid a range join, each client's touches are numbered so that an order covers an index range.
    The order's share is added at the start of the range and subtracted after its end in a running sum.
    """
    is_order = is_view() & (F.col("url") == goal)
    is_touch = all_non_empty("utm_source")
    time, kind = F.col("time_local"), F.col("kind")
    kinds = F.array(
        F.when(is_order, _OPENS), F.when(is_touch, _TOUCHES), F.when(is_order, _CLOSES)
    )
    events = (
        drop_rejected(
            parse_requests(get_timestamped_records(records), ["evt", "url", *_CAMPAIGN])
        )
        .withColumn("kind", F.explode(kinds))
        .withColumns(
            {
                "client": http.client(),
                "time": F.when(kind == _OPENS, time - lookback).otherwise(time),
            }
        )
        .filter(kind.isNotNull() & all_non_empty("client"))
        .select(
            "client", "time", "kind", "msg_id", F.struct(*_CAMPAIGN).alias("campaign")
        )
    )
    events = materialize(events.distinct(), "touches")
    events = with_prefix_sums(
        events,
        {"number": (kind == _TOUCHES).cast("int")},
        ["client"],
        ["time", "kind", "msg_id"],
    )
    orders = events.filter(kind != _TOUCHES).groupBy("client", "msg_id")
    orders = orders.agg(F.min("number").alias("start"), F.max("number").alias("end"))

    attributed = _attribute_touches(
        events.filter(kind == _TOUCHES), orders.filter("start < end")
    )
    totals = [
        F.sum(name).alias(name) for name in ("first_touch", "last_touch", "even_share")
    ]
    unattributed = orders.filter("start = end").select(
        *(F.lit(1).alias(name) for name in attributed.columns[1:])
    )
    campaigns = (
        attributed.unionByName(unattributed, allowMissingColumns=True)
        .groupBy("campaign")
        .agg(*totals)
    )
    return campaigns.select(
        "campaign.*", "first_touch", "last_touch", F.col("even_share").cast("double")
    )


def _attribute_touches(touches: DataFrame, orders: DataFrame) -> DataFrame:
    # Decimals cancel exactly, so a touch with no attributed orders has a share of exactly zero.
    share = (F.lit(1).cast("decimal(1, 0)") / (F.col("end") - F.col("start"))).cast(
        "decimal(18, 17)"
    )
    start = F.col("start")
    end = F.col("end")
    zero = F.lit(0).cast("decimal(18, 17)")
    delta_rows = [(start, 1, 0, share), (end - 1, 0, 1, zero), (end, 0, 0, -share)]
    columns = ("number", "first_touch", "last_touch", "change")
    stacked = F.stack(
        F.lit(len(delta_rows)), *(F.lit(value) for row in delta_rows for value in row)
    )
    deltas = orders.select("client", stacked.alias(*columns))
    touch_deltas = (
        deltas.unionByName(touches, allowMissingColumns=True)
        .groupBy("client", "number")
        .agg(
            F.max("campaign").alias("campaign"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in columns[1:])
        )
        .withColumn("slice", F.shiftright("number", 18))
    )
    shares = with_preceding_aggregate(
        touch_deltas, "before", F.sum, F.col("change"), ["client"], ["number"]
    )
    shares = shares.withColumn(
        "even_share", F.zeroifnull("before").cast("decimal(30, 17)") + F.col("change")
    )
    return shares.filter("even_share > 0").select(
        "campaign", "first_touch", "last_touch", "even_share"
    )
