"""Match streaming page views to the clicks that follow them.

A stream-stream join would compare each of a visitor's views with each of their clicks in a single task.
With time bucketed into slots as long as the attribution window, only two clicks matter for the views in
a slot: the last click of that slot and the first of the next. Matching is therefore a streaming aggregation
per visitor and slot, and a micro-batch updates only the slots that its rows affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.clock import MINUTE, floor_to, format_interval, is_near_arrival
from hitloom.operators.events import is_click, is_view, get_visitor_events
from hitloom.streaming.live_view import AppendOnlyView
from hitloom.streaming.timeliness import CLOCK_TOLERANCE, max_out_of_orderness


class EngagedViews(AppendOnlyView):
    """Page views followed by a click from the same visitor within ``attribution_window``, each appended once.

    A view is emitted in the first micro-batch by which both it and its click have arrived. To mitigate skew
    from high-volume visitors, a slot's views are salted into ``num_salts`` buckets (the ``lane`` column) and
    clicks are replicated to every bucket. The watermark evicts slots that can no longer change.
    """

    schema = "msg_id bigint, app string, uid string, url string, ts bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attribution_window: int = MINUTE,
        tolerance: int = CLOCK_TOLERANCE,
        num_salts: int = 4,
    ) -> None:
        super().__init__(spark, path)
        self._reaction = attribution_window
        self._tolerance = tolerance
        self._lanes = num_salts

    def prepare(self, feed: DataFrame) -> DataFrame:
        event_slot = floor_to("ts", self._reaction)
        view_salt = F.pmod(F.hash("msg_id"), F.lit(self._lanes))
        slots = F.when(is_view(), F.array(event_slot)).otherwise(
            F.array(event_slot, event_slot - self._reaction)
        )
        salts = F.when(is_view(), F.array(view_salt)).otherwise(
            F.lit(list(range(self._lanes)))
        )
        return (
            get_visitor_events(feed.filter(is_view() | is_click()))
            .filter(is_near_arrival("ts", self._tolerance))
            .withColumn("slot", F.explode(slots))
            .withColumn("lane", F.explode(salts))
            # current_timestamp() is constant within a micro-batch, even on replay.
            .withColumns(
                {"slot": F.timestamp_millis("slot"), "seen": F.current_timestamp()}
            )
            .withWatermark(
                "slot",
                format_interval(
                    max_out_of_orderness(self._tolerance) + 2 * self._reaction
                ),
            )
            .groupBy("slot", "app", "uid", "lane")
            .agg(
                F.collect_set(
                    F.when(is_view(), F.struct("msg_id", "url", "ts", "seen"))
                ).alias("views"),
                F.collect_set(F.when(is_click(), F.struct("ts", "seen"))).alias(
                    "clicks"
                ),
                F.max("seen").alias("now"),
            )
        )

    def new_rows(self, updates: DataFrame) -> DataFrame:
        earlier_clicks = F.filter("clicks", lambda click: click["seen"] < F.col("now"))
        boundary_cols = {
            "clicks": self._deciding(F.col("clicks")),
            "earlier_clicks": self._deciding(earlier_clicks),
        }
        views = updates.withColumns(boundary_cols).select(
            "app", "uid", "now", *boundary_cols, F.inline("views")
        )
        already_emitted = (F.col("seen") < F.col("now")) & self._is_followed(
            F.col("earlier_clicks")
        )
        engaged_views = views.filter(self._is_followed(F.col("clicks"))).groupBy(
            "msg_id", "app", "uid", "url", "ts"
        )
        return engaged_views.agg(
            F.count_if(already_emitted).alias("publications")
        ).filter("publications = 0")

    def _deciding(self, clicks: Column) -> Column:
        slot_end = F.unix_millis("slot") + self._reaction
        return F.struct(
            F.array_max(F.filter(clicks["ts"], lambda ts: ts < slot_end)).alias("last"),
            F.array_min(F.filter(clicks["ts"], lambda ts: ts >= slot_end)).alias(
                "next"
            ),
        )

    def _is_followed(self, boundary_clicks: Column) -> Column:
        return (boundary_clicks["last"] >= F.col("ts")) | (
            boundary_clicks["next"] <= F.col("ts") + self._reaction
        )
