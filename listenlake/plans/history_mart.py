"""A point-in-time mart built from the stored dimension histories."""

from pyspark.sql import DataFrame

from listenlake.analytics.engagement import episode_engagement
from listenlake.analytics.point_in_time import show_country_engagement
from listenlake.plans.warehouse import Warehouse
from listenlake.sources.tables import publish

HISTORY_MART = "mart_show_country_engagement"


def publish_history_mart(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Create or replace the mart of engagement by show and country as of each staged event.

    Registers the history SQL views and reads the dimensions from them; extracts are not reread.
    """
    for name, df in warehouse.history_views().items():
        df.createOrReplaceTempView(name)
    users, episodes = map(warehouse.spark.table, ("users_history", "episodes_history"))
    mart_df = show_country_engagement(episode_engagement(events), users, episodes)
    return publish(mart_df, warehouse.marts, HISTORY_MART)
