"""Link analysis that groups related alerts across customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode

from tillwatch.functions import clock, geo, money
from tillwatch.operators.components import with_component
from tillwatch.operators.skew import salted_join
from tillwatch.plans.triage.queue import read_served_alerts
from tillwatch.sources.scratch import materialize

HOTSPOT_CELLS_PER_DEGREE = 64

# Cell ID = row * width + column. The width is twice the longitude range, so neighbour offsets
# never wrap around at the antimeridian.
_GRID_ROW_WIDTH = 2 * 360 * HOTSPOT_CELLS_PER_DEGREE
# Offsets to the east and the three northern neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = (1, _GRID_ROW_WIDTH - 1, _GRID_ROW_WIDTH, _GRID_ROW_WIDTH + 1)


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells containing alerts into hotspots using connected components.

    Each hotspot is identified by the westernmost cell in its southernmost row.
    """
    cell_alerts = materialize(
        read_served_alerts(spark, data_dir)
        .filter(geo.has_valid_coordinates(geo.TRANSACTION_COORDS))
        .groupBy(
            *geo.grid_cell(geo.TRANSACTION_COORDS, HOTSPOT_CELLS_PER_DEGREE),
            "customer_id"
        )
        .agg(count("*").alias("alerts"), money.total("amount").alias("amount"))
        .withColumn(
            "cell", col("cell_row").cast("bigint") * _GRID_ROW_WIDTH + col("cell_col")
        )
    )
    cells = cell_alerts.select("cell").distinct()
    neighbours = explode(
        array(*(col("cell") + offset for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(col("cell").alias("source"), neighbours.alias("target")).join(
        cells.toDF("target"), "target", "left_semi"
    )
    min_row = F.min("cell_row")
    return (
        with_component(cell_alerts, "cell", edges)
        .groupBy("component")
        .agg(
            min_row.alias("cell_row"),
            (F.min("cell") - min_row.cast("bigint") * _GRID_ROW_WIDTH)
            .cast("int")
            .alias("cell_col"),
            count_distinct("cell").alias("cells"),
            F.sum("alerts").alias("alerts"),
            count_distinct("customer_id").alias("customers"),
            money.total("amount").alias("alert_amount"),
        )
        .drop("component")
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers whose alerts share a location and date, for joint investigation.

    Each customer is linked to the minimum customer ID for that location and date. This gives the
    same connected components as pairwise links, with one edge per visit even at busy locations.
    """
    join_keys = [*geo.TRANSACTION_COORDS, "txn_date"]
    visits = materialize(
        read_served_alerts(spark, data_dir)
        .groupBy(
            *geo.TRANSACTION_COORDS,
            clock.utc_date("timestamp").alias("txn_date"),
            "customer_id"
        )
        .agg(count("*").alias("alerts"))
    )
    geolocated = visits.filter(geo.has_valid_coordinates(geo.TRANSACTION_COORDS))
    hubs = geolocated.groupBy(*join_keys).agg(F.min("customer_id").alias("target"))
    edges = (
        salted_join(geolocated, hubs, join_keys, "customer_id")
        .select(col("customer_id").alias("source"), "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    customers = materialize(
        visits.groupBy("customer_id").agg(F.sum("alerts").alias("alerts"))
    )
    members = materialize(with_component(customers, "customer_id", edges))
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("alerts").alias("group_alerts"),
    )
    return salted_join(members, groups, ["component"], "customer_id").drop(
        "component", "alerts"
    )
