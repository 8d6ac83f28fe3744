"""Geographic breakdowns of transactions and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    grouping,
    lit,
    when,
)

from tillwatch.functions import activity, geo
from tillwatch.operators.skew import salted_join
from tillwatch.sources.inputs import read_cities, read_input

# Exclusive upper bound of each distance band, in kilometres. Any other distance is "remote".
DISTANCE_BANDS = {"local": 50, "regional": 500, "far": 5000}

# Cells per degree at each zoom level. Powers of two, so coarse cells are unions of fine ones.
ZOOM_LEVELS = (1, 8, 64)


def city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, alerts, customers and visitor activity per city, with a grand total."""
    served = read_input(spark, data_dir, "served_txns")
    return city_figures(served, read_input(spark, data_dir, "cardholders"))


def city_figures(served: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Compute ``city_rollup`` for any table of scored transactions."""
    home_cities = cardholders.select("customer_id", "customer_home_city")
    visitor_metrics = {
        f"visitor_{name}": F.sum(when(col("is_visitor"), col(name)).otherwise(0))
        for name in ("transactions", "alerts")
    }
    return (
        served.groupBy("customer_id", "transaction_city")
        .agg(*activity.activity_aggregates())
        .join(home_cities, "customer_id", "left")
        .withColumn("is_visitor", col("transaction_city") != col("customer_home_city"))
        .rollup("transaction_city")
        .agg(
            grouping("transaction_city").cast("int").alias("is_total"),
            *activity.rollup_aggregates(),
            count_distinct("customer_id").alias("customers"),
            *(metric.alias(name) for name, metric in visitor_metrics.items()),
        )
        .select(
            "is_total",
            "transaction_city",
            *activity.kpi_columns(),
            "customers",
            *visitor_metrics,
        )
    )


def alerts_by_risk_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by customer risk score and distance from home."""
    distance = col("distance_km")
    band = coalesce(
        *(
            when(distance < upper_bound, name)
            for name, upper_bound in DISTANCE_BANDS.items()
        ),
        when(distance.isNotNull(), "remote").otherwise("unknown"),
    )
    served = read_input(spark, data_dir, "served_txns")
    return (
        salted_join(served, read_input(spark, data_dir, "cardholders"), ["customer_id"])
        .withColumn(
            "distance_km", geo.distance_km(geo.HOME_COORDS, geo.TRANSACTION_COORDS)
        )
        .groupBy("risk_score", band.alias("distance_band"))
        .agg(*activity.activity_aggregates(), avg(distance).alias("mean_distance_km"))
        .select(
            "risk_score", "distance_band", *activity.kpi_columns(), "mean_distance_km"
        )
    )


def map_grid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transactions with valid coordinates into map markers at three zoom levels.

    Transactions are aggregated once on the finest grid, then rolled up to the coarser levels.
    """
    max_zoom = max(ZOOM_LEVELS)
    cells = (
        read_input(spark, data_dir, "served_txns")
        .filter(geo.has_valid_coordinates(geo.TRANSACTION_COORDS))
        .groupBy(*geo.grid_cell(geo.TRANSACTION_COORDS, max_zoom))
        .agg(
            *activity.activity_aggregates(),
            *(F.sum(axis).alias(axis) for axis in geo.TRANSACTION_COORDS),
        )
    )
    scaled_cell_cols = [
        floor(col(name) * col("cells_per_degree") / max_zoom).cast("int").alias(name)
        for name in ("cell_row", "cell_col")
    ]
    return (
        cells.withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .groupBy("cells_per_degree", *scaled_cell_cols)
        .agg(
            *activity.rollup_aggregates(),
            (F.sum("latitude") / F.sum("transactions")).alias("marker_lat"),
            (F.sum("longitude") / F.sum("transactions")).alias("marker_lon"),
        )
        .drop("total_amount", "scored", "probability_sum")
    )


def geocode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing or invalid transaction and home coordinates with their city's centre."""
    cities = read_cities(spark, data_dir)
    served = read_input(spark, data_dir, "served_txns")
    cardholders = read_input(spark, data_dir, "cardholders")
    transactions = _with_coordinates(
        served, geo.TRANSACTION_COORDS, "transaction_city", cities, "location_source"
    )
    home_locations = _with_coordinates(
        cardholders, geo.HOME_COORDS, "customer_home_city", cities, "home_source"
    )
    return (
        salted_join(transactions, home_locations, ["customer_id"])
        .select(
            "transaction_id",
            *geo.TRANSACTION_COORDS,
            "location_source",
            *geo.HOME_COORDS,
            "home_source",
        )
        .fillna({"home_source": "unknown"})
    )


def _with_coordinates(
    df: DataFrame,
    coord_cols: geo.CoordinateColumns,
    city_col: str,
    cities: DataFrame,
    source_col: str,
) -> DataFrame:
    has_valid_coords = geo.has_valid_coordinates(coord_cols)
    geocoded_cols = {
        axis: when(has_valid_coords, col(axis)).otherwise(col(centre_col))
        for axis, centre_col in zip(coord_cols, ("city_lat", "city_lon"))
    }
    geocoded_cols[source_col] = (
        when(has_valid_coords, "reported")
        .when(col("city").isNotNull(), "city")
        .otherwise("unknown")
    )
    joined = df.join(cities, col(city_col) == col("city"), "left")
    return joined.withColumns(geocoded_cols).drop(*cities.columns)
