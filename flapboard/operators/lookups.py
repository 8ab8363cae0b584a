"""Dimension lookup joins.

The station and vehicle dimensions grow with the network, so these joins have no broadcast hint.
Spark broadcasts a side that it measures as small, and otherwise splits skewed shuffle partitions.
"""

from pyspark.sql import DataFrame

from flapboard.functions.codes import HOME_COUNTRY


def with_station(df: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Join station attributes; by default, rows with no matching station are dropped."""
    attributes = stations.selectExpr(
        "station_id",
        "name AS station_name",
        "standard_name AS station_standard_name",
        "country_code AS station_country",
        "latitude AS station_latitude",
        "longitude AS station_longitude",
        "is_hub AS station_is_hub",
    )
    return df.join(attributes, "station_id", how)


def with_destination(
    df: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join destination attributes; by default, they are null for unmatched rows."""
    attributes = stations.selectExpr(
        "station_id AS destination_station_id",
        "name AS destination_name",
        "country_code AS destination_country",
        f"country_code != '{HOME_COUNTRY}' AS is_international",
    )
    return df.join(attributes, "destination_station_id", how)


def with_vehicle(
    df: DataFrame, vehicles: DataFrame, vehicle_types: DataFrame
) -> DataFrame:
    """Join vehicle and vehicle type attributes, dropping rows for which either is missing."""
    vehicle_attributes = vehicles.selectExpr(
        "vehicle_id",
        "short_name AS vehicle_name",
        "vehicle_number",
        "type_code AS vehicle_type_code",
        "service_line",
    )
    type_attributes = vehicle_types.selectExpr(
        "type_code AS vehicle_type_code",
        "label AS vehicle_type",
        "is_documented AS type_is_documented",
    )
    return df.join(vehicle_attributes, "vehicle_id").join(
        type_attributes, "vehicle_type_code"
    )
