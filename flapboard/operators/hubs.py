"""Resolve requested stations to hubs by id, UIC code or name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from flapboard.functions.frames import join_summary
from flapboard.functions.text import case_key, clean_text


def with_requested_hub(requests: DataFrame, hubs: DataFrame) -> DataFrame:
    """Resolve each ``requested_station`` to a ``hub`` and add the ``poll_target`` to query.

    ``hub`` is a struct of ``station_id``, ``name`` and ``matched_by``, or null. Match precedence is
    id, then UIC code, then case-insensitive name, with ties broken by the smallest id. Unmatched
    requests are passed through, since the feed may know a station that we do not.
    """
    requested = clean_text("requested_station")
    join_keys = {
        "id": (requested, col("station_id")),
        "uic": (requested, col("uic_code")),
        "name": (case_key(requested), case_key("name")),
    }
    for method, (request_key, hub_key) in join_keys.items():
        hub = expr(
            f"min(struct(station_id, name, '{method}' AS matched_by)) AS hub_by_{method}"
        )
        lookup = hubs.groupBy(hub_key.alias("spelling")).agg(hub)
        requests = join_summary(
            requests.withColumn("spelling", request_key), lookup, "spelling"
        )
    candidates = [f"hub_by_{method}" for method in join_keys]
    resolved = requests.withColumn("hub", coalesce(*candidates)).drop(
        "spelling", *candidates
    )
    return resolved.withColumn("poll_target", coalesce("hub.station_id", requested))
