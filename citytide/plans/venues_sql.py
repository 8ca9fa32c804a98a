"""DuckDB SQL for the venue reports. These queries compute all pairwise distances, so use them only on small tables."""

from citytide.sources.feeds_sql import is_decimal

_DISTANCE_CTES = f"""
    texts AS (
        SELECT if(abs(try_cast(lot AS DOUBLE)) > 90, lat, lot) AS latitude,
            if(abs(try_cast(lot AS DOUBLE)) > 90, lot, lat) AS longitude, count(*) AS listings
        FROM cultural_event WHERE {is_decimal("lot")} AND {is_decimal("lat")} GROUP BY ALL),
    venues AS (
        SELECT [latitude, longitude] AS venue, listings,
            try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
        FROM texts WHERE north <> 0 AND east <> 0 AND abs(north) <= 90 AND abs(east) <= 180),
    distances AS (
        SELECT a.venue, b.venue AS near, b.listings AS near_listings,
            2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.north - a.north) / 2), 2)
                + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(b.east - a.east) / 2), 2))))
                AS distance_m
        FROM venues a JOIN venues b ON a.venue <> b.venue)"""

NEARBY_VENUES = f"""
    WITH {_DISTANCE_CTES}
    SELECT venue[1] AS latitude, venue[2] AS longitude,
        (row_number() OVER (PARTITION BY venue ORDER BY distance_m, near))::INTEGER AS neighbour_no,
        near[1] AS near_latitude, near[2] AS near_longitude, distance_m, near_listings
    FROM distances WHERE distance_m <= 1000 QUALIFY neighbour_no <= 3"""

VENUE_CLUSTERS = f"""
    WITH RECURSIVE {_DISTANCE_CTES},
    steps AS MATERIALIZED (SELECT venue AS here, near AS there FROM distances WHERE distance_m <= 250),
    reached(venue, other) AS (
        SELECT venue, venue FROM venues UNION SELECT venue, there FROM reached JOIN steps ON other = here)
    SELECT venue[1] AS latitude, venue[2] AS longitude,
        min(other)[1] AS cluster_latitude, min(other)[2] AS cluster_longitude, count(*) AS cluster_venues
    FROM reached GROUP BY venue"""
