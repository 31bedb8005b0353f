"""Stored events are corrected in both tables or in neither, and questions are answered one by one.

The tables are small and made up here: one productivity tile, a few species records and one land-cover scene.
"""

import datetime as dt
import math
from types import SimpleNamespace

import pytest
from ecograph.plans import updates
from ecograph.sources.schemas import KG_ENRICHED, RAW_TABLES

TIME = dt.datetime(2024, 3, 10, 12)


def _rows(spark, schema, *rows):
    """Rows given by some of their columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in rows], schema)


def _event(name, lat, lon, place="Town", **more):
    return {"event_id": name, "latitude": lat, "longitude": lon, "location_context": place, "event_timestamp": TIME,
            "subject_entity": f"{name} mine", "relationship": "pollutes", "object_entity": "river", "country_code": "NP",
            "dominant_land_cover": "no_image", "gbif_species_richness": 0, "article_id": name, **more}


@pytest.fixture(scope="module")
def tables(spark):
    def square(west, south, east, north):
        corners = [(west, south), (east, south), (east, north), (west, north), (west, south)]
        return [[{"lon": x, "lat": y} for x, y in corners]]

    def table(name, *rows):
        return _rows(spark, RAW_TABLES[name], *rows)

    pixels = [{"scene_id": 1, "latitude": 28.0 + i * 0.003, "longitude": 84.0 + j * 0.003, "crops": 0.9, "water": 0.1}
              for i in range(-2, 3) for j in range(-2, 3)]
    return SimpleNamespace(
        npp_tiles=table("npp_tiles", {"tile_id": 1, "year": 2024, "npp": 5000,
                                      "geography_polygon": square(83.99, 27.99, 84.01, 28.01)}),
        occurrences=table("occurrences", *[{"gbifid": i, "species": s, "decimallatitude": 28.001, "decimallongitude": 84.0}
                                           for i, s in enumerate(["a", "b", "b", None])]),
        scenes=table("scenes", {"scene_id": 1, "start_time": dt.datetime(2024, 3, 1), "west": 83.9, "south": 27.9,
                                "east": 84.1, "north": 28.1, "pixel_deg": 0.003}),
        pixels=table("pixels", *pixels),
        gazetteer=table("gazetteer", {"place_id": 1, "name": "Town", "latitude": 28.0, "longitude": 84.0},
                        {"place_id": 2, "name": "town", "latitude": 10.0, "longitude": 20.0},
                        {"place_id": 3, "name": "Even", "latitude": 30.0, "longitude": 30.0}))


def _measures(table):
    columns = ["event_id", "latitude", "longitude", *updates.MEASURES]
    return {r.event_id: tuple(r)[1:] for r in table.select(*columns).collect()}


NEW = (0.5, 2, "crops")


@pytest.mark.parametrize("kind", ["npp_tiles", "occurrences", "scenes"])
def test_each_kind_of_new_row_is_noticed(spark, tables, kind):
    near = {"npp_tiles": updates.near_new_tiles, "occurrences": updates.near_new_records,
            "scenes": updates.near_new_scenes}[kind]
    events = _rows(spark, KG_ENRICHED, _event("near", 28.0, 84.0), _event("far", 40.0, 84.0))
    assert [r.event_id for r in near(events, getattr(tables, kind)).collect()] == ["near"]
