"""The spatial search and the repaired history against plain versions."""

import math
import os
import random

import pytest

from oracle import compare
from wavereg.operators import nearest
from wavereg.plans import repair


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job, sql", [(nearest.nearest_cochannel_licence_job, nearest.NEAREST_COCHANNEL_LICENCE_SQL),
                                      (repair.repaired_register_history_job, repair.REPAIRED_REGISTER_HISTORY_SQL)])
def test_matches_reference_sql(spark, data_root, dataset, job, sql):
    folder = os.path.join(data_root, dataset)
    assert compare(job(spark, folder), folder, sql) is None


def km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    part = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


def test_nearest_licences_at_all_distances(spark):
    rng = random.Random(5)
    # A crowded town, its surroundings, the whole earth, both sides of the 180th meridian, shared positions.
    places = [(-41 + rng.gauss(0, s), 174 + rng.gauss(0, s)) for s in (1e-5, 1e-3, 0.1, 3) for _ in range(60)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(10.0, 179.9999), (10.0, -179.9999), (20.0, 180.0), (20.0, -180.0), (90.0, 5.0), (90.0, 70.0), *places[:5], *places[:2]]
    rows = [(i, float(rng.randrange(2)), *place) for i, place in enumerate(places)]
    rows += [(1000, 7.0, 1.0, 1.0), (1001, 8.0, 0.0, 0.0), (1002, 8.0, 0.0, 180.0)]
    found = nearest.nearest_on_frequency(spark.createDataFrame(rows, "licence_id long, frequency double, lat double, lon double")).collect()
    assert len(found) == len(rows)
    by_id = {r[0]: r for r in rows}
    for r in found:
        others = [(km(by_id[r.licence_id][2:], o[2:]), o[0]) for o in rows if o[1] == r.frequency and o[0] != r.licence_id]
        assert r.on_frequency == len(others) + 1
        if others:
            assert r.distance_km == pytest.approx(min(others)[0], abs=1e-7)
            assert km(by_id[r.licence_id][2:], by_id[r.nearest_id][2:]) == pytest.approx(min(others)[0], abs=1e-7)
        else:
            assert r.nearest_id is None and r.distance_km is None
