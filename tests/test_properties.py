"""Properties checked on generated inputs (all names and events are made up)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium import schemas
from podium.config import AS_CODED
from podium.operators import matching

WORDS = st.sampled_from(["Arbo", "Iron", "Elk", "a_b", "x%", "", "arbo", "Arbo-X", "Brix"])
NAMES = st.lists(WORDS, min_size=1, max_size=4).map(" ".join)


def brute_force(raw: str, species: str) -> bool:
    return raw == species or raw.endswith(" " + species) or raw.startswith(species + " ")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=st.lists(NAMES, min_size=1, max_size=25), species=st.lists(NAMES, min_size=1, max_size=8, unique=True))
def test_affix_join_equals_the_pairwise_predicate(spark, raw, species):
    catalog = spark.createDataFrame([(i, s, "T", None, "i") for i, s in enumerate(species)], schemas.CATALOG)
    names = spark.createDataFrame([(r,) for r in raw], "raw_name string")
    got = Counter((r.raw_name, r.pokemon_id) for r in matching.affix_name_join(names, catalog).collect())
    want = Counter()
    for r in set(raw):
        hits = [i for i, s in enumerate(species) if brute_force(r, s)]
        for i in hits or [None]:
            want[(r, i)] += 1
    assert got == want


EVENT_NAMES = st.sampled_from(["World Cup", "International Open", "Nationals", "Regional", "Special", "Cup"])
FORMATS = st.sampled_from(["gen_4", "gen_7", "gen_9"])
MEMBERS = st.sampled_from(["Arbo", "Brix", "Alolan Arbo", "Arbo Brix", "Coro", "Zed", None])
