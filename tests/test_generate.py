"""Synthetic profiles: repeatable, partition-independent, drawn from the vocabularies."""

import pandas as pd

from custrelay.operators.synth import generate_profiles


def test_generation_repeatable_and_valid(spark, sf0001):
    terms = spark.read.parquet(f"{sf0001}/name_terms.parquet")
    places = spark.read.parquet(f"{sf0001}/geo_areas.parquet")
    a = generate_profiles(spark, terms, places, 3000, seed=1, partitions=2).toPandas().sort_values("seed_no")
    b = generate_profiles(spark, terms, places, 3000, seed=1, partitions=7).toPandas().sort_values("seed_no")
    c = generate_profiles(spark, terms, places, 3000, seed=2, partitions=2).toPandas().sort_values("seed_no")
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
    assert not a.reset_index(drop=True).equals(c.reset_index(drop=True))
    t = pd.read_parquet(f"{sf0001}/name_terms.parquet")
    g = pd.read_parquet(f"{sf0001}/geo_areas.parquet")
    assert a.firstname.isin(t[t.field == "firstname"].term).all()
    assert a.lastname.isin(t[t.field == "lastname"].term).all()
    domains = set(t[t.field == "email_domain"].term)
    assert a.email.map(lambda e: e.rsplit("@", 1)[1] in domains).all()
    assert a.city.isin(g.city).all() and a.state.isin(g.state).all() and a.country.isin(g.country).all()
    assert a.zipcode.str.fullmatch(r"[0-9]{5}").all()
    assert a[["firstname", "lastname", "email", "phone", "city", "state", "country", "zipcode"]].notna().all().all()
    ranks = {c: i + 1 for i, c in enumerate(sorted(a.country.unique()))}
    assert (a.country.map(ranks) == a.country_id).all()
