"""Tests for severity labels, offence combinations and name families, using hand-written cases."""

import random
from collections import Counter
from itertools import combinations

import pytest

from blotter.functions.severity import DEFAULT_TIERS
from blotter.offences import combinations as pairing
from blotter.offences import labels, queries
from blotter.offences.combinations import find_offence_pairs
from blotter.offences.families import group_offence_families
from blotter.sources.tables import read_table
from tests.support import raw, make_incidents, collect_sorted


def create_incidents_with_crime_names(spark, crime_names):
    return make_incidents(spark, *({"crime_name1": name} for name in crime_names))


def test_severity_uses_first_tier_with_substring_match_in_python_and_sql(spark):
    cases = {
        None: "UNKNOWN",
        "": "UNKNOWN",
        "Weapon used in ROBBERY": "SEVERE",
        "Theft of Paint Scraper": "SEVERE",
        "Drug Trafficking": "MODERATE",
        "Human Trafficking": "MINOR",
        "Damaged conduit": "MINOR",
        "Trespass": "UNKNOWN",
        "Assault - Aggravated": "UNKNOWN",
        "aggravated  assault": "UNKNOWN",
    }
    for label, keywords in DEFAULT_TIERS.items():
        cases |= {
            convert_case(keyword): label
            for keyword in keywords
            for convert_case in (str.lower, str.upper)
        }
    labels.register_severity_function(spark)
    classified_df = labels.classify_severity(
        create_incidents_with_crime_names(spark, cases)
    )
    matching_df = classified_df.selectExpr("crime_name1", "severity").filter(
        "severity = crime_severity(crime_name1)"
    )
    assert dict(collect_sorted(matching_df)) == cases


def test_sql_function_has_description_and_accepts_custom_tiers(spark):
    labels.register_severity_function(spark, {"OWNER'S": ["O'K\\", ""], "UNUSED": []})
    assert collect_sorted(
        create_incidents_with_crime_names(spark, ["o'k\\", "x"]).selectExpr(
            "crime_severity(crime_name1)"
        )
    ) == [
        ("OWNER'S",),
        ("UNKNOWN",),
    ]
    labels.register_severity_function(spark)
    assert "Labels an offence" in str(
        spark.sql("DESCRIBE FUNCTION EXTENDED crime_severity").collect()
    )


@pytest.mark.parametrize("wide_above", [1, 10, 35, 1_000])
def test_offence_pairs_are_independent_of_wide_incident_threshold(spark, wide_above):
    rng = random.Random(4)
    offence_counts = [40, 30, 25, *(rng.randrange(1, 5) for _ in range(120))]
    incidents = [
        sorted(map(str, rng.sample(range(60), count))) for count in offence_counts
    ]
    rows = [
        {"incident_id": f"'{i}", "crime_name1": name}
        for i, offences in enumerate(incidents)
        for name in offences
    ]
    pair_counts = Counter(
        pair for offences in incidents for pair in combinations(offences, 2)
    )
    pairs_df = find_offence_pairs(raw(spark, *rows), wide_above)
    assert collect_sorted(pairs_df, "offence_a", "offence_b", "incidents") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_wide_incidents_generate_candidate_pairs_only_for_shared_offences(
    spark, monkeypatch
):
    # Each of 200 incidents shares three offences with every other and has about 1,000 unique ones.
    offence_expr = "concat_ws('-', least(id, other), greatest(id, other), copy)"
    offences_df = (
        spark.range(200)
        .selectExpr("id", "explode(sequence(0, 533)) AS other")
        .selectExpr("*", "explode(sequence(1, 3)) AS copy")
        .selectExpr("string(id) AS incident_id", f"{offence_expr} AS crime_name1")
    )
    original_candidates = pairing._candidates
    candidate_counts = []

    def spy_on_candidates(members_df):
        candidate_counts.append(
            (candidates_df := original_candidates(members_df)).count()
        )
        return candidates_df

    monkeypatch.setattr(pairing, "_candidates", spy_on_candidates)
    assert (
        [find_offence_pairs(offences_df).filter("incidents = 2").count()]
        == candidate_counts
        == [3 * 19_900]
    )


def test_spellings_typos_qualifiers_and_synonyms_share_a_family(spark):
    # The typos are synthetic test data.
    families = {
        "retail theft": ["RETAIL  THEFT", "Retial Theft", "Retailtheft", "Shoplifting"],
        "aggravated assault": ["Assault - Aggravated", "Agravated Assault - attempted"],
        "simple assault": ["Simple Assault - atempted"],
        "identity theft": ["identity thefts"],
        "trespassing": ["Trespass"],
        "深夜噪音扰民": ["深夜噪音扰民 (attempted)"],
    }
    expected = {
        name: family for family, variants in families.items() for name in variants
    }
    expected |= {
        f"{family}{suffix}": family
        for family in families
        for suffix in ("", " - attempted")
    }
    crime_names = [
        *expected,
        *10 * [*families],
        *3 * [f"{family} - attempted" for family in families],
    ]
    result_df = group_offence_families(
        create_incidents_with_crime_names(spark, [*crime_names, None])
    )
    assert dict(collect_sorted(result_df, "crime_name1", "family")) == expected
    assert dict(collect_sorted(result_df, "family", "family_incidents")) == Counter(
        map(expected.get, crime_names)
    )


def test_top_100_families_cover_nearly_all_incidents(spark, large_dir):
    result_df = queries.offence_name_families(spark, large_dir)
    counts_df = (
        read_table(spark, large_dir, "crime_incidents")
        .groupBy("crime_name1")
        .count()
        .dropna()
    )
    assert collect_sorted(result_df, "crime_name1", "incidents") == collect_sorted(
        counts_df
    )
    family_counts = Counter(
        dict(collect_sorted(result_df, "family", "family_incidents"))
    )
    assert (
        sum(count for _, count in family_counts.most_common(100))
        > 0.995 * family_counts.total()
    )
    assert {
        "bicycle theft",
        "identity theft",
        "sexual assault",
        "drug trafficking",
    } <= set(family_counts)
