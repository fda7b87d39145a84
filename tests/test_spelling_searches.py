"""Check that fuzzy matching of manufacturer and surgeon names agrees exactly with brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

from fieldtally.plans import ingest, warehouse
from tests.brute_force import edit_distance
from tests.support import query_duckdb, collect_rows


def test_manufacturer_misspellings_match_brute_force(spark, data_dir):
    tracked = Counter()
    untracked = Counter()
    labels = {}
    manufacturers_sql = """
        SELECT maker_name, {{maker_is_tracked}}, {{company_of_maker}} FROM {{disclosures}} WHERE maker_name IS NOT NULL
    """
    for raw_name, is_tracked, label in collect_rows(
        query_duckdb(data_dir, manufacturers_sql)
    ):
        name = raw_name.upper().strip()
        (tracked if is_tracked else untracked)[name] += 1
        labels[name] = label

    expected = []
    for name, record_count in untracked.items():
        candidates = [
            candidate for candidate in tracked if abs(len(candidate) - len(name)) <= 2
        ]
        distance, _, best_match = min(
            (
                (edit_distance(name, candidate), -tracked[candidate], candidate)
                for candidate in candidates
            ),
            default=(3, 0, ""),
        )
        if distance <= 2:
            expected.append(
                (name, record_count, best_match, distance, labels[best_match])
            )
    assert sorted(
        collect_rows(ingest.find_missed_maker_spellings(spark, data_dir))
    ) == sorted(expected)


def test_similar_surgeons_match_brute_force(spark, data_dir):
    surgeons_by_location = defaultdict(dict)
    surgeons = query_duckdb(
        data_dir,
        "SELECT surgeon_key, surgeon_name, city, state FROM dim_surgeon ORDER BY 1",
    )
    for key, *fields in collect_rows(surgeons):
        name, city, state = ((field or "").rstrip(" ").lower() for field in fields)
        if name and city and state:
            surgeons_by_location[city, state].setdefault(name, key)

    expected = [
        (keys_by_name[name_a], keys_by_name[name_b], name_a, name_b, *location)
        for location, keys_by_name in surgeons_by_location.items()
        for name_a, name_b in combinations(keys_by_name, 2)
        if edit_distance(name_a, name_b) == 1
    ]
    assert sorted(
        collect_rows(warehouse.find_similar_surgeons(spark, data_dir))
    ) == sorted(expected)
