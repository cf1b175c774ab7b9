"""Tests for record linkage across registries. All names and addresses are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

from tests.compare import assert_same_rows
from varitide.operators import people

ENTRY_SCHEMA = "source_id string, full_name string, address string, birth string, sampled_on string"
HOME = "Град ул. Новая, 1"
BORN = "1985-06-07"

# Map each raw field value to its normalized form.
NAMES = {
    "Звёздов Иван": ("звездов", "иван", None),
    "ЗВЕЗДОВ Иван Ильич": ("звездов", "иван", "ильич"),
    "Звездов Иван Фомич": ("звездов", "иван", "фомич"),
    "Звезов Иван": ("звезов", "иван", None),
    "Лунина Анна": ("лунина", "анна", None),
    "Звёздов": ("звездов", None, None),
    "Анна Олеговна": ("анна", None, None),
    "Без имени": None,
    "": None,
}
ADDRESSES = {
    HOME: ("град", 1),
    "ГРАД ул Новая 1": ("град", 1),
    "Град ул. Новая, 2": ("град", 2),
    "Град": ("град", None),
    "Село": ("село", None),
    "": None,
}
BIRTHS = {
    BORN: (BORN, {1985}),
    "07.06.1985": (BORN, {1985}),
    "1985-01-01": ("1985-01-01", {1985}),
    "1984": (None, {1984}),
    "37": (None, {1984, 1985}),
    "5": (None, {2016, 2017}),
    "?": None,
}


def name_agreement(left, right) -> str | None:
    if not left or not right:
        return "missing"
    if not left[1] or not right[1]:
        token, name = (left[0], right) if not left[1] else (right[0], left)
        return "part" if token in name[:2] else None
    if left[:2] == right[:2] and (left == right or not (left[2] and right[2])):
        return "same" if left == right else "same_but_patronymic"
    return "similar" if left[1] == right[1] else None


def address_agreement(left, right) -> str:
    if not left or not right:
        return "missing"
    if left[1] and right[1]:
        return "same" if left == right else "different"
    return "same_town" if left[0] == right[0] else "different"


def birth_agreement(left, right) -> str:
    if not left or not right:
        return "missing"
    if left[0] and right[0]:
        return "same_day" if left == right else "different"
    return "same_year" if left[1] & right[1] else "different"


def compute_match_score(left: tuple, right: tuple) -> int:
    name = name_agreement(NAMES[left[0]], NAMES[right[0]])
    address = address_agreement(ADDRESSES[left[1]], ADDRESSES[right[1]])
    birth = birth_agreement(BIRTHS[left[2]], BIRTHS[right[2]])
    weights = people.EVIDENCE_BITS
    return (
        weights["name"].get(name, -99)
        + weights["address"][address]
        + weights["birth"][birth]
    )


def brute_force_matches(
    result: people.ProbableMatches, min_score: float = 0.0
) -> set[tuple]:
    groups, pairs = defaultdict(list), set()
    for group, *member in result.members.collect():
        groups[group].append(tuple(member))
    for row in result.matches.filter(f"match_score >= {min_score}").collect():
        members = groups[row.match_group]
        assert len(members) == row.equally_good
        assert row[5:8] == (members[0][1:] if len(members) == 1 else (None,) * 3)
        pairs |= {(*row[:4], *member) for member in members}
    return pairs


def test_recall_and_precision_on_synthetic_people(spark):
    rng = random.Random(8)

    def make_word() -> str:
        return "".join(
            rng.choice("бвгдклмнпрст") + rng.choice("аеиоу") for _ in range(3)
        )

    surnames, given_names = ([make_word() for _ in range(count)] for count in (150, 25))
    rows, person_id_by_entry = [], {}
    for person_id in range(1000):
        # Two relatives share each surname and address.
        name = f"{surnames[person_id // 2 % 150]} {rng.choice(given_names)}"
        address = f"Град ул. Новая, {person_id // 2}"
        year = rng.randrange(1940, 2020)
        birth_date = f"{year}-{rng.randint(1, 12):02}-15"
        typo_pos = rng.randrange(6)
        noisy_fields = (
            rng.choice(
                [
                    name,
                    name.upper(),
                    name[:typo_pos] + name[typo_pos + 1 :],
                    f"{name} Ильич",
                ]
            ),
            rng.choice([address, address, address, "Град", "Село ул. Дальняя, 1", ""]),
            rng.choice([birth_date, birth_date, str(year), str(2022 - year)]),
        )
        for entry in (("a", name, address, birth_date), ("b", *noisy_fields)):
            rows.append((*entry, "2022-12-31"))
            person_id_by_entry[entry] = person_id
    pairs = brute_force_matches(
        people.probable_matches(spark.createDataFrame(rows, ENTRY_SCHEMA)), 0.5
    )
    true_positives = sum(
        person_id_by_entry[pair[:4]] == person_id_by_entry[pair[4:]] for pair in pairs
    )
    print(
        f"recall {true_positives / len(rows):.3f}, false matches {1 - true_positives / len(pairs):.3f}"
    )
    assert true_positives > 0.75 * len(rows) and true_positives > 0.97 * len(pairs)


def test_probable_matches_agree_with_brute_force(spark):
    rng = random.Random(5)
    entries = {
        s: rng.sample(list(product(NAMES, ADDRESSES, BIRTHS)), 60) for s in "abc"
    }
    rows = [
        (source, *entry, "2022-03-01")
        for source in entries
        for entry in entries[source]
    ]
    result = people.probable_matches(
        spark.createDataFrame(rows + rows[:5], ENTRY_SCHEMA)
    )

    expected = set()
    for source, other_source in product(entries, repeat=2):
        for entry in entries[source] if source != other_source else ():
            scores = {
                candidate: compute_match_score(entry, candidate)
                for candidate in entries[other_source]
            }
            best_score = max(*scores.values(), people.EVEN_ODDS_BITS)
            expected |= {
                (source, *entry, other_source, *match)
                for match in scores
                if scores[match] == best_score
            }
    assert brute_force_matches(result) == expected


def test_unnamed_entry_at_high_frequency_address_scores_low(spark):
    residents = [
        ("b", f"Жилец{n} Имя{n}", HOME, "1985", "") for n in range(0, 5000, 11)
    ]
    rows = [
        ("a", "Без имени", HOME, "1985", ""),
        ("a", "Жилец11 Имя11", HOME, BORN, ""),
        *residents,
    ]
    result = people.probable_matches(spark.createDataFrame(rows, ENTRY_SCHEMA))
    assert result.members.count() == len(residents) + 3
    unnamed, named = sorted(result.matches.filter("source_id = 'a'").collect())
    assert (unnamed.equally_good, named.equally_good) == (len(residents), 1)
    assert unnamed.match_score < 0.01 and named.match_score > 0.99


def test_blocking_keys_of_unrelated_entries_are_pruned_before_join(spark, monkeypatch):
    rng = random.Random(6)
    join_input_counts = []
    original_join = people.lookup_join

    def make_word() -> str:
        return "".join(rng.choices("бвгдклмнпрстаеиоу", k=8))

    def spy_on_join(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    unrelated_entries = [
        (
            "ab"[n % 2],
            f"{make_word()} {make_word()}",
            f"{make_word()} ул. Новая, {n}",
            str(1900 + n % 100),
        )
        for n in range(400)
    ]
    left = ("a", "Иван Иван", HOME, BORN)
    right = ("b", "Иван", HOME, "1985")
    monkeypatch.setattr(people, "lookup_join", spy_on_join)
    registry = spark.createDataFrame(
        [(*entry, "") for entry in (left, right, *unrelated_entries)], ENTRY_SCHEMA
    )
    assert brute_force_matches(people.probable_matches(registry)) == {
        (*left, *right),
        (*right, *left),
    }
    assert max(join_input_counts) < 3 * len(unrelated_entries)


def test_person_clusters_link_transitively_on_two_matching_valid_fields(spark):
    linked_entries = [
        ("A", "1", BORN),
        ("A", "1", "37"),
        ("A", "2", BORN),
        ("Без имени", "2", BORN),
    ]
    singletons = [("Без имени", "3", BORN), ("A", "", "37"), ("", "", "")]
    rows = [
        ("gz", *entry, "") for entry in linked_entries + linked_entries[:1] + singletons
    ]
    expected = [(*entry, f"A|1|{BORN}", 4, 5) for entry in linked_entries]
    expected += [(*entry, "|".join(entry), 1, 1) for entry in singletons]
    assert_same_rows(
        people.person_clusters(spark.createDataFrame(rows, ENTRY_SCHEMA)), expected
    )
