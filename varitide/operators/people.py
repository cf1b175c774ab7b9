"""Record linkage for registry entries that refer to the same person, without pairwise comparison."""

from __future__ import annotations

from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from varitide.functions.dates import full_date, parse_age, parse_birth_year
from varitide.functions.measures import has_multiple_values
from varitide.functions.text import extract_first_group, null_if_empty
from varitide.operators.components import with_components, with_node_ids
from varitide.operators.joins import lookup_join
from varitide.operators.sieves import build_hash_filter, apply_hash_filter
from varitide.runtime import materialize

IDENTITY = ("full_name", "address", "birth")

# Placeholder that registries use for an unknown name.
NO_NAME = "Без имени"

# Match weight, in bits, for each comparison level of each field. Different names rule out a
# match, because relatives share addresses and twins share birthdays.
EVIDENCE_BITS = {
    "name": {
        "same": 12,
        "same_but_patronymic": 11,
        "similar": 8,
        "part": 5,
        "missing": 0,
    },
    "address": {"same": 10, "same_town": 3, "missing": 0, "different": -3},
    "birth": {"same_day": 10, "same_year": 4, "missing": 0, "different": -6},
}
# Total match weight at which the match probability is 50%.
EVEN_ODDS_BITS = 14

# A patronymic follows the surname and given name, or is recognised by its suffix.
_PATRONYMIC = r"\A(\S+ \S+) .+\z|\A(\S+) \S+(?:вич|вна|чна)\z"


def person_clusters(registry: DataFrame) -> DataFrame:
    """Transitively cluster entries that match exactly on two of name, address and birth date.

    Entries that share two values are linked to one hub entry, which gives the same connected
    components as linking every pair. ``person_key`` is a cluster's smallest ``name|address|birth``.
    """
    entries = with_node_ids(
        registry.groupBy(*IDENTITY).agg(count("*").alias("records"))
    )
    is_valid = {
        "full_name": ~col("full_name").isin("", NO_NAME),
        "address": col("address") != "",
        "birth": full_date(col("birth")).isNotNull(),
    }
    match_keys = [
        when(
            is_valid[first] & is_valid[second],
            array(lit(f"{first} {second}"), first, second),
        )
        for first, second in combinations(IDENTITY, 2)
    ]
    keyed = entries.select("node", explode(array(*match_keys)).alias("values")).dropna()
    hubs = keyed.groupBy("values").agg(
        F.min("node").alias("b"), count("*").alias("entries")
    )
    linked = lookup_join(keyed, hubs.filter(col("entries") > 1), ["values"])
    edges = linked.select(col("node").alias("a"), "b").filter("a != b")

    members = with_components(entries, edges)
    clusters = members.groupBy("component").agg(
        F.min(concat_ws("|", *IDENTITY)).alias("person_key"),
        count("*").alias("entry_count"),
        F.sum("records").alias("record_count"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        *IDENTITY, *clusters.columns[1:]
    )


class ProbableMatches(NamedTuple):
    """All best matches for every entry, in two tables that grow linearly with the entry count.

    Attributes:
        matches: One row per entry, other source and ``match_group`` of best matches. Includes the
            group size as ``equally_good``, each field's comparison level, and the matched entry
            if the group has only one. ``match_score`` is the match probability of a single
            candidate, with the odds divided evenly across the group.
        members: The entries in each ``match_group``.
    """

    matches: DataFrame
    members: DataFrame


def probable_matches(registry: DataFrame) -> ProbableMatches:
    """Find each entry's best matches in every other source, if any reach the match threshold.

    Every comparison level is expressed as an equality of derived keys. Each entry is indexed under
    every key combination that reaches the threshold, and probes for the same combinations. All
    candidates under one combination have the same weight and form one group, so the best matches
    are found exactly and an address shared by many entries costs no more than any other.
    """
    entries = _with_spelling_variants(with_node_ids(_normalize_entries(registry)))
    match_keys = materialize(
        entries.select(
            "node",
            "source_id",
            struct(*IDENTITY).alias("entry"),
            xxhash64(to_json(struct("source_id", *IDENTITY))).alias("entry_hash"),
            array_distinct(array_compact(_name_match_keys())).alias("name"),
            array_distinct(array_compact(_address_match_keys())).alias("address"),
            array_distinct(array_compact(_birth_date_match_keys())).alias("birth"),
        )
    )
    blocking_keys = materialize(
        _prefilter_blocking_keys(_build_blocking_keys(match_keys))
    )
    best_groups = materialize(_best_match_groups(blocking_keys))
    entries = match_keys.select("node", "source_id", "entry")
    blocks = best_groups.groupBy("match_group").agg(F.min("file").alias("file"))
    members = lookup_join(blocking_keys.select("node", "file"), blocks, ["file"])
    members = members.join(entries, "node").select(
        "match_group", "source_id", "entry.*"
    )

    candidates = match_keys.select(
        col("node").alias("match_node"), col("entry").alias("match")
    )
    odds = F.pow(2.0, col("bits") - EVEN_ODDS_BITS) / col("equally_good")
    matches = lookup_join(
        best_groups.join(entries, "node"), candidates, ["match_node"], "left"
    ).select(
        "source_id",
        "entry.*",
        col("file.source_id").alias("match_source_id"),
        *[col(f"match.{name}").alias(f"match_{name}") for name in IDENTITY],
        "match_group",
        "how.*",
        "equally_good",
        (odds / (1 + odds)).alias("match_score"),
    )
    return ProbableMatches(matches, members)


def _build_blocking_keys(match_keys: DataFrame) -> DataFrame:
    """Return one row per entry and match key combination that reaches the match threshold.

    ``file`` identifies the block the entry is indexed under, and ``key`` is its probe key.
    """
    fields = list(EVIDENCE_BITS)
    for field in fields:
        match_keys = match_keys.withColumn(field, explode(field))
    scored = match_keys.withColumn("bits", sum(map(_match_weight, fields)))
    qualifying = scored.filter(col("bits") >= EVEN_ODDS_BITS)

    def build_composite_key(side: str) -> Column:
        return xxhash64(*[f"{field}.{side}" for field in fields]).alias("key")

    levels = struct(
        *[col(f"{field}.level").alias(f"{field}_agreement") for field in fields]
    )
    block = struct(build_composite_key("filed_as"), "source_id").alias("file")
    return qualifying.select(
        "node",
        "source_id",
        "entry_hash",
        "bits",
        levels.alias("how"),
        block,
        build_composite_key("seeks"),
    )


def _prefilter_blocking_keys(blocking_keys: DataFrame) -> DataFrame:
    """Keep the blocking keys probed by another source, allowing a few false positives.

    Matching is symmetric: one entry's probe key is the other's index key and vice versa, so the
    smaller of the two keys identifies the pair. Each block is kept or dropped as a whole.
    """
    index_key = col("file.key")
    probe_key = col("key")
    blocking_keys = blocking_keys.withColumn("meeting", least(index_key, probe_key))
    has_both_sides = bool_or(index_key <= probe_key) & bool_or(index_key >= probe_key)
    has_match = (has_both_sides & has_multiple_values(xxhash64("source_id"))).alias(
        "is_held"
    )
    matched_keys = materialize(
        blocking_keys.groupBy("meeting")
        .agg(has_match)
        .filter("is_held")
        .select("meeting")
    )
    return apply_hash_filter(
        blocking_keys, "meeting", build_hash_filter(matched_keys, "meeting")
    ).drop("meeting")


def _best_match_groups(blocking_keys: DataFrame) -> DataFrame:
    """Return the highest-weight match groups for each entry and other source."""
    # Blocks with identical entries get the same match group ID.
    groups = blocking_keys.groupBy("file").agg(
        bit_xor("entry_hash").alias("match_group"),
        count("*").alias("equally_good"),
        when(count("*") == 1, F.min("node")).alias("match_node"),
    )
    probes = blocking_keys.select("node", "source_id", "bits", "how", "key")
    candidates = lookup_join(probes, groups.withColumn("key", col("file.key")), ["key"])
    max_weight = F.max("bits").over(Window.partitionBy("node", "file.source_id"))
    return (
        candidates.filter(col("source_id") != col("file.source_id"))
        .groupBy("node", "match_group", "equally_good", "match_node")
        .agg(F.max(struct("bits", "how", "file")).alias("best"))
        .select("node", "match_group", "equally_good", "match_node", "best.*")
        .withColumn("is_best", col("bits") == max_weight)
        .filter("is_best")
    )


def _match_weight(field: str) -> Column:
    weights = EVIDENCE_BITS[field]
    return create_map(*map(lit, chain(*weights.items())))[col(f"{field}.level")]


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip punctuation and replace ё with е; return null if it is empty."""
    words = regexp_replace(translate(lower(text), "ё", "е"), r"[^\p{L}\p{N}]+", " ")
    return null_if_empty(trim(words))


def _normalize_entries(registry: DataFrame) -> DataFrame:
    """Deduplicate the entries within each source and normalise their fields for comparison."""

    def to_iso_date(text: str) -> Column:
        return regexp_replace(
            text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
        )

    sample_year = F.year(full_date(to_iso_date("sampled_on")))
    entries = registry.groupBy("source_id", *IDENTITY).agg(
        F.min(sample_year).alias("sampled_in")
    )
    entries = entries.withColumns(
        {
            "name": _normalize_text(
                when(lower("full_name") != NO_NAME.lower(), col("full_name"))
            ),
            "place": _normalize_text(col("address")),
            "born": to_iso_date("birth"),
        }
    )
    birth = col("born")
    # An age implies two possible birth years, depending on whether the birthday had passed.
    year_from_age = col("sampled_in") - parse_age(birth)
    candidate_years = array(parse_birth_year(birth), year_from_age, year_from_age - 1)
    return entries.withColumns(
        {
            "short_name": regexp_replace("name", _PATRONYMIC, "$1$2"),
            "birth_day": full_date(birth),
            "birth_years": F.filter(
                candidate_years, lambda year: year.between(1880, 2100)
            ),
        }
    )


def _with_spelling_variants(entries: DataFrame) -> DataFrame:
    """Add ``spellings``: hashes of the variants that the name shares with another name.

    A variant is the name with at most one character deleted (symmetric delete matching).
    """
    name = col("short_name")
    names = entries.filter(name.contains(" ")).select(name)
    delete_positions = sequence(lit(1), length(name) + 1)
    hashes = transform(
        delete_positions, lambda pos: xxhash64(overlay(name, lit(""), pos, 1))
    )
    variants = names.distinct().select(
        name, explode(array_distinct(hashes)).alias("spelling")
    )
    shared_variants = materialize(
        variants.groupBy("spelling").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        apply_hash_filter(
            variants, "spelling", build_hash_filter(shared_variants, "spelling")
        )
    )
    spellings = (
        lookup_join(candidates, shared_variants, ["spelling"], "semi")
        .groupBy(name)
        .agg(collect_set("spelling").alias("spellings"))
    )
    return lookup_join(entries, spellings, ["short_name"], "left")


def _match_key(level: str, key: Column, own: str = "any", other: str = "any") -> Column:
    """Build the match key for one comparison level, or null if ``key`` is null.

    Two entries match at a level if their keys are equal and each entry's ``own`` role is the
    ``other`` role that its counterpart expects.
    """
    key_struct = struct(
        lit(level).alias("level"),
        xxhash64(lit(f"{level} {own} {other}"), key).alias("filed_as"),
        xxhash64(lit(f"{level} {other} {own}"), key).alias("seeks"),
    )
    return when(key.isNotNull(), key_struct)


def _one_detailed_match_keys(
    level: str, key: Column, is_detailed: Column
) -> list[Column]:
    """Build match keys for pairs where exactly one entry has more detail than the key."""
    return [
        _match_key(level, when(is_detailed, key), "detailed", "vague"),
        _match_key(level, when(~is_detailed, key), "vague", "detailed"),
    ]


def _not_both_detailed_match_keys(
    level: str, key: Column, is_detailed: Column
) -> list[Column]:
    """Build match keys for pairs where at most one entry has more detail than the key.

    Two detailed entries are compared on their full values instead.
    """
    return [
        *_one_detailed_match_keys(level, key, is_detailed),
        _match_key(level, when(~is_detailed, key)),
    ]


def _missing_value_match_keys(is_known: Column) -> list[Column]:
    return _not_both_detailed_match_keys("missing", lit(""), is_known)


def _name_match_keys() -> Column:
    name = col("name")
    short_name = col("short_name")
    is_complete = short_name.contains(" ")
    has_patronymic = name != short_name
    tokens = [substring_index(short_name, " ", side) for side in (1, -1)]
    base_keys = array(
        _match_key("same", when(is_complete, name)),
        *_one_detailed_match_keys(
            "same_but_patronymic", when(is_complete, short_name), has_patronymic
        ),
        _match_key("similar", when(is_complete & has_patronymic, short_name)),
        *[
            _match_key("part", when(is_complete, token), "detailed", "vague")
            for token in tokens
        ],
        _match_key("part", when(~is_complete, short_name), "vague", "detailed"),
        _match_key("part", when(~is_complete, short_name)),
        *_missing_value_match_keys(name.isNotNull()),
    )
    fuzzy_keys = transform(
        "spellings", lambda spelling: _match_key("similar", spelling)
    )
    return concat(base_keys, coalesce(fuzzy_keys, array()))


def _address_match_keys() -> Column:
    address = col("place")
    has_house_number = address.rlike("[0-9]")
    town = extract_first_group(address, r"(\p{L}{3,})")
    return array(
        _match_key("same", when(has_house_number, address)),
        *_not_both_detailed_match_keys("same_town", town, has_house_number),
        *_missing_value_match_keys(address.isNotNull()),
        _match_key("different", when(address.isNotNull(), "")),
    )


def _birth_date_match_keys() -> Column:
    birth_date = col("birth_day")
    is_known = size("birth_years") > 0
    return array(
        _match_key("same_day", birth_date),
        *_not_both_detailed_match_keys(
            "same_year", get("birth_years", 0), birth_date.isNotNull()
        ),
        *_not_both_detailed_match_keys(
            "same_year", get("birth_years", 1), birth_date.isNotNull()
        ),
        *_missing_value_match_keys(is_known),
        _match_key("different", when(is_known, "")),
    )
