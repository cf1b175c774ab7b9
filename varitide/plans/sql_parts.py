"""SQL fragments shared across queries."""


def parse_full_date(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({expr} AS DATE) END"


def week(date_expr: str) -> str:
    return f"printf('%04d-W%02d', isoyear({date_expr}), week({date_expr}))"


def percent(numerator: str, denominator: str) -> str:
    return (
        f"round_even(100.0::DOUBLE * {numerator} / nullif({denominator}, 0), 0)::BIGINT"
    )


def matches_any_glob(*globs: str) -> str:
    return "(" + " OR ".join(f"pango_lineage GLOB '{glob}'" for glob in globs) + ")"


def enriched(table: str) -> str:
    """Build a subquery that adds the derived columns, ``day`` and ``country`` to ``table``."""
    return rf"""(
    SELECT *,
        CASE WHEN contains(location_path, 'Crimea') THEN 'Crimea'
             ELSE nullif(regexp_extract(virus_name, 'Russia/([A-Z]{{1,3}})-', 1), '')
        END AS region_code,
        contains(virus_name, '-OWN-') AS own_lab,
        nullif(regexp_extract(collection_date, '[0-9]{{4}}-[0-9]{{2}}'), '') AS collection_month,
        {parse_full_date("collection_date")} AS day,
        {week("day")} AS collection_week,
        nullif(regexp_extract(pango_lineage, '[A-Z]+(\.[0-9]+){{0,2}}'), '') AS lineage_cut,
        CASE WHEN starts_with(pango_lineage || '.', 'BA.1.') THEN 'BA.1.*'
             WHEN starts_with(pango_lineage || '.', 'BA.5.') THEN 'BA.5.*'
             WHEN starts_with(pango_lineage || '.', 'XBB.') THEN 'XBB.*'
             WHEN starts_with(pango_lineage || '.', 'BQ.1.') THEN 'BQ.1.*'
             WHEN pango_lineage = 'B.1.617.2' OR starts_with(pango_lineage, 'AY.')
                 THEN 'B.1.617.2 + AY.*'
             ELSE pango_lineage
        END AS lineage_group,
        nullif(regexp_extract(variant_name, '^[\pL\pN_]* ([\pL\pN_]+)', 1), '') AS variant_cut,
        nullif(trim(split_part(location_path, '/', 2), ' '), '') AS country
    FROM {table}
)"""


DERIVED_COLUMN_LIST = (
    "region_code, own_lab, collection_month, collection_week, lineage_cut, lineage_group, "
    "variant_cut"
)

SAMPLES = enriched("sample_metadata")

SUBSTITUTION_PATTERN = "'([A-Za-z0-9]+)_([A-Za-z]+)([0-9]+)([A-Za-z]+)'"

# Samples with three substitution arrays: as listed, deduplicated and sorted, and its Spike subset.
SUBSTITUTION_SETS = f"""(
    SELECT *,
        regexp_extract_all(coalesce(aa_substitutions, ''), {SUBSTITUTION_PATTERN}) AS listed,
        list_sort(list_distinct(listed)) AS found,
        list_filter(found, lambda s: starts_with(s, 'Spike_')) AS spike
    FROM {SAMPLES}
)"""

# One row per listed substitution, parsed into gene, position, and old and new residues.
PARSED_SUBSTITUTIONS = f"""(
    SELECT *,
        regexp_extract(substitution, {SUBSTITUTION_PATTERN}, 1) AS gene,
        regexp_extract(substitution, {SUBSTITUTION_PATTERN}, 2) AS old_residue,
        TRY_CAST(regexp_extract(substitution, {SUBSTITUTION_PATTERN}, 3) AS INT) AS pos,
        regexp_extract(substitution, {SUBSTITUTION_PATTERN}, 4) AS new_residue
    FROM (
        SELECT sample_no, accession_id, pango_lineage, unnest(listed) AS substitution,
            (generate_subscripts(listed, 1) - 1)::INT AS match_no
        FROM (SELECT *, row_number() OVER () AS sample_no FROM {SUBSTITUTION_SETS})
    )
)"""

UNNEST_SPIKE_SUBSTITUTIONS = (
    "unnest(regexp_extract_all(aa_substitutions, 'Spike_[A-Za-z]+[0-9]+[A-Za-z]+'))"
)

LATEST_UPDATES = """(
    SELECT * FROM sample_updates WHERE accession_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY accession_id ORDER BY issued_at DESC, update_id DESC) = 1
)"""

# DuckDB's GLOB requires unclosed brackets and backslashes to be escaped.
WATCHLIST_PREDICATE = r"""pango_lineage GLOB
    regexp_replace(replace(lineage_glob, '\', '\\'), '\[([^\]]*)$', '[[]\1')"""


def prepared(table: str) -> str:
    """Build a subquery that adds ``lineage_prepared``, labelling groups under 1% of rows as other."""
    return f"""(
    SELECT *,
        CASE WHEN lineage_group IS NOT NULL
              AND 100 * count(*) OVER (PARTITION BY lineage_group) >= count(*) OVER ()
             THEN lineage_group ELSE 'Другое'
        END AS lineage_prepared
    FROM {table}
)"""


def tidy(expr: str) -> str:
    whitespace_pattern = r"'[\s\pZ\x0b\x1c-\x1f\x85]+'"
    return f"trim(regexp_replace(coalesce({expr}, ''), {whitespace_pattern}, ' ', 'g'), ' ')"


def repair_excel_date(expr: str) -> str:
    return rf"""CASE
    WHEN year({parse_full_date(expr)}) IN (1900, 1905)
        THEN ({parse_full_date(expr)} - DATE '1899-12-30')::VARCHAR
    WHEN regexp_full_match({expr}, '\+?[0-9]+') AND TRY_CAST({expr} AS INT) BETWEEN 5001 AND 49999
        THEN (DATE '1899-12-30' + TRY_CAST({expr} AS INT))::VARCHAR
    ELSE {expr} END"""


UNREPAIRED_REGISTRY = f"""(
    SELECT source_id, {tidy("sample_id")} AS sample_id, {tidy("full_name")} AS full_name,
        {tidy("address")} AS address, {tidy("birth")} AS birth, {tidy("sampled_on")} AS sampled_on,
        CASE WHEN source_id <> 'gz' THEN {tidy("test_result")} END AS test_result
    FROM (
        SELECT 'gz', sample_no, concat_ws(' ', last_name, first_name),
            concat_ws(' ', city, street), born, taken, NULL
        FROM registry_gz
        UNION ALL
        SELECT 'pcr_21-22', lab_code, patient, home_address, age_or_birth, swab_date, outcome
        FROM registry_pcr_2122
        UNION ALL
        SELECT 'pcr_22-23', specimen, concat_ws(' ', surname, given_name, middle_name), residence,
            birth_entry, sampled_at::DATE::VARCHAR,
            CASE detected WHEN true THEN 'True' WHEN false THEN 'False' END
        FROM registry_pcr_2223
    ) raw(source_id, sample_id, full_name, address, birth, sampled_on, test_result)
)"""

REGISTRY = f"""(
    SELECT * REPLACE ({repair_excel_date("birth")} AS birth, {repair_excel_date("sampled_on")} AS sampled_on)
    FROM {UNREPAIRED_REGISTRY}
)"""
