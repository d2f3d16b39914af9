"""The same queries written as plain SQL (DuckDB dialect), used as an independent
statement of their results.

Each constant reads the stored tables as views named ``observations``,
``taxon_payloads``, ``conservation_criteria``, ``ecosystem_pages`` and
``name_fixes``. The SQL is deliberately written differently from the DataFrame
code: documents are unpacked with JSON functions, orders with ``row_number``.
"""

from __future__ import annotations

# Unicode white space, for blank tests and trimming of supplied names.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

_DOC_TYPE = (
    '{"taxonRank":"VARCHAR","higherClassification":[{"taxonRank":"VARCHAR","scientificName":"VARCHAR",'
    '"scientificNameId":"BIGINT"}],"vernacularNames":[{"languageIsoCode":"VARCHAR","vernacularName":"VARCHAR"}]}'
)

_SPECIES_ID = (
    "CASE WHEN regexp_full_match(trim(CAST({c} AS VARCHAR)), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(CAST({c} AS VARCHAR)) AS BIGINT) END"
)


def _rank(rank: str) -> str:
    return (f"nullif(trim(list_last(list_filter(d.higherClassification, lambda e: e.taxonRank = '{rank}'))"
            f".scientificName), '') AS \"{rank}\"")


DOCUMENTS_SQL = f"""
SELECT scientificNameId,
       json_transform(body, '{_DOC_TYPE}') AS d,
       coalesce(json_type(body) <> 'OBJECT' OR len(json_keys(body)) = 0, true) AS empty
FROM taxon_payloads
"""

TAXON_HIERARCHY_SQL = f"""
SELECT scientificNameId, {_rank('Kingdom')}, {_rank('Phylum')}, {_rank('Class')}, {_rank('Order')},
       {_rank('Family')}, {_rank('Genus')},
       list_last(list_filter(d.higherClassification, lambda e: e.taxonRank = 'Family')).scientificNameId AS family_id,
       list_last(list_filter(d.higherClassification, lambda e: e.taxonRank = 'Order')).scientificNameId AS order_id
FROM ({DOCUMENTS_SQL})
"""

VERNACULAR_NAME_SQL = f"""
SELECT scientificNameId,
       CASE WHEN len(list_filter(d.vernacularNames, lambda e: e.languageIsoCode = 'nb')) > 0
            THEN list_filter(d.vernacularNames, lambda e: e.languageIsoCode = 'nb')[1].vernacularName
            ELSE list_filter(d.vernacularNames, lambda e: e.languageIsoCode = 'nn')[1].vernacularName END
       AS norwegian_name
FROM ({DOCUMENTS_SQL})
"""

_PARENTS = f"""
SELECT h.*, fam.norwegian_name AS FamilieNavn, ord.norwegian_name AS OrdenNavn
FROM ({TAXON_HIERARCHY_SQL}) h
LEFT JOIN ({VERNACULAR_NAME_SQL}) fam ON fam.scientificNameId = nullif(h.family_id, 0)
LEFT JOIN ({VERNACULAR_NAME_SQL}) ord ON ord.scientificNameId = nullif(h.order_id, 0)
"""

PARENT_NAMES_SQL = f"""
SELECT p.scientificNameId, p.family_id, p.order_id, p.FamilieNavn, p.OrdenNavn
FROM ({_PARENTS}) p JOIN ({DOCUMENTS_SQL}) docs USING (scientificNameId)
WHERE docs.d.taxonRank = 'Species'
"""

_EXPORT_IDS = f"""
SELECT DISTINCT {_SPECIES_ID.format(c='validScientificNameId')} AS scientificNameId
FROM observations WHERE {_SPECIES_ID.format(c='validScientificNameId')} IS NOT NULL
"""

TAXONOMY_LOOKUP_SQL = f"""
SELECT p.scientificNameId, p."Kingdom", p."Phylum", p."Class", p."Order", p."Family", p."Genus",
       p.FamilieNavn, p.OrdenNavn
FROM ({_PARENTS}) p JOIN ({_EXPORT_IDS}) ids USING (scientificNameId)
"""

_FLAGS = [
    ("Andre_spesielt_hensynskrevende_arter", "kriterium_andre_spesielt_hensynskrevende_arter"),
    ("Hensynskrevende_arter", "kriterium_hensynskrevende_arter"),
    ("Spesielle_okologiske_former", "kriterium_spesielle_okologiske_former"),
    ("Prioriterte_arter", "kriterium_prioriterte_arter"),
    ("Fredete_arter", "kriterium_fredete_arter"),
    ("Datamangel", "kriterium_dd"),
    ("Ansvarsarter", "kriterium_ansvarsart"),
    ("Fremmede_arter", "kriterium_fremmede_arter"),
]
_FLAG_NAMES = [f for f, _ in _FLAGS]

CRITERIA_NORMALIZE_SQL = (
    "SELECT vitenskapelig_navn_id AS id, vitenskapelig_navn AS name, "
    "replace(forvaltningsverdi, '-', 'Ingen') AS verdi_m1941_nasjonal, "
    + ", ".join(f"CASE WHEN {src} = 1 THEN 'Ja' ELSE 'Nei' END AS {out}" for out, src in _FLAGS)
    + " FROM conservation_criteria"
)

_ONE_PER = """
SELECT {key} AS k, min(struct_pack(v := verdi_m1941_nasjonal, {fields})) AS s
FROM ({norm}) WHERE {key} IS NOT NULL GROUP BY {key}
"""


def _one_per(key: str) -> str:
    fields = ", ".join(f"{f} := {f}" for f in _FLAG_NAMES)
    return _ONE_PER.format(key=key, fields=fields, norm=CRITERIA_NORMALIZE_SQL)


_REDLIST = """CASE WHEN {c} IN ('CR', 'EN') THEN 'Svært stor verdi' WHEN {c} = 'VU' THEN 'Stor verdi'
  WHEN {c} = 'NT' THEN 'Middels verdi' WHEN {c} = 'LC' THEN 'Noe verdi'
  WHEN {c} IN ('RE', 'DD', 'SE', 'HI', 'PH', 'LO', 'NK', 'NA', 'NE', 'Unknown') THEN 'Ingen' END"""

REDLIST_VALUE_SQL = f"SELECT export_row, {_REDLIST.format(c='category')} AS verdi_rodliste FROM observations"

_CRITERIA_JOINED = f"""
SELECT o.*,
       coalesce(bi.s.v, bn.s.v) AS verdi_m1941_nasjonal,
       CASE WHEN bi.k IS NOT NULL THEN 'id' WHEN bn.k IS NOT NULL THEN 'name' ELSE 'none' END AS match_kind,
       coalesce(bi.s.v, bn.s.v, {_REDLIST.format(c='o.category')}) AS Verdi_M1941,
       {", ".join(f"coalesce(bi.s.{f}, bn.s.{f}, 'Nei') AS {f}" for f in _FLAG_NAMES)}
FROM {{source}} o
LEFT JOIN ({_one_per('id')}) bi ON bi.k = {_SPECIES_ID.format(c='o.validScientificNameId')}
LEFT JOIN ({_one_per('name')}) bn ON bn.k = o.validScientificName
"""

CRITERIA_FALLBACK_JOIN_SQL = (
    f"SELECT export_row, Verdi_M1941, {', '.join(_FLAG_NAMES)} FROM ("
    + _CRITERIA_JOINED.replace("{source}", "observations") + ")"
)

_SUMMARY_ORDER = [
    ("Ansvarsarter", "Ansvarsarter"),
    ("Andre_spesielt_hensynskrevende_arter", "Andre spesielt hensynskrevende arter"),
    ("Hensynskrevende_arter", "Hensynskrevende arter"),
    ("Spesielle_okologiske_former", "Spesielle økologiske former"),
    ("Datamangel", "Datamangel"),
    ("Prioriterte_arter", "Prioriterte arter"),
    ("Fredete_arter", "Fredete arter"),
    ("Fremmede_arter", "Fremmede arter"),
]
_SUMMARY = ("coalesce(nullif(concat_ws(', ', "
            + ", ".join(f"CASE WHEN {c} = 'Ja' THEN '{label}' END" for c, label in _SUMMARY_ORDER)
            + "), ''), 'Nei')")

CRITERIA_SUMMARY_SQL = (
    f"SELECT export_row, {_SUMMARY} AS Art_av_nasjonal_forvaltningsinteresse FROM ("
    + _CRITERIA_JOINED.replace("{source}", "observations") + ")"
)


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{_WS}*'))"


def _trim(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^{_WS}+', ''), '{_WS}+$', '')"


_ANTALL = ("CASE WHEN individualCount IS NULL THEN 1 ELSE CAST(trunc(CAST(replace(split_part(individualCount, "
           "'/', 1), ',', '.') AS DOUBLE)) AS BIGINT) END")

INDIVIDUAL_COUNT_VALUE_SQL = f"SELECT export_row, {_ANTALL} AS Antall FROM observations"

_KEPT = "(SELECT * FROM observations WHERE dateTimeCollected >= TIMESTAMP '{year}-01-01 00:00:00')"

_TAXED = f"""
SELECT k.*, t.FamilieNavn, t.OrdenNavn
FROM {{kept}} k LEFT JOIN ({_PARENTS}) t ON t.scientificNameId = {_SPECIES_ID.format(c='k.validScientificNameId')}
"""

_MAPPING = f"""
SELECT Art, min({_trim('Navn')}) AS mapped FROM name_fixes WHERE Art IS NOT NULL GROUP BY Art
"""

_CLEAN_TEMPLATE = f"""
SELECT j.export_row, j.Verdi_M1941, j.category AS Kategori, {_SUMMARY} AS Art_av_nasjonal_forvaltningsinteresse,
       CASE WHEN {_blank('j.preferredPopularName')} AND EXISTS (SELECT 1 FROM name_fixes)
            THEN m.mapped ELSE j.preferredPopularName END AS Navn,
       j.validScientificName AS Art, {_ANTALL} AS Antall, j.behavior AS Atferd,
       CAST(j.dateTimeCollected AS DATE) AS Observert_dato,
       CAST(j.coordinateUncertaintyInMeters AS BIGINT) AS Usikkerhet_meter,
       j.FamilieNavn AS Familie, j.OrdenNavn AS Orden, j.taxonGroupName AS Artsgruppe,
       j.collector AS Observator, j.locality AS Lokalitet, j.municipality AS Kommune, j.county AS Fylke,
       j.scientificNameRank AS Taksonomisk_niva, {", ".join("j." + f for f in _FLAG_NAMES)},
       CAST(replace(j.latitude, ',', '.') AS DOUBLE) AS latitude,
       CAST(replace(j.longitude, ',', '.') AS DOUBLE) AS longitude, j.geometry,
       {_SPECIES_ID.format(c='j.validScientificNameId')} AS Artens_ID,
       j.verdi_m1941_nasjonal
FROM ({_CRITERIA_JOINED.replace("{source}", '({taxed})')}) j
LEFT JOIN ({_MAPPING}) m ON m.Art = j.validScientificName
"""


def clean_table_sql(year: int = 1990) -> str:
    """The clean table (``export_row``, 29 columns, and the national value) as SQL."""
    taxed = _TAXED.replace("{kept}", _KEPT.format(year=f"{int(year):04d}"))
    return _CLEAN_TEMPLATE.replace("{taxed}", taxed)


CLEAN = f"({clean_table_sql()})"
_CLEAN_COLUMNS = (
    "export_row, Verdi_M1941, Kategori, Art_av_nasjonal_forvaltningsinteresse, Navn, Art, Antall, Atferd, "
    "Observert_dato, Usikkerhet_meter, Familie, Orden, Artsgruppe, Observator, Lokalitet, Kommune, Fylke, "
    f"Taksonomisk_niva, {', '.join(_FLAG_NAMES)}, latitude, longitude, geometry, Artens_ID"
)

ENRICH_OBSERVATIONS_SQL = f"SELECT {_CLEAN_COLUMNS} FROM {CLEAN}"

_VALUE_RANK = ("CASE Verdi_M1941 WHEN 'Svært stor verdi' THEN 0 WHEN 'Stor verdi' THEN 1 WHEN 'Middels verdi' "
               "THEN 2 WHEN 'Noe verdi' THEN 3 WHEN 'Ingen' THEN 4 ELSE 999 END")
_CATEGORY_RANK = ("coalesce(list_position(['RE', 'CR', 'EN', 'VU', 'NT', 'LC', 'DD', 'SE', 'HI', 'PH', 'LO', "
                  "'NK', 'NA', 'NE', 'Unknown'], Kategori) - 1, 999)")

PRIORITY_SORT_SQL = f"""
SELECT export_row, row_number() OVER (ORDER BY {_VALUE_RANK}, {_CATEGORY_RANK}, export_row) - 1 AS position
FROM {CLEAN}
"""

VALUED_SPECIES_SINCE_SQL = f"""
SELECT Art, Verdi_M1941, count(*) AS observations, CAST(sum(Antall) AS BIGINT) AS individuals,
       min(Observert_dato) AS first_date, max(Observert_dato) AS last_date
FROM {CLEAN}
WHERE Verdi_M1941 IN ('Svært stor verdi', 'Stor verdi', 'Middels verdi', 'Noe verdi')
GROUP BY Art, Verdi_M1941
"""

YEARLY_TOTALS_SQL = f"""
SELECT CAST(year(Observert_dato) AS INTEGER) AS year, count(*) AS observation_count,
       CAST(sum(Antall) AS BIGINT) AS individual_count
FROM {CLEAN} GROUP BY 1
"""

DAILY_TOTALS_SQL = f"""
SELECT Observert_dato AS date, count(*) AS daily_obs_count, CAST(sum(Antall) AS BIGINT) AS daily_ind_count,
       CAST(year(Observert_dato) AS INTEGER) AS year
FROM {CLEAN} GROUP BY Observert_dato
"""

BEHAVIOUR_TOTALS_SQL = f"""
SELECT Navn, Atferd, CAST(sum(Antall) AS BIGINT) AS Antall, count(*) AS rows FROM {CLEAN} GROUP BY Navn, Atferd
"""

SPECIES_METRIC_SQL = f"SELECT Navn, CAST(sum(Antall) AS DOUBLE) AS Total FROM {CLEAN} GROUP BY Navn"

TAXONOMY_TREE_SQL = f"""
SELECT 'Orden' AS level, Orden AS labels, '' AS parents, CAST(sum(Antall) AS BIGINT) AS "values",
       count(*) AS observations FROM {CLEAN} GROUP BY Orden
UNION ALL
SELECT 'Familie', Familie, Orden, CAST(sum(Antall) AS BIGINT), count(*) FROM {CLEAN} GROUP BY Orden, Familie
UNION ALL
SELECT 'Art', Navn, Familie, CAST(sum(Antall) AS BIGINT), count(*) FROM {CLEAN} GROUP BY Familie, Navn
"""

RUN_SUMMARY_SQL = f"""
SELECT count(*) AS rows, CAST(29 AS BIGINT) AS columns, count(DISTINCT struct_pack(a := Art)) AS species,
       count(*) FILTER (WHERE verdi_m1941_nasjonal IS NULL) AS no_criteria_match
FROM {CLEAN}
"""

DATASET_OVERVIEW_SQL = f"""
WITH t AS (SELECT DISTINCT Navn, Kategori, Ansvarsarter, Andre_spesielt_hensynskrevende_arter, Prioriterte_arter,
                  Spesielle_okologiske_former FROM {CLEAN}),
     totals AS (SELECT count(DISTINCT struct_pack(n := Navn)) AS species, count(*) AS rows,
                       CAST(coalesce(sum(Antall), 0) AS BIGINT) AS individuals FROM {CLEAN})
SELECT totals.*, s.* FROM totals, (SELECT
  {", ".join(f"count(*) FILTER (WHERE Kategori = '{c}') AS n_{c}" for c in ["CR", "EN", "VU", "NT", "LC", "DD", "NE", "NA"])},
  count(*) FILTER (WHERE Kategori IN ('CR', 'EN', 'VU')) AS threatened,
  count(*) FILTER (WHERE Kategori IN ('CR', 'EN', 'VU', 'NT')) AS redlisted,
  count(*) FILTER (WHERE Kategori IN ('SE', 'HI', 'PH', 'LO', 'NK')) AS alien,
  count(*) FILTER (WHERE Ansvarsarter = 'Ja') AS ansvarsarter,
  count(*) FILTER (WHERE Andre_spesielt_hensynskrevende_arter = 'Ja') AS andre_spesielt_hensynskrevende,
  count(*) FILTER (WHERE Prioriterte_arter = 'Ja') AS prioriterte,
  count(*) FILTER (WHERE Spesielle_okologiske_former = 'Ja') AS spesielle_okologiske_former
FROM t) s
"""

CATEGORY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT Kategori, count(*) AS count FROM (SELECT DISTINCT Navn, Kategori FROM {CLEAN})
           WHERE Kategori IN ('LC', 'NT', 'VU', 'EN', 'CR', 'DD', 'NE', 'NA') GROUP BY Kategori),
     names(code, label, ord) AS (VALUES ('LC', 'Livskraftig', 0), ('NT', 'Nær truet', 1), ('VU', 'Sårbar', 2),
        ('EN', 'Sterkt truet', 3), ('CR', 'Kritisk truet', 4), ('DD', 'Datamangel', 5), ('NE', 'Ikke vurdert', 6),
        ('NA', 'Ikke egnet', 7))
SELECT row_number() OVER (ORDER BY names.ord) - 1 AS position, c.Kategori, c.count,
       names.label || ' [' || c.Kategori || ']; ' || c.count AS label,
       c.count / sum(c.count) OVER () AS share
FROM c JOIN names ON names.code = c.Kategori
"""

_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'Mai', 'Jun', 'Jul', 'Aug', 'Sep', 'Okt', 'Nov', 'Des']"

SPECIES_REPORT_SQL = f"""
WITH c AS (SELECT *, {_VALUE_RANK} AS vr, {_CATEGORY_RANK} AS cr FROM {CLEAN}),
     firsts AS (SELECT * FROM (
        SELECT Navn, Kategori, Familie, Orden, Ansvarsarter, Andre_spesielt_hensynskrevende_arter, Prioriterte_arter,
               row_number() OVER (PARTITION BY Navn ORDER BY vr, cr, export_row) AS rn FROM c) WHERE rn = 1),
     s AS (SELECT Navn, count(*) AS Observasjoner, CAST(sum(Antall) AS BIGINT) AS Individer,
                  avg(Antall) AS Gj_snitt_individer, min(year(Observert_dato)) AS y0, max(year(Observert_dato)) AS y1,
                  list_sort(list_distinct(list(month(Observert_dato)))) AS months,
                  count(*) FILTER (WHERE Atferd = 'reproductive') AS Reproduksjon,
                  count(*) FILTER (WHERE Atferd = 'possiblereproductive') AS Mulig_reproduksjon
           FROM c GROUP BY Navn)
SELECT row_number() OVER (ORDER BY coalesce(list_position(['CR', 'EN', 'VU', 'NT', 'LC'], f.Kategori) - 1, 5),
                          s.Observasjoner DESC, s.Navn ASC NULLS FIRST) - 1 AS position,
       f.Kategori, concat_ws(', ', CASE WHEN f.Ansvarsarter = 'Ja' THEN 'Ansvarsart' END,
                 CASE WHEN f.Andre_spesielt_hensynskrevende_arter = 'Ja' THEN 'Hensynskrevende' END,
                 CASE WHEN f.Prioriterte_arter = 'Ja' THEN 'Prioritert' END) AS Ovrige_kategorier,
       s.Navn, s.Observasjoner, s.Individer, s.Gj_snitt_individer,
       CASE WHEN s.y0 = s.y1 THEN CAST(s.y0 AS VARCHAR) ELSE s.y0 || '-' || s.y1 END AS Ar_periode,
       array_to_string(list_transform(s.months, lambda m: {_MONTHS}[m]), ', ') AS Maneder,
       f.Familie, f.Orden, s.Reproduksjon, s.Mulig_reproduksjon
FROM s JOIN firsts f ON f.Navn IS NOT DISTINCT FROM s.Navn
"""

MISSING_NAMES_SQL = f"""
SELECT row_number() OVER (ORDER BY Art ASC NULLS FIRST, Familie ASC NULLS FIRST, Orden ASC NULLS FIRST) - 1
       AS position, Art, CAST(NULL AS VARCHAR) AS Navn, Familie, Orden
FROM (SELECT DISTINCT validScientificName AS Art, FamilieNavn AS Familie, OrdenNavn AS Orden
      FROM ({_TAXED.replace("{kept}", _KEPT.format(year='1990'))})
      WHERE {_blank('preferredPopularName')})
"""

NAME_BACKFILL_SQL = f"""
SELECT o.export_row,
       CASE WHEN {_blank('o.preferredPopularName')} AND EXISTS (SELECT 1 FROM name_fixes)
            THEN m.mapped ELSE o.preferredPopularName END AS Navn
FROM observations o LEFT JOIN ({_MAPPING}) m ON m.Art = o.validScientificName
"""

INPUT_CONTRACT_SQL = """
SELECT DISTINCT 'bad_category' AS kind, coalesce(category, '<null>') AS value FROM observations
WHERE category IS NULL OR category NOT IN ('RE', 'CR', 'EN', 'VU', 'NT', 'LC', 'DD', 'SE', 'HI', 'PH', 'LO', 'NK',
                                           'NA', 'NE', 'Unknown')
"""

INVALID_IDS_SQL = f"""
SELECT validScientificNameId AS id_text, count(*) AS rows FROM observations
WHERE {_SPECIES_ID.format(c='validScientificNameId')} IS NULL GROUP BY validScientificNameId
"""

DATE_FILTER_AUDIT_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE dateTimeCollected IS NULL) AS undated,
       count(*) FILTER (WHERE dateTimeCollected >= TIMESTAMP '1990-01-01 00:00:00') AS kept
FROM observations
"""

CRITERIA_CONTRACT_SQL = f"""
SELECT * FROM (VALUES
  ('duplicate_id', (SELECT count(*) FROM conservation_criteria c WHERE vitenskapelig_navn_id IS NOT NULL AND
      (SELECT count(*) FROM conservation_criteria d WHERE d.vitenskapelig_navn_id = c.vitenskapelig_navn_id) > 1)),
  ('duplicate_name', (SELECT count(*) FROM conservation_criteria c WHERE vitenskapelig_navn IS NOT NULL AND
      (SELECT count(*) FROM conservation_criteria d WHERE d.vitenskapelig_navn = c.vitenskapelig_navn) > 1)),
  ('null_value', (SELECT count(*) FROM conservation_criteria WHERE forvaltningsverdi IS NULL)),
  ('bad_flag', (SELECT count(*) FROM conservation_criteria WHERE
      {" OR ".join(f"coalesce({src} <> 1, false)" for _, src in _FLAGS)}))
) AS t(rule, violations)
"""

CRITERIA_MATCH_KINDS_SQL = f"""
SELECT match_kind AS kind, count(*) AS rows,
       count(DISTINCT struct_pack(i := validScientificNameId, n := validScientificName)) AS species
FROM ({_CRITERIA_JOINED.replace("{source}", "observations")}) GROUP BY match_kind
"""

UNVALUED_SPECIES_SQL = f"""
SELECT count(DISTINCT struct_pack(i := {_SPECIES_ID.format(c='validScientificNameId')}, n := validScientificName))
       AS unvalued
FROM ({_CRITERIA_JOINED.replace("{source}", _KEPT.format(year='1990'))}) WHERE Verdi_M1941 IS NULL
"""

TAXONOMY_CONFLICTS_SQL = f"""
SELECT Art, count(*) AS pairs FROM (
  SELECT DISTINCT validScientificName AS Art, FamilieNavn, OrdenNavn
  FROM ({_TAXED.replace("{kept}", _KEPT.format(year='1990'))})) GROUP BY Art HAVING count(*) > 1
"""

_POINT = r"^POINT \(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"

POINT_COORDINATES_SQL = f"""
SELECT export_row, TRY_CAST(nullif(regexp_extract(geometry, '{_POINT}', 1), '') AS DOUBLE) AS x,
       TRY_CAST(nullif(regexp_extract(geometry, '{_POINT}', 2), '') AS DOUBLE) AS y
FROM observations WHERE geometry IS NOT NULL AND geometry <> '' AND starts_with(geometry, 'POINT')
"""

BUFFERED_BBOX_SQL = f"""
SELECT min(x) - 0.1 * (max(x) - min(x)) AS xmin, max(x) + 0.1 * (max(x) - min(x)) AS xmax,
       min(y) - 0.1 * (max(y) - min(y)) AS ymin, max(y) + 0.1 * (max(y) - min(y)) AS ymax,
       (max(x) - min(x)) * (max(y) - min(y)) / 1000000 AS area_km2
FROM ({POINT_COORDINATES_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL
"""

WEB_MERCATOR_SQL = f"""
SELECT export_row, 6378137 * radians(longitude) AS x_webmercator,
       6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y_webmercator
FROM {CLEAN} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DENSITY_RASTER_SQL = f"""
WITH p AS ({WEB_MERCATOR_SQL}),
     e AS (SELECT min(x_webmercator) AS x0, max(x_webmercator) AS x1, min(y_webmercator) AS y0,
                  max(y_webmercator) AS y1 FROM p)
SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x_webmercator - x0) / (x1 - x0) * 900), 899) END AS INTEGER) AS ix,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y_webmercator - y0) / (y1 - y0) * 700), 699) END AS INTEGER) AS iy,
       count(*) AS count
FROM p, e GROUP BY 1, 2
"""

# Query name -> SQL stating its result.
BY_QUERY = {
    "taxon_hierarchy": TAXON_HIERARCHY_SQL,
    "vernacular_name": VERNACULAR_NAME_SQL,
    "parent_names": PARENT_NAMES_SQL,
    "taxonomy_lookup": TAXONOMY_LOOKUP_SQL,
    "criteria_normalize": CRITERIA_NORMALIZE_SQL,
    "redlist_value": REDLIST_VALUE_SQL,
    "criteria_fallback_join": CRITERIA_FALLBACK_JOIN_SQL,
    "criteria_summary": CRITERIA_SUMMARY_SQL,
    "individual_count_value": INDIVIDUAL_COUNT_VALUE_SQL,
    "enrich_observations": ENRICH_OBSERVATIONS_SQL,
    "priority_sort": PRIORITY_SORT_SQL,
    "valued_species_since": VALUED_SPECIES_SINCE_SQL,
    "yearly_totals": YEARLY_TOTALS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "behaviour_totals": BEHAVIOUR_TOTALS_SQL,
    "species_metric": SPECIES_METRIC_SQL,
    "taxonomy_tree": TAXONOMY_TREE_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "category_distribution": CATEGORY_DISTRIBUTION_SQL,
    "species_report": SPECIES_REPORT_SQL,
    "missing_names": MISSING_NAMES_SQL,
    "name_backfill": NAME_BACKFILL_SQL,
    "input_contract": INPUT_CONTRACT_SQL,
    "invalid_ids": INVALID_IDS_SQL,
    "date_filter_audit": DATE_FILTER_AUDIT_SQL,
    "criteria_contract": CRITERIA_CONTRACT_SQL,
    "criteria_match_kinds": CRITERIA_MATCH_KINDS_SQL,
    "unvalued_species": UNVALUED_SPECIES_SQL,
    "taxonomy_conflicts": TAXONOMY_CONFLICTS_SQL,
    "point_coordinates": POINT_COORDINATES_SQL,
    "buffered_bbox": BUFFERED_BBOX_SQL,
    "web_mercator": WEB_MERCATOR_SQL,
    "density_raster": DENSITY_RASTER_SQL,
}
