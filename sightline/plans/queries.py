"""Named queries over a data-set folder.

Each function takes a ``SparkSession`` and the folder that holds the stored
tables (``observations``, ``taxon_payloads``, ``conservation_criteria``,
``ecosystem_pages``, ``name_fixes``; one Parquet table each) and returns a lazy
``DataFrame``. Reports run over the clean table produced by the enrichment plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import individual_count
from sightline.operators import density, quality, ranking, reports, sites, spatial
from sightline.operators.cleaning import missing_names as _missing_names
from sightline.operators.cleaning import backfill_names, missing_names_order, priority_key, value_rank
from sightline.operators.conservation import criteria_conflicts as _criteria_conflicts
from sightline.operators.conservation import criteria_join, criteria_summary, normalize_criteria, redlist_value
from sightline.operators.taxonomy import (
    fetch_failures, hierarchy, parse_documents, parent_names, refreshed_snapshot, snapshot_delta, taxonomy_lookup, unresolved_lookups,
    vernacular,
)
from sightline.plans.enrich import DEFAULT_FILTER_YEAR, enriched, run_enrichment, stored_positions, with_taxonomy
from sightline.session import checkpointed, staging_path, with_positions
from sightline.sources import tables


def _inputs(spark: SparkSession, folder: str):
    return (tables.observations(spark, folder), tables.taxon_payloads(spark, folder),
            tables.conservation_criteria(spark, folder), tables.name_fixes(spark, folder))


def clean_table(spark: SparkSession, folder: str, filter_year: int = DEFAULT_FILTER_YEAR,
                keep_national: bool = False) -> DataFrame:
    """The clean table of a data-set folder as a lazy plan (``export_row`` plus 29 columns)."""
    return enriched(*_inputs(spark, folder), filter_year=filter_year, keep_national=keep_national)


# --- checks ---------------------------------------------------------------------------------

def input_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Missing export columns, else null or unknown category values."""
    return quality.input_contract(tables.observations(spark, folder))


def invalid_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Species-id values that cannot be looked up, with their row counts."""
    return quality.invalid_ids(tables.observations(spark, folder))


def unresolved_lookups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Species, family and order ids whose stored document is missing or empty."""
    return unresolved_lookups(tables.observations(spark, folder), tables.taxon_payloads(spark, folder))


def taxonomy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Scientific names with several (family, order) pairs after the taxonomy join."""
    return quality.taxonomy_conflicts(
        with_taxonomy(tables.observations(spark, folder), tables.taxon_payloads(spark, folder)))


def criteria_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the criteria table's promises, one row per rule."""
    return quality.criteria_contract(tables.conservation_criteria(spark, folder))


def date_filter_audit(spark: SparkSession, folder: str, filter_year: int = DEFAULT_FILTER_YEAR) -> DataFrame:
    """Total, undated and kept rows of the export."""
    return quality.date_filter_audit(tables.observations(spark, folder), filter_year)


def unvalued_species(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct species left without a value class after the red-list and criteria steps."""
    kept = quality.kept_rows(tables.observations(spark, folder))
    return quality.unvalued_species(criteria_join(kept, tables.conservation_criteria(spark, folder)))


def name_mapping_check(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, absent and conflicting supplied names for species that lack one."""
    taxed = with_taxonomy(tables.observations(spark, folder), tables.taxon_payloads(spark, folder))
    return quality.name_mapping_check(_missing_names(taxed), tables.name_fixes(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, species and rows without a criteria match of the clean table."""
    return reports.run_summary(clean_table(spark, folder, keep_national=True))


def criteria_match_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """How export rows matched the criteria table: by id, by name only, or not at all."""
    return reports.criteria_match_kinds(
        criteria_join(tables.observations(spark, folder), tables.conservation_criteria(spark, folder)))


# --- enrichment steps -----------------------------------------------------------------------

def redlist_value_query(spark: SparkSession, folder: str) -> DataFrame:
    """Value class of each export row from its red-list category alone."""
    obs = tables.observations(spark, folder)
    return obs.select("export_row", redlist_value(F.col("category")).alias("verdi_rodliste"))


def criteria_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The criteria table in its working form."""
    return normalize_criteria(tables.conservation_criteria(spark, folder))


def criteria_fallback_join(spark: SparkSession, folder: str) -> DataFrame:
    """National value and eight criteria per export row, id match first, name match second."""
    from sightline.functions import vocab
    joined = criteria_join(tables.observations(spark, folder), tables.conservation_criteria(spark, folder))
    return joined.select("export_row", "Verdi_M1941", *vocab.CRITERIA_TABLE_ORDER)


def criteria_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """The criteria that apply to each export row, as one text."""
    joined = criteria_join(tables.observations(spark, folder), tables.conservation_criteria(spark, folder))
    return joined.select("export_row", criteria_summary().alias("Art_av_nasjonal_forvaltningsinteresse"))


def taxonomy_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks and Norwegian family and order names per valid species id with a document."""
    return taxonomy_lookup(tables.observations(spark, folder), tables.taxon_payloads(spark, folder))


def taxon_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Rank names and family and order ids of every stored document."""
    return hierarchy(parse_documents(tables.taxon_payloads(spark, folder)))


def vernacular_name(spark: SparkSession, folder: str) -> DataFrame:
    """The Norwegian name of every stored document."""
    return vernacular(parse_documents(tables.taxon_payloads(spark, folder)))


def parent_names_query(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian family and order names of each stored species document."""
    parsed = parse_documents(tables.taxon_payloads(spark, folder))
    species = parsed.where(F.col("doc.taxonRank") == "Species")
    return parent_names(parsed, species).select(
        "scientificNameId", "family_id", "order_id", "FamilieNavn", "OrdenNavn")


def taxon_snapshot_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Species and parent ids that have no stored document yet."""
    return snapshot_delta(tables.observations(spark, folder), tables.taxon_payloads(spark, folder))


def missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct species without a Norwegian name, with family and order, in name order."""
    taxed = with_taxonomy(tables.observations(spark, folder), tables.taxon_payloads(spark, folder))
    positioned = with_positions(_missing_names(taxed), missing_names_order())
    return positioned.select("position", "Art", "Navn", "Familie", "Orden")


def name_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Each export row's Norwegian name after filling blanks from the supplied mapping."""
    filled = backfill_names(tables.observations(spark, folder), tables.name_fixes(spark, folder))
    return filled.select("export_row", "Navn")


def individual_count_value(spark: SparkSession, folder: str) -> DataFrame:
    """The integer number of individuals of each export row."""
    obs = tables.observations(spark, folder)
    return obs.select("export_row", individual_count(F.col("individualCount")).alias("Antall"))


def enrich_observations(spark: SparkSession, folder: str, filter_year: int = DEFAULT_FILTER_YEAR) -> DataFrame:
    """The whole enrichment job: checks, clean table written in priority order, and the written table
    (raises ``ContractError`` when a check fails)."""
    return run_enrichment(*_inputs(spark, folder), staging_path(spark, "clean-table"), filter_year).table


def clean_table_written(spark: SparkSession, folder: str) -> DataFrame:
    """The written clean table with each row's position in it."""
    return stored_positions(enrich_observations(spark, folder))


def criteria_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Criteria rows whose id and name point at different species."""
    return _criteria_conflicts(tables.observations(spark, folder), tables.conservation_criteria(spark, folder))


def taxon_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for which a refresh of the taxon documents got only errors or empty answers."""
    return fetch_failures(tables.read_table(spark, folder, "taxon_requests"))


def taxon_snapshot_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The stored taxon documents with the answers of a finished refresh, written as a table to ``output``."""
    output = output or staging_path(spark, "taxon-payloads")
    refreshed_snapshot(tables.taxon_payloads(spark, folder), tables.read_table(spark, folder, "taxon_requests")).write.parquet(output)
    return spark.read.parquet(output)


def priority_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based position of each clean row by value class, category and export order."""
    clean = clean_table(spark, folder).select("export_row", "Verdi_M1941", "Kategori")
    return with_positions(clean, priority_key()).select("export_row", "position")


def select_rows(spark: SparkSession, folder: str, positions: Iterable[int] = (0, 1, 2)) -> DataFrame:
    """The clean rows at chosen positions of the priority order (each position once)."""
    wanted = sorted({int(p) for p in positions})
    order = priority_sort(spark, folder)
    if not wanted:
        return order.limit(0)
    picks = spark.createDataFrame([(p,) for p in wanted], "position long")
    return order.join(F.broadcast(picks), "position", "left_semi").select("export_row", "position")


# --- reports ---------------------------------------------------------------------------------

def species_report(spark: SparkSession, folder: str) -> DataFrame:
    """One statistics row per Norwegian species name, ordered by threat and observations."""
    return reports.species_report(enrich_observations(spark, folder))


# The standard reports, each made from the clean table.
STANDARD_REPORTS = {
    "dataset_overview": reports.dataset_overview,
    "category_distribution": reports.category_distribution,
    "species_report": reports.species_report,
    "taxonomy_tree": reports.taxonomy_tree,
    "yearly_totals": reports.yearly_totals,
    "daily_totals": reports.daily_totals,
    "species_ranking_chart": ranking.species_ranking_chart,
    "behaviour_totals": reports.behaviour_totals,
    "hexbin_density": density.hexbin,
}


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and species counts by red-list status and management flags."""
    return reports.dataset_overview(clean_table(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct species per red-list category with label and share."""
    return reports.category_distribution(clean_table(spark, folder))


def taxonomy_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and individuals per order, family and species, as tree nodes."""
    return reports.taxonomy_tree(clean_table(spark, folder))


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and individuals per collection year."""
    return reports.yearly_totals(clean_table(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and individuals per observation date."""
    return reports.daily_totals(clean_table(spark, folder))


def behaviour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Individuals per species and behaviour."""
    return reports.behaviour_totals(clean_table(spark, folder))


def valued_species_since(spark: SparkSession, folder: str, since_year: int = DEFAULT_FILTER_YEAR) -> DataFrame:
    """Species of conservation value seen since ``since_year``: how often, how many, first and last date."""
    return reports.valued_species(clean_table(spark, folder, filter_year=since_year))


def species_metric(spark: SparkSession, folder: str, metric: str = "individuals") -> DataFrame:
    """One total per Norwegian species name."""
    return ranking.species_metric(clean_table(spark, folder), metric)


def species_ranking_chart(spark: SparkSession, folder: str, metric: str = "individuals",
                          group: str = "Kategori") -> DataFrame:
    """Species ranked within category, family or order groups, with group totals."""
    return ranking.species_ranking_chart(clean_table(spark, folder), metric, group)


def group_summary(spark: SparkSession, folder: str, metric: str = "individuals",
                  group: str = "Kategori") -> DataFrame:
    """Per ranking group: summed metric, species count, first and last species."""
    return ranking.group_summary(ranking.species_ranking(clean_table(spark, folder), metric, group))


def group_boundaries(spark: SparkSession, folder: str, metric: str = "individuals",
                     group: str = "Kategori") -> DataFrame:
    """Where each ranking group ends, for separators between groups."""
    return ranking.group_boundaries(ranking.species_ranking(clean_table(spark, folder), metric, group))


def present_groups(spark: SparkSession, folder: str, metric: str = "individuals",
                   group: str = "Kategori") -> DataFrame:
    """The distinct ranking groups in legend order."""
    return ranking.present_groups(ranking.species_ranking(clean_table(spark, folder), metric, group), group)


def management_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One chart marker per true management flag of each ranked species."""
    return ranking.management_markers(ranking.species_ranking(clean_table(spark, folder)))


def map_points_layer(spark: SparkSession, folder: str, colour_by: str = "Verdi_M1941") -> DataFrame:
    """Positioned clean rows with a colour class and draw order."""
    return reports.map_points(clean_table(spark, folder), colour_by)


def category_point_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every positioned clean row, coloured by category and sized by its number of individuals."""
    return reports.category_points(enrich_observations(spark, folder))


# --- spatial -----------------------------------------------------------------------------------

# A lasso drawn over the mapped area, in (longitude, latitude) degrees.
DEFAULT_REGION = [(14.5, 68.6), (16.5, 68.55), (17.2, 68.9), (15.8, 69.1), (14.3, 68.95)]

POLYGON_COLUMNS = ["OBJECTID", "ecotype", "geometry_type", "parts", "rings", "vertices",
                   "xmin", "ymin", "xmax", "ymax"]


def point_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """UTM easting and northing of every export row whose geometry is a WKT point."""
    return spatial.point_coordinates(tables.observations(spark, folder))


def buffered_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """The search envelope: the points' extent grown by a tenth of its span, and its area."""
    return spatial.buffered_bbox(spatial.readable_points(tables.observations(spark, folder)))


def utm_to_lonlat(spark: SparkSession, folder: str) -> DataFrame:
    """WGS84 longitude and latitude of every UTM zone 33N observation point."""
    return spatial.lonlat(spatial.readable_points(tables.observations(spark, folder)))


def bbox_outline(spark: SparkSession, folder: str) -> DataFrame:
    """The search envelope as a closed ring in degrees, with its centre."""
    return spatial.bbox_outline(buffered_bbox(spark, folder))


def selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """The species that every saved map or table selection holds, with their numbers and value class."""
    clean = clean_table_written(spark, folder).select("position", "Navn", "Antall", "Verdi_M1941", "latitude", "longitude")
    picked = spatial.selected_positions(clean, tables.read_table(spark, folder, "saved_selections"), ["Navn", "Antall", "Verdi_M1941"])
    value = F.col("Verdi_M1941")
    first = F.min(F.struct(value_rank(value), value.isNull(), value.alias("value")))
    return picked.groupBy("selection_id", "Navn").agg(
        F.count(F.lit(1)).alias("observations"), F.coalesce(F.sum("Antall"), F.lit(0)).alias("individuals"), first.alias("first")
    ).select("selection_id", "Navn", "observations", "individuals", F.col("first.value").alias("Verdi_M1941"))


def breeding_sites(spark: SparkSession, folder: str, distance: float = 500.0) -> DataFrame:
    """Breeding sightings of each species that lie close together, joined into sites."""
    return sites.breeding_sites(enrich_observations(spark, folder), distance)


def region_selection(spark: SparkSession, folder: str,
                     region: Sequence[tuple[float, float]] = tuple(DEFAULT_REGION)) -> DataFrame:
    """Clean rows whose position lies inside a lasso polygon given in degrees."""
    clean = clean_table(spark, folder).select("export_row", "Navn", "latitude", "longitude")
    return spatial.region_select(clean, list(region))


def web_mercator(spark: SparkSession, folder: str) -> DataFrame:
    """Web Mercator metres of every clean row with a position."""
    return density.mercator_points(clean_table(spark, folder))


def density_raster(spark: SparkSession, folder: str, width: int = 900, height: int = 700) -> DataFrame:
    """Clean rows per pixel of a grid over their Web Mercator extent."""
    return density.density_raster(web_mercator(spark, folder), width, height)


def density_spread(spark: SparkSession, folder: str, max_px: int = 10, threshold: float = 0.95) -> DataFrame:
    """The raster with sparse pixels spread over a disc until neighbour density passes a threshold."""
    return density.density_spread(density_raster(spark, folder), max_px, threshold)


def density_equalize(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram-equalised intensity of each non-empty pixel."""
    return density.density_equalize(density_raster(spark, folder))


def heat_map(spark: SparkSession, folder: str, max_px: int = 10, threshold: float = 0.95) -> DataFrame:
    """Heat map: raster counts, spread over sparse pixels, then equalised to intensities."""
    spread = density.density_spread(density_raster(spark, folder), max_px, threshold)
    return density.density_equalize(spread)


def heat_map_viewport(spark: SparkSession, folder: str, zooms: Sequence[int] = range(13),
                      box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Point density for a window of the map (west, south, east, north) at each zoom, from stored counts."""
    points = density.mercator_points(enrich_observations(spark, folder))
    return density.viewport(density.tile_pyramid(points, zooms), zooms, box)


def hexbin_density(spark: SparkSession, folder: str, mode: str = "count") -> DataFrame:
    """Rows or summed individuals per hexagon of a 15-across grid."""
    return density.hexbin(clean_table(spark, folder), mode)
