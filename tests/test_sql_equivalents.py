"""Each query against the SQL that states its result, on the smallest data set and on
the data set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from sightline.operators import reports
from sightline.operators.quality import ContractError
from sightline.plans import queries as q
from sightline.plans.sql_equivalents import BY_QUERY
from sql_compare import differences

QUERIES = {
    "taxon_hierarchy": q.taxon_hierarchy,
    "vernacular_name": q.vernacular_name,
    "parent_names": q.parent_names_query,
    "taxonomy_lookup": q.taxonomy_lookup_query,
    "criteria_normalize": q.criteria_normalize,
    "redlist_value": q.redlist_value_query,
    "criteria_fallback_join": q.criteria_fallback_join,
    "criteria_summary": q.criteria_summary_query,
    "individual_count_value": q.individual_count_value,
    "enrich_observations": q.enrich_observations,
    "priority_sort": q.priority_sort,
    "valued_species_since": q.valued_species_since,
    "yearly_totals": q.yearly_totals,
    "daily_totals": q.daily_totals,
    "behaviour_totals": q.behaviour_totals,
    "species_metric": q.species_metric,
    "taxonomy_tree": q.taxonomy_tree,
    "run_summary": q.run_summary,
    "dataset_overview": q.dataset_overview,
    "category_distribution": q.category_distribution,
    "species_report": q.species_report,
    "missing_names": q.missing_names,
    "name_backfill": q.name_backfill,
    "input_contract": q.input_contract,
    "invalid_ids": q.invalid_ids,
    "date_filter_audit": q.date_filter_audit,
    "criteria_contract": q.criteria_contract,
    "criteria_match_kinds": q.criteria_match_kinds,
    "unvalued_species": q.unvalued_species,
    "taxonomy_conflicts": q.taxonomy_conflicts,
    "point_coordinates": q.point_coordinates,
    "buffered_bbox": q.buffered_bbox,
    "web_mercator": q.web_mercator,
    "density_raster": q.density_raster,
}


def test_every_statement_has_a_query():
    assert set(BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, data_root, data_set, name):
    folder = os.path.join(data_root, data_set)
    if name == "enrich_observations" and data_set == "odd":
        # This data set breaks the taxonomy and name-mapping checks, so the job refuses it;
        # the clean rows themselves are compared through the unchecked plan.
        with pytest.raises(ContractError):
            q.enrich_observations(spark, folder)
        df = q.clean_table(spark, folder)
    elif name == "species_report" and data_set == "odd":
        with pytest.raises(ContractError):
            q.species_report(spark, folder)
        df = reports.species_report(q.clean_table(spark, folder))
    else:
        df = QUERIES[name](spark, folder)
    problems = differences(df, folder, BY_QUERY[name])
    assert not problems, problems
