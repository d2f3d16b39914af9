"""Spark-native processing of species-observation exports.

Enrich a raw observation export with taxonomy, red-list value and national
conservation criteria; report species, taxonomic, yearly and seasonal
statistics; and place observations on maps and ecosystem polygons. Every step is
a ``DataFrame`` function that runs on a Spark cluster.
"""
