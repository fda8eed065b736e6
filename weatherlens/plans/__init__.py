"""Batch jobs and reports over folders of tables.

reports    every analytical report as a function of ``(spark, tables_dir)``
feeds      reports over landed responses and request tables
ingest     landed responses to readings or new cities (entry point)
collect    request, land, parse and append in one job (entry point)
backfill   repeatable estimates for the weeks before the first reading
cli        one parameterised analysis from the command line
workspace  ``WeatherTables``: the everyday questions on one object
"""
