"""A marketplace data warehouse on Spark.

Raw export tables are typed into bronze, cleaned into silver and modelled into a
gold star schema, from which business questions and dashboard measures are
answered. Everything is expressed with DataFrame operations.
"""
