"""Job definitions, with one package per domain.

In each package, ``queries`` runs the domain's jobs on a warehouse directory of Parquet tables,
and ``check_sql`` provides equivalent DuckDB SQL to validate the results independently.
"""
