"""Named queries that apply operators, models and jobs to a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; keyword arguments override its defaults. Queries that
write tables accept ``store``, the table store location, and default to a new scratch directory. Each subject's
package also contains ``.sql`` files with equivalent DuckDB SQL, which the tests use as reference implementations.
"""
