"""End-to-end queries and jobs, each taking a SparkSession and a directory of input tables.

Jobs also take an output directory, which defaults to a new one under the work directory.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, used by the tests.
"""
