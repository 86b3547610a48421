"""Ready-made batch jobs.

Each takes a session and a data folder and returns a DataFrame. A job that also writes tables takes an
``output_dir``; without one it uses a fresh folder inside the shared checkpoint folder. Unless a job says otherwise
only ratings on the scale count, and repeated rows count as often as they occur.

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, which the tests compare them with.
"""
