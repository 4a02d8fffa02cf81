"""The queries, each a function ``(spark, data_dir) -> DataFrame`` over a data folder's tables.

* ``lines``: parsing, single cleaning rules, validation and the quarantine job.
* ``usage``: sections, meetings per room and slot, size bands, utilization, top rooms, estimates.
* ``reports``: the five reports, their variants and their folder-to-folder jobs.
* ``report_text``: all five reports as stored text, from one read of each table.
* ``audits``: repeated lines, per-file acceptance, late files, on-time line counts.
* ``inventory``: schedules against the room inventory.
* ``sections``: the typed clean table and the latest-version section table.
* ``courses``: cross-listed course groups and the enrollment forecast.
* ``reference_sql`` and ``sql_fragments``: DuckDB statements of what the queries return, for tests.
"""
