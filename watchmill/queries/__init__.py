"""All jobs and reports, exposed as functions that take (spark, data_dir) and return a DataFrame.

`data_dir` must follow the layout described by `sources.dataset.Dataset`. Queries treat these inputs
as read-only and write to a new shared directory that lasts for the lifetime of the application.
The jobs in `plans` and `streaming` do the same work in directories of your choice. To report on the
history written by those jobs, pass their `warehouse` subdirectory as `data_dir`.

NAME.sql next to a query is an independent DuckDB reference implementation; see `specification`.
"""
