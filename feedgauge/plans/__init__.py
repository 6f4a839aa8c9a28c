"""Named queries: each takes a session and a folder of tables, and wires them to one operator or job.

They are the quickest way to get an answer, from Python or with `feedgauge query`. Run times default to the day in
`defaults`, and jobs write to a fresh scratch folder unless they are given an output. Where SQL can state a result, a
DuckDB file beside the query does so independently, and the tests hold the two against each other.
"""
