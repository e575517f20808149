"""Spark jobs for a paged public register of radio licence assignments.

The register is fetched page by page from a web API on a schedule.  Raw
replies are validated and landed as bronze records, published as a flat
nine-column silver table with CSV and JSON exports, summarised per run,
ranked by holder, and kept as a history of snapshots.  Everything here is a
DataFrame transformation; the only Python that runs on executors is the HTTP
fetch of the paged source.
"""

__all__ = ["session"]
