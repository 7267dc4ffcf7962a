"""corpusforge: Spark jobs that turn stored web-page snapshots and decoded PDF
text into a clean, dated, deduplicated corpus of monetary-policy meeting
documents, split into document families and described by coverage statistics.

Subpackages:

- ``functions``: column expressions (kind labels, free-text dates, canonical
  URLs, text cleaning) and the per-page HTML helper used inside Arrow tasks.
- ``sources``: table readers and corpus sinks (Parquet, CSV, versioned
  rewrites, family partitions, the meeting-calendar file).
- ``operators``: DataFrame-to-DataFrame steps (page extraction, link rules,
  PDF assembly, calendar lookups, curation, statistics).
- ``plans``: end-to-end jobs and the named queries over a table folder.
- ``streaming``: the corpus refresh driven by a restartable stream.
"""

__version__ = "0.1.0"
