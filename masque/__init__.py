"""masque: de-identification and reporting of person records on Spark.

The package turns raw person records (typed landing files, recorded REST
envelopes or a live REST source) into the 17-column anonymized ``persons``
layout and reports on the stored table.  Everything is expressed with the
DataFrame / SQL API so Catalyst plans it; Python only runs where a record
has to be fetched over HTTP.

Layout:

* ``masque.functions``  -- ``Column -> Column`` rules (email domain, age band,
  coordinate shift, share percentage).
* ``masque.operators``  -- ``DataFrame -> DataFrame`` steps (anonymize,
  envelope unpacking, statistics, data-quality counts, catalog projections).
* ``masque.sources``    -- table reading, request planning and the REST source.
* ``masque.plans``      -- storage, views, the report and whole-run jobs.
* ``masque.streaming``  -- incremental ingest of landed person files.
* ``masque.jobs``       -- every named query as ``f(spark, tables_dir)``.
"""

__version__ = "0.1.0"
