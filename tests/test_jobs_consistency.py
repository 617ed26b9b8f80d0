"""Jobs that write (ingest, stream, append, import) against the same work done in one batch query."""

import os

import pytest

from masque import jobs
from masque.operators import anonymize as anon
from masque.shared import session_secret
from masque.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_stream_rows_equal_batch_rows(spark, folder):
    records = read_table(spark, folder, "person_records").dropDuplicates(["source_file", "row_in_file"])
    batch = anon.anonymize_persons(records, as_of=jobs.AS_OF, seed=session_secret(spark))
    assert_same_rows(jobs.stream_anonymize_landing(spark, folder).collect(), batch.collect())


def test_append_and_import_counts(spark, folder):
    n_anon = read_table(spark, folder, "anon_persons").count()
    n_new = anon.anonymize_persons(read_table(spark, folder, "person_records"), seed="test").count()
    assert tuple(jobs.append_table(spark, folder).first()) == (n_new, n_anon + n_new)
    assert tuple(jobs.parquet_import(spark, folder).first()) == (n_anon, n_anon + n_new)
    assert jobs.create_table(spark, folder).count() == 17
