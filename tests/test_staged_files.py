"""Test the Parquet encoding of the staging tables."""

import pyarrow.parquet as pq

from tests.support import list_data_files
from tillhouse.sources.exports import SOURCES


def test_staged_rows_are_compressed_with_zstd(curated_once):
    for source in SOURCES:
        footers = map(
            pq.read_metadata, list_data_files(f"{curated_once.root}/stg_{source}")
        )
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
