"""Spark jobs against the DuckDB statement of what they return."""

import pytest
from sql_compare import assert_same

from eventlake.jobs import ingest as ij
from eventlake.operators import archive, cursors, feed, pushes, quality
from eventlake.plans import ingest as ing
from eventlake.plans import repair




INGEST_PAIRS = [
    (ij.ingest_orgs, ing.INGEST_ORGS_SQL),
    (ij.ingest_org, ing.INGEST_ORG_SQL),
    (ij.first_load, ing.FIRST_LOAD_SQL),
    (ij.feed_scan_incremental, ing.FEED_SCAN_INCREMENTAL_SQL),
    (ij.fetch_totals, ing.FETCH_TOTALS_SQL),
    (ij.batch_dedup, ing.BATCH_DEDUP_SQL),
    (ij.batch_preview, ing.BATCH_PREVIEW_SQL),
    (ij.cutoff_stats, ing.CUTOFF_STATS_SQL),
    (ij.feed_gaps, ing.FEED_GAPS_SQL),
    (ij.cursor_advance, ing.CURSOR_ADVANCE_SQL),
    (ij.cursor_write, ing.CURSOR_WRITE_SQL),
    (ij.table_upsert, ing.TABLE_UPSERT_SQL),
    (ij.merge_matched, ing.MERGE_MATCHED_SQL),
    (ij.merge_not_matched, ing.MERGE_NOT_MATCHED_SQL),
    (ij.affected_dates, ing.AFFECTED_DATES_SQL),
    (ij.partition_moves, ing.PARTITION_MOVES_SQL),
    (ij.upsert_changes, ing.UPSERT_CHANGES_SQL),
    (ij.archive_backfill, ing.ARCHIVE_BACKFILL_SQL),
    (ij.table_repair, repair.TABLE_REPAIR_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", INGEST_PAIRS, ids=[p[0].__name__ for p in INGEST_PAIRS])
def test_ingest_job_matches_reference_sql(spark, data_root, sf, job, sql):
    assert_same(job(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", sql)
