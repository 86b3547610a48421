"""Compare incremental deduplication with brute-force window counting over all batches ingested so far."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from halfstar.llm.corpus import STEP_SETTINGS
from halfstar.llm.deliveries import deduplicate_incremental_batch
from halfstar.llm.suffix_index import SuffixIndex, merge_scan
from halfstar.session import unless_set
from halfstar.sources.outputs import OutputFolder
from tests.llm.test_repeats import overlapping_repeat_rows, repeated_flags
from tests.llm.texts import edge_case_rows, make_documents_df, flag_spans, generate_text
from tests.support import physical_plan


def test_incremental_dedup_matches_full_recompute(spark, tmp_path, no_broadcasts):
    folder = OutputFolder(spark, f"{tmp_path}/it's an index")
    overlapping_rows = overlapping_repeat_rows()
    edge_cases = edge_case_rows()
    previous_rows = []
    for batch in (
        overlapping_rows[:100] + edge_cases[1::2],
        overlapping_rows[100:200] + edge_cases[::2],
        overlapping_rows[200:300] + edge_cases[20:22],
    ):
        docs_df = make_documents_df(spark, batch).withColumn("delivered", lit("mine"))
        rows = deduplicate_incremental_batch(
            docs_df, make_documents_df(spark, previous_rows), folder.path
        ).collect()
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(batch)
        texts = [
            (text or "").encode()
            for text in [
                *(row.text for row in rows),
                *(text for _, text in previous_rows),
            ]
        ]
        for row, flags in zip(rows, repeated_flags(texts, 200)):
            assert (list(map(tuple, row.removed_spans)), row.delivered) == (
                flag_spans(flags),
                "mine",
            )
        previous_rows += batch
        # Simulate the draft left by a run that is interrupted before it commits.
        folder.draft()

    merged_level, latest_level = SuffixIndex.open(folder).levels
    with unless_set(spark, STEP_SETTINGS):
        assert "Exchange" not in physical_plan(merge_scan(latest_level, merged_level))
    with pytest.raises(ValueError, match="min_bytes=200"):
        SuffixIndex.open(folder, min_bytes=100)


def test_empty_batch_is_noop_and_rerun_is_idempotent(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, generate_text(1, 200))])
    assert (
        deduplicate_incremental_batch(empty_df, empty_df, str(tmp_path)).collect() == []
    )
    for _ in range(2):
        assert deduplicate_incremental_batch(
            docs_df, empty_df, str(tmp_path)
        ).first().kept_text == generate_text(1, 200)
