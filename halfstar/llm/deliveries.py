"""Incremental suffix-array deduplication of a corpus that grows by one batch per run.

The index is stored in an output folder, with one version per batch::

    <index>/v00000003/level_1/    levels created or merged by this batch; the manifest lists all active levels
    <index>/v00000003/matches/    segments that this batch found to share a prefix with another segment

Previous texts are scanned but not re-indexed: only the segments that the index references are extracted from them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, substring, xxhash64

from halfstar.llm.bloom import BlockedBloomFilter
from halfstar.llm.corpus import Corpus, stored_steps
from halfstar.llm.stretches import collect_per_document
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.suffix_index import SuffixIndex
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialise


def deduplicate_incremental_batch(
    batch_df: DataFrame,
    history_df: DataFrame,
    index_dir: str,
    text: str = "text",
    min_bytes: int = 200,
) -> DataFrame:
    """Add a batch to the persisted index and remove its substrings that are duplicated within it or in ``history_df``.

    Returns the batch's rows exactly as :func:`~halfstar.llm.suffix_dedup.remove_repeated_bytes` would for the union
    of both tables, including nulls and duplicate rows. Texts are keyed by content hash, so no ids are needed.
    Rerunning a batch gives the same result, and an interrupted run leaves the index unchanged.

    :param history_df: the original texts of all previous batches, before deduplication; empty for the first batch.
    """
    spark = batch_df.sparkSession
    corpus = Corpus.of(batch_df)
    with stored_steps(spark) as retained_tables:
        segments_df = _add_to_index(
            OutputFolder(spark, index_dir), _key_texts_by_hash(corpus, text), min_bytes
        )
        retained_tables.append(
            materialise(
                _fetch_segment_texts(
                    segments_df, _key_texts_by_hash(Corpus.of(history_df), text)
                )
            )
        )

    df = corpus.rows.withColumns({"text": corpus.utf8(text), "delivered": lit(True)})
    deduped_df = remove_repeated_bytes(
        df.unionByName(retained_tables[0].frame, allowMissingColumns=True),
        "text",
        min_bytes,
        1,
    )
    return corpus.result(
        deduped_df.filter("delivered"),
        **{name: name for name in deduped_df.drop(*df.columns).columns}
    )


def _key_texts_by_hash(corpus: Corpus, text: str) -> DataFrame:
    return corpus.rows.select(
        xxhash64(corpus.utf8(text)).alias("row"), corpus.utf8(text).alias("text")
    )


def _add_to_index(
    folder: OutputFolder, texts_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Add the texts to the index, commit it, and return all existing and new segments that match one of theirs.

    A level stores only one segment per prefix. The rest were recorded in ``matches`` on ingestion and are read from it.
    """
    index = SuffixIndex.open(folder, min_bytes)
    previous = folder.latest()
    matches_df = index.add(texts_df).frame
    draft = folder.draft()
    index.save(draft)
    draft.write({"matches": matches_df.distinct()})
    draft.commit(
        pieces={
            "matches": [
                draft.number,
                *(previous.notes["pieces"]["matches"] if previous else []),
            ]
        },
        rules={},
    )
    seed_lookup = Lookup.store(
        matches_df.select("seed", lit(True).alias("wanted")).distinct(), "seed"
    )
    return (
        attach(folder.table("matches"), seed_lookup)
        .filter("wanted")
        .select("row", "start", "end")
    )


def _fetch_segment_texts(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return the segments' distinct ``text``. A Bloom filter drops nearly all unmatched texts before the join."""
    segment_lookup = Lookup.store(collect_per_document(segments_df, "sites"), "row")
    bloom_filter = BlockedBloomFilter.build(
        segment_lookup.frame, col("row"), segment_lookup.rows
    )
    joined_df = attach(
        texts_df.filter(bloom_filter.may_contain(col("row"))), segment_lookup
    ).select("text", inline("sites"))
    segment_text = substring("text", col("start") + 1, col("end") - col("start"))
    return joined_df.select(segment_text.alias("text")).distinct()
