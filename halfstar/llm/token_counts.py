"""Compute exact token counts without tokenising the full corpus.

A *pre-token* is a run of spaces and the word that follows it. No SentencePiece token crosses a pre-token boundary, so
each distinct pre-token is tokenised once, and a text's count is the sum of frequency times token count over its
pre-tokens. Token ids are never generated for a full text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from halfstar.llm.arrays import binary_array, sizes_to_offsets, sizes_to_segment_ids
from halfstar.llm.corpus import Corpus
from halfstar.llm.pieces import SPACE_MARKER, PieceModel
from halfstar.llm.terms import HEAD_BYTES, Terms, TermTable, count_terms
from halfstar.llm.words import SPACE


def count_tokens(
    docs: DataFrame,
    text: str = "text",
    model_path: str | None = None,
    carry: Sequence[str] | None = None,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the number of token ids a SentencePiece model produces for the full text.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Both counts are 0 for a
    null or empty text.

    :param model_path: see :meth:`PieceModel.load`.
    :param carry: input columns to include in the result, by default all. They are materialised and shuffled once.
    :param head_bytes: size limit for the broadcast table of frequent pre-tokens. It doesn't affect the result.
    """
    corpus = Corpus.of(docs, carry)
    model = PieceModel.load(docs.sparkSession, model_path)
    utf8 = corpus.utf8(text)

    @arrow_udf("bigint")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        # The model restores the leading space unless nothing follows it. A lone space counts as one piece.
        encoded = model.encode([pre_token[1:] for pre_token in pre_tokens.to_pylist()])
        return pa.array([len(ids) or 1 for ids in encoded], pa.int64())

    table = TermTable.store(
        count_terms(corpus.rows, utf8, _pre_tokenise),
        head_bytes,
        pieces=count_pieces("term"),
    )
    byte_count = length(utf8).cast("bigint").alias("bytes")
    counts = table.sum_per_text(
        corpus.rows, utf8, _pre_tokenise, *corpus.carried, byte_count
    )
    table.tail.discard()
    return corpus.result(counts, n_bytes="bytes", n_tokens="pieces")


def _pre_tokenise(texts: list[bytes]) -> Terms:
    """Split texts into pre-tokens. Like the model, prepend a space and treat the space marker as a regular space."""
    normalised = [
        text and b" " + text.replace(SPACE_MARKER.encode(), b" ") for text in texts
    ]
    data = b"".join(normalised)
    text_offsets = sizes_to_offsets([len(text) for text in normalised])
    is_space = np.frombuffer(data, np.uint8) == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    counts = np.diff(np.searchsorted(token_offsets, text_offsets))
    return Terms(
        binary_array(data, token_offsets), sizes_to_segment_ids(counts), counts
    )
