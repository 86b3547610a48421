import pytest

from halfstar.llm.pieces import PieceModel
from halfstar.llm.token_counts import count_tokens
from tests.llm.texts import edge_case_rows, make_documents_df

WHITESPACE_CASES = [
    " ",
    "  ",
    "a ",
    " a",
    "a" + " " * 40 + "b",
    "▁",
    "a▁ ▁b▁",
    "\n\n a\t b",
    "1234 5",
    "ﬁＡ",
]


@pytest.mark.parametrize("head_bytes", [0, 2_000])
def test_token_counts_match_tokenizer(spark, no_broadcasts, head_bytes):
    input_rows = [*edge_case_rows(), *enumerate(WHITESPACE_CASES)]
    rows = count_tokens(
        make_documents_df(spark, input_rows), head_bytes=head_bytes
    ).collect()
    processor = PieceModel.load(spark).processor
    assert len(rows) == len(input_rows)
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(processor.encode(text)),
        ), text[:50]
